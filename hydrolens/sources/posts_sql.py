"""SQL (DuckDB dialect) stating the posted-event ingest: validation, typing and retry removal.

Each constant is one common table expression over the ``event_posts`` view; the tests compose
them into full queries and compare the Spark jobs with DuckDB."""

# Every post typed; a field is NULL when it fails its check.
TYPED_POSTS = """
typed_posts AS (
  SELECT post_id, received_at, body,
         CASE WHEN json_type(l) = 'VARCHAR' THEN [json_extract_string(l, '$')]
              WHEN json_type(l) = 'ARRAY' THEN CAST(json_extract_string(l, '$[*]') AS VARCHAR[]) END AS labels,
         CASE WHEN json_type(a) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(a AS VARCHAR) AS BIGINT)
              WHEN json_type(a) = 'VARCHAR' AND regexp_full_match(json_extract_string(a, '$'), '-?[0-9]{1,18}')
              THEN CAST(json_extract_string(a, '$') AS BIGINT) END AS aoi_id,
         CASE WHEN json_type(d) = 'VARCHAR' AND regexp_full_match(json_extract_string(d, '$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(d, '$') AS DATE) END AS datetime,
         CASE WHEN json_type(kv) = 'OBJECT' THEN CAST(kv AS VARCHAR) END AS keyed_values
  FROM (
    SELECT post_id, received_at, body,
           json_extract(body, '$.labels') AS l, json_extract(body, '$.aoi_id') AS a,
           json_extract(body, '$.datetime') AS d, json_extract(body, '$.keyed_values') AS kv
    FROM event_posts WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  )
)"""

# Valid posts, one per distinct body: the earliest received, ties by smaller post_id.
INGESTED_POSTS = """
ingested_posts AS (
  SELECT post_id, received_at, labels, aoi_id, datetime, keyed_values FROM (
    SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_at, post_id) AS rn
    FROM typed_posts
    WHERE labels IS NOT NULL AND aoi_id IS NOT NULL AND datetime IS NOT NULL AND keyed_values IS NOT NULL
  ) WHERE rn = 1
)"""

# Latest event per AOI and label: greatest date, then later arrival, then larger post_id.
LATEST_INDICATORS = """
latest_indicators AS (
  SELECT aoi_id, label, datetime, keyed_values, post_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY aoi_id, label ORDER BY datetime DESC, received_at DESC, post_id DESC) AS rn
    FROM (SELECT *, unnest(labels) AS label FROM ingested_posts)
  ) WHERE rn = 1
)"""
