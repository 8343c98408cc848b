"""Corpus operators on small rows made up here, against brute force, round trips and odd input."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hydrolens.llm import (
    decontaminate, licences, lm_scores, near_dedup, neighbours, page_text, pieces, repeats, token_counts, toxicity,
)
from hydrolens.llm.components import smallest_reachable

WORDS = "river lake rain field basin valley storm cloud meadow harvest winter summer delta marsh canal".split()
DOCS = "doc_id long, text string, score string, n int"  # the last two clash with names of results


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, and a null id."""
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, prose(5, 60)), (5, prose(5, 60)), (6, prose(6, 20_000)), (None, prose(7, 50))]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


# --- toxicity ---------------------------------------------------------------------------------


def test_kernel_tolerates_gaps():
    row = toxicity.subsequence_kernel(["idiot", "idxiot", "meadow"], ["idiot"])[:, 0]
    assert row[0] > row[1] > 0.5 * row[0] and row[2] == 0


def test_toxicity_on_held_out_texts():
    # sentences made up for the test; "zonk" and "blarg" stand for insults
    bad = [prose(i, 12) + random.Random(i).choice([" you zonker", " what a blargle"]) for i in range(150)]
    good = [prose(1000 + i, 14) for i in range(150)]
    model = toxicity.train(bad[:100] + good[:100], [1] * 100 + [0] * 100)

    def score(texts):
        return model.probability(model.features([toxicity.words_of(t) for t in texts], {}, []))

    assert (score(bad[100:]) >= toxicity.TOXIC).mean() > 0.95
    assert (score(good[100:]) < toxicity.TOXIC).mean() > 0.95
    assert score(["you z-o-n.k-e-r"])[0] >= toxicity.TOXIC


def test_toxicity_by_the_share_of_a_stem():
    # texts made up for the test; single words that begin with "mur" are harmless, many are not
    def text(seed, n):
        rng = random.Random(seed)
        return " ".join([prose(seed, 80), *("mur" + "".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))])

    bad, good = [text(i, 9) for i in range(90)], [text(1000 + i, i % 4) for i in range(90)]
    model = toxicity.train(bad[:60] + good[:60], [1] * 60 + [0] * 60)
    score = model.probability(model.features([toxicity.words_of(t) for t in bad[60:] + good[60:]], {}, []))
    assert (score[:30] >= toxicity.TOXIC).mean() > 0.95 and (score[30:] < toxicity.TOXIC).mean() > 0.95


def test_toxicity_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(5, 1), (6, 0), (None, 1), (1, None), (99, 1)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(odd, labels)
    rows = toxicity.score_texts(odd, model).collect()
    assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_texts(empty, toxicity.train_on_labels(empty, labels)).count() == 0


# --- near duplicates --------------------------------------------------------------------------


def brute_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = prose(group, 80).split()
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(0, 10)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_odd_rows(odd, empty):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(odd).collect()}
    assert [rows[i].n_shingles for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert all(rows[i].component_id == i and rows[i].kept for i in (1, 2, 3, 4, 5, 6))
    assert rows[None].component_id is None and not rows[None].kept
    assert near_dedup.drop_near_duplicates(odd).count() == 7  # one of the repeated rows goes
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


# --- pages ------------------------------------------------------------------------------------


def test_page_text(spark):
    menu = "<div><span>Home</span> <span>Prices</span></div>"  # no telling name: only repetition gives it away
    pages = [(i, f"https://a.example/{i}", f"<body>{menu}<div><h2>T{i} &amp; co</h2><p>Say <b>it</b>{i}.<p>Twice\n {i}</div></body>") for i in range(10)]
    pages += [
        (20, None, "<nav>m</nav><article class=post><header><h1>H</h1></header><p>x<script>if(a<b)</script><aside>n</aside>"
                   "<div class='comments'>c</div></article><footer>f</footer>"),
        (21, "odd", None), (22, "", ""), (22, "", ""), (23, "https://a.example/q", "<form>only</form>"),
    ]
    rows = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert found[3] == "T3 & co Say it3. Twice 3"
    assert found[20] == "H x" and found[21] == found[22] == found[23] == ""


def test_names_that_tell_the_subject_remove_no_text(spark):
    # pages made up for the test
    kept = [
        '<h2 id="related-work">Related work</h2>', '<h2 id="search-and-rescue">Search and rescue</h2>',
        '<section id="discussion"><h2>Discussion</h2><p>Rain matters.</p></section>', '<ul class="share-prices"><li>Oil 3</li><li>Gas 4</li></ul>',
        '<p id="cookies">Cookies are baked.</p>', '<div class="related">See the river.</div>', '<div class="alert">Floods are due.</div>',
    ]
    gone = [
        '<div class="related-posts"><a href="/a">Ten tips</a> <a href="/b">More</a></div>', '<div class="comment-list"><p>First!</p></div>',
        '<section id="comments"><p>Nice.</p></section>', '<ul class="nav-tabs"><li>Home</li></ul>', '<div class="ad">Buy</div>', '<div id="share">Share <a>this page</a></div>',
    ]
    body = "<p>The river rose.</p>"
    pages = [(i, "", f"<body><article>{body}{part}</article></body>") for i, part in enumerate(kept + gone)]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, part in enumerate(kept):
        assert found[i] == " ".join(re.sub("<[^>]*>", " ", body + part).split())
    assert {found[i] for i in range(len(kept), len(pages))} == {"The river rose."}


def test_templates_of_small_sites_match_a_count(spark):
    rng = random.Random(8)
    sites = {f"s{k}.org": [rng.sample([f"Line {i}." for i in range(6)], 3) + [f"Own {k} {n}."] for n in range(rng.randrange(3, 7))] for k in range(12)}
    pages = [(host, n, lines) for host, own in sites.items() for n, lines in enumerate(own)]
    rows = [(i, f"http://{host}/{n}", "".join(f"<div>{line}</div>" for line in lines)) for i, (host, n, lines) in enumerate(pages)]
    rows += [(len(rows), None, "<div>Line 1.</div>"), (len(rows) + 1, "http://s0.org/none", None)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), share=0.5, least_pages=3).collect()
    texts = {r.page_id: r.text for r in found}
    for i, (host, _, lines) in enumerate(pages):
        own = sites[host] + ([[]] if host == "s0.org" else [])
        assert texts[i] == " ".join(x for x in lines if sum(x in page for page in own) < 0.5 * len(own))
    assert texts[len(pages)] == "Line 1." and texts[len(pages) + 1] == ""
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_copied_articles_are_no_template(spark):
    menu = "<div><span>Home</span> <span>Prices</span></div>"
    copy = f"<body>{menu}<div><h2>Flood</h2><p>The river rose.</div></body>"
    pages = [(i, f"https://a.example/{i}", copy) for i in range(90)]
    pages += [(i, f"https://a.example/{i}", f"<body>{menu}<div><h2>T{i}</h2><p>Text {i}.</div></body>") for i in range(90, 100)]
    pages += [(i, f"https://b.example/{i}", f"<body><article><p>{'Rain fell.' if i < 295 else i}</article></body>") for i in range(200, 300)]
    rows = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert found[0] == found[89] == "Flood The river rose." and found[95] == "T95 Text 95."
    assert found[200] == "Rain fell." and found[299] == "299"


# --- nearest neighbours -----------------------------------------------------------------------


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.normal(size=8).astype("f4")] for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 330)}  # ties
    rows = [*vectors.items(), (5, vectors[5]), (900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0 or vec_id = 5"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q, near in found.items():
        want = sorted((float(np.sqrt(((np.array(v) - np.array(vectors[q])) ** 2).sum())), i) for i, v in vectors.items() if i != q)[:10]
        assert [i for i, _ in near] == [i for _, i in want]
        assert np.allclose([d for _, d in near], [d for d, _ in want], atol=1e-12)
    assert len(found) == 34
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


# --- tokens and pieces ------------------------------------------------------------------------


def test_token_counts_equal_the_tokenizer(spark, odd):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    signs = list(" \n\t\x1c 'sdtl.,!_12²½Ⅷé漢😀") + ["the", " river", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 1024)


def test_pieces_are_lossless_and_reproducible(spark, odd, empty):
    texts = ["Hello  world ▁ a\n\n 漢𝟘\x00 z  ", "  ", "\n", "ab" * 3000, "é" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    one = {(r.doc_id, r.n_pieces): r for r in pieces.encode_texts(docs, tokenizer("piece_bpe_32k.model")).collect()}
    two = {(r.doc_id, r.n_pieces): r for r in pieces.encode_texts(docs.repartition(5), tokenizer("piece_bpe_32k.model")).collect()}
    assert one == two and all(r.lossless for r in one.values())
    assert {r.text for r in pieces.decode_pieces(pieces.encode_texts(docs, tokenizer("piece_bpe_32k.model")), tokenizer("piece_bpe_32k.model")).collect()} == {
        r.text or "" for r in docs.collect()}
    assert pieces.encode_texts(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_sampled_pieces_follow_their_weights():
    lattice = pieces.PieceLattice(tokenizer("piece_bpe_32k.model"))
    word = " rain"
    weight = {c: lattice.weight[c][1] for n in range(1, 6) for i in range(6 - n) if (c := word[i : i + n]) in lattice.weight}

    def paths(start):
        if start == len(word):
            return {(): 1.0}
        return {(p, *rest): weight[p] * w for n in range(1, 6) if (p := word[start : start + n]) in weight and len(p) == n
                for rest, w in paths(start + n).items()}

    ways = paths(0)
    total = sum(ways.values())
    found = lattice.forward({word})
    seen = lattice.sample(found, [[word] * 20_000], [1])[0].tolist()
    assert lattice.decode(seen) == (word * 20_000)[1:]
    whole = sum(i == lattice.weight[word][0] for i in seen) / 20_000
    assert abs(whole - ways[(word,)] / total) < 0.02


# --- language model ---------------------------------------------------------------------------


def test_backoff_scores_match_a_plain_loop(spark):
    texts = ["a b a c", "a b", "A b c", "", None, "b b b"]
    words = [(t or "").lower().split() for t in texts]
    pairs = [list(zip(["<s>", *w], w)) for w in words]
    want = []
    for i, w in enumerate(words):
        others = [p for k, q in enumerate(pairs) if k != i for p in q]
        rest = [x for k, v in enumerate(words) if k != i for x in v]
        total, score = sum(map(len, words)), 0.0
        for first, second in pairs[i]:
            n = others.count((first, second))
            base = sum(1 for k, q in enumerate(words) if k != i and q) if first == "<s>" else rest.count(first)
            score += np.log(n / base) if n else np.log(0.4 * max(rest.count(second), 0.5) / total)
        want.append((len(w), round(score, 4)))
    rows = lm_scores.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, round(r.log_score, 4)) for r in rows] == want
    assert rows[3].mean_log_score is None


@pytest.mark.parametrize("common_words", [2**21, 500, 0])
def test_backoff_counts_are_exact(spark, common_words):
    """Rare words count as exactly as common ones, whatever a task can hold."""
    rng = np.random.default_rng(3)
    texts = [[f"w{k}" for k in (6000 * rng.random(30) ** 2).astype(int)] for _ in range(600)]
    texts += texts[:50]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(["", *t], t))
    total, want = sum(words.values()), {}
    for i, t in enumerate(texts):
        own, own_pairs, score = Counter(t), Counter(zip(["", *t], t)), 0.0
        for first, second in zip(["", *t], t):
            n = pairs[first, second] - own_pairs[first, second]
            base = words[first] - own[first] if first else len(texts) - 1
            score += np.log(n / base) if n else np.log(0.4 * max(words[second] - own[second], 0.5) / total)
        want[i] = score
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in lm_scores.score_texts(docs, common_words=common_words).collect()}
    assert got == pytest.approx(want, abs=1e-3)


def test_backoff_scores_stay_with_their_text(spark):
    # rows that come from an aggregation can change places between two evaluations
    texts = {i: prose(i, i % 7 + 1) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(16).groupBy("doc_id").agg(F.max("text").alias("text"))
    assert {r.doc_id: r.n_words for r in lm_scores.score_texts(docs).collect()} == {i: len(t.split()) for i, t in texts.items()}


def test_backoff_odd_rows(odd, empty):
    assert lm_scores.score_texts(odd).count() == 8
    assert lm_scores.score_texts(empty).count() == 0


# --- repeated passages ------------------------------------------------------------------------


def test_repeats_match_brute_force(spark):
    rng = random.Random(8)
    shared = [prose(900 + i, rng.randrange(6, 40)) for i in range(4)]
    rows = [(i, " ".join([prose(i, rng.randrange(0, 30)), rng.choice(shared), prose(50 + i, 5), rng.choice(shared)])) for i in range(30)]
    rows += [(40, rows[0][1]), (41, "a b c " * 20), (42, None), (43, "short")]
    window = 9
    words = {i: (t or "").split() for i, t in rows}
    starts = [(tuple(w[k : k + window]), i, k) for i, w in words.items() for k in range(len(w) - window + 1)]
    times = {}
    for s, _, _ in starts:
        times[s] = times.get(s, 0) + 1
    gone = {(i, j) for s, i, k in starts if times[s] > 1 for j in range(k, k + window)}
    for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window).collect():
        assert (r.text or "").split() == [w for j, w in enumerate(words[r.doc_id]) if (r.doc_id, j) not in gone]
        assert (r.n_words, r.n_removed) == (len(words[r.doc_id]), sum(i == r.doc_id for i, _ in gone))


def test_repeats_odd_rows(odd, empty):
    rows = repeats.remove_repeats(odd).collect()
    assert len(rows) == 8 and {r.score for r in rows} == {"x"}
    assert [r.n_removed for r in rows if r.doc_id == 5] == [60, 60]
    assert repeats.remove_repeats(empty).count() == 0


# --- licences and benchmark leaks -------------------------------------------------------------


def test_licences(spark, odd, empty):
    rows = [(1, prose(1, 9) + ".\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0. " + prose(2, 9)), (2, "All rights reserved"), (3, prose(3, 9))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (1, "CC-BY-NC-4.0"), (2, "all-rights-reserved"), (3, None)}
    assert all(r.licence is None for r in licences.find_licences(odd).collect())
    assert licences.find_licences(empty).count() == 0


def test_licences_across_lines_and_in_full(spark):
    whole = {r.licence: r.text for r in licences.default_notices(spark).collect() if len(r.text) > 1000}
    header = {k: v[0] for k, v in licences.HEADERS.items()}
    texts = [
        ("MIT", "notes, released under\nthe MIT License, on rivers"),
        ("CC-BY-4.0", prose(1, 30) + " which is licensed under CC BY 4.0 and free to share"),
        *((k, prose(2, 40) + "\n" + re.sub(r"(.{50}\S*) ", r"\1\n# ", t) + "\n" + prose(3, 40)) for k, t in header.items()),
        *((k, prose(4, 40) + "\n" + t + "\n" + prose(5, 900)) for k, t in whole.items()),
        (None, "Released under the bridge, licensed under no terms; the rights are reserved"),
        (None, prose(6, 3000)),
    ]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {}
    for r in licences.find_licences(rows).collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {i: {k} for i, (k, _) in enumerate(texts)}


def test_leaks_survive_changed_words(spark, odd, empty):
    items = spark.createDataFrame([(1, prose(70, 30)), (2, prose(71, 30)), (3, None), (4, "few words")], "item_id long, text string")
    changed = prose(70, 30).split()
    for k in (6, 14, 22):
        changed[k] = "other"
    rows = [(1, prose(1, 50) + " " + " ".join(changed) + " " + prose(2, 9)), (2, prose(71, 30).upper()), (3, prose(3, 200)), (4, "few words")]
    found = decontaminate.mark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.item_ids for r in found} == {1: [1], 2: [2], 3: [], 4: [4]}
    assert not any(r.contaminated for r in decontaminate.mark_leaks(odd, items).collect())
    assert decontaminate.mark_leaks(empty, items).count() == 0
    assert not any(r.contaminated for r in decontaminate.mark_leaks(odd, items.limit(0)).collect())


def test_every_overlap_has_a_seed():
    for n in range(decontaminate.LEAST_WORDS, decontaminate.OVERLAP + 1):
        masks = decontaminate.MASKS if n >= 10 else (*decontaminate.MASKS, decontaminate.SHORT_ITEMS_MASK)
        for changed in itertools.combinations(range(n), n - math.ceil(n * decontaminate.EQUAL)):
            assert any(
                all(m == "0" or at + o not in changed for o, m in enumerate(mask))
                for mask in masks for at in range(n - len(mask) + 1)
            ), (n, changed)


def test_leaks_with_every_fourth_word_changed_and_of_short_items(spark):
    texts = {1: prose(80, 40), 2: prose(81, 13), 3: prose(82, 8), 4: prose(83, 3), 5: prose(84, 5)}
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")

    def changed(k, places):
        return " ".join("other" if i in places else w for i, w in enumerate(texts[k].split()))

    rows = [
        (1, prose(1, 250) + " " + changed(1, range(3, 40, 4)) + " " + prose(2, 300)), (2, changed(2, (2, 5, 8))),
        (3, prose(3, 700) + " " + changed(3, (2, 5))), (4, prose(4, 254) + " " + texts[4] + " " + prose(5, 9)),
        (5, texts[5]), (6, changed(2, (2, 5, 8, 10))), (7, changed(4, (1,))),
    ]
    found = decontaminate.mark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.item_ids for r in found} == {1: [1], 2: [2], 3: [3], 4: [4], 5: [5], 6: [], 7: []}


def test_a_leak_without_id_drops_no_other_document(spark, tmp_path):
    spark.createDataFrame([(1, prose(90, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, prose(90, 30)), (None, prose(91, 30)), (2, prose(92, 30)), (3, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, prose(91, 30)), (2, prose(92, 30)), (3, None)}


def test_pipeline_stages_with_odd_rows_and_clashing_columns(spark, tmp_path):
    # texts and labels made up for the test; "zonk" stands for an insult
    root = str(tmp_path)
    spark.createDataFrame([(1, prose(90, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int(i < 160)) for i in range(100, 220)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    rows = [(i, prose(i, 20) + (" you zonker" if toxic else "")) for i, toxic in labels]
    odd = [(1, None), (2, ""), (3, " \t"), (4, prose(4, 30) * 200), (None, prose(5, 40)), (6, prose(6, 50)), (6, prose(6, 50))]
    names = ("score", "marks", "of", "own", "row", "n_words", "n_chars")
    docs = spark.createDataFrame([(i, t, *range(7)) for i, t in rows + odd], "doc_id long, text string, " + ", ".join(f"{c} long" for c in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root)
        assert left.columns == docs.columns
        found = left.collect()
        assert {r.doc_id for r in found} >= {1, 2, 3, 4, None, 6} | set(range(160, 220))
        assert all((r.score, r.marks, r.of, r.own, r.row, r.n_words) == (0, 1, 2, 3, 4, 5) for r in found)
        assert name != "toxicity" or sum(r.doc_id in range(100, 160) for r in found) < 10
        assert stage(spark, docs.limit(0), root).isEmpty()


def test_tile_of_vectors_finds_the_nearest_among_outliers_and_copies(monkeypatch):
    monkeypatch.setattr(neighbours, "EXACT_PAIRS", 200)
    some = np.random.default_rng(3)
    found = some.normal(size=(900, 8))
    found[::50] *= 1e6
    found[300:600] = found[:300]
    ids, asked = np.arange(900), np.arange(0, 900, 45)
    parts = list(neighbours.nearest_in_tile(asked, found[asked], ids, found, 10))
    got = [(int(q), float(d), int(i)) for part in parts for q, i, d in zip(*part)]
    expected = []
    for q in asked:
        away = np.sqrt(((found - found[q]) ** 2).sum(axis=1))
        expected += sorted((int(q), float(d), int(i)) for i, d in zip(ids, away) if i != q)[:10]
    assert got == expected and len(parts) > 1
