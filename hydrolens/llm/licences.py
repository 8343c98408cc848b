"""Licences in texts: word windows compared with licence templates by their word pairs.

Templates are short notices, the headers that licences recommend for files, and whole licence
texts. A window reaches across lines and sentences. A template's longest word pairs, of which a
match must hold some, choose the few places where windows are compared.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolens.llm.words import hashed, plain_words
from hydrolens.session import stored

#: Notices by licence, in the wordings that authors use. Callers may pass a table of their own.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "BSD-3-Clause": ("Released under the 3-Clause BSD License.", "Licensed under the BSD 3-Clause License."),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU GPL v2."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL v3."),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Released under CC0 1.0 Universal.",),
    "all-rights-reserved": ("All rights reserved.",),
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by"
    " the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program"
    " is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
#: Headers that licences recommend for source files.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by"
        ' applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
        " governing permissions and limitations under the License.",
    ),
    "GPL-2.0": (_GNU.format("General Public License", 2),),
    "GPL-3.0": (_GNU.format("General Public License", 3),),
    "LGPL-3.0": (_GNU.format("Lesser General Public License", 3),),
    "AGPL-3.0": (_GNU.format("Affero General Public License", 3),),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
#: Least Dice coefficient of a match.
LEAST_DICE = 0.8
#: Word pairs of templates, and texts with likely matches, that are broadcast; more are shuffled.
BROADCAST_PAIRS = 2_000_000
BROADCAST_TEXTS = 1_000_000


def default_notices(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the known notices, file headers and whole licence texts."""
    rows = [(k, t) for known in (NOTICES, HEADERS) for k, v in known.items() for t in v]
    for file in sorted(files("hydrolens.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        rows.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    return spark.createDataFrame(rows, "licence string, text string")


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words, in order."""
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_compact(F.zip_with(words, rest, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))


def _templates(notices: DataFrame, least: float) -> DataFrame:
    """One row per notice: its distinct word pairs, and what a match needs.

    A match lacks at most ``spare`` of the ``m`` distinct pairs, so it holds ``needed`` or more of
    the ``anchors``, the pairs with the most letters. Windows have ``lengths`` pairs.
    """
    words = notices.where("licence is not null").select("licence", plain_words(F.col("text")).alias("w")).distinct()
    rest = F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0)))
    both = F.array_compact(F.zip_with("w", rest, lambda a, b: F.when(b.isNotNull(), F.struct(
        (-F.length(a) - F.length(b)).alias("letters"), F.xxhash64(F.xxhash64(a), F.xxhash64(b)).alias("pair")))))
    sized = words.select("licence", F.xxhash64("licence", "w").alias("notice"), F.size(both).alias("long"), F.array_sort(F.array_distinct(both)).alias("ranked"))
    m = F.size("ranked")
    spare = (m - F.ceil(m * least / (2 - least))).cast("int")
    most = F.greatest(F.floor(F.col("long") * (2 - least) / least), F.col("long")).cast("int")
    anchors = F.least(m, spare + 1 + F.floor((m - spare) / 4).cast("int"))
    return sized.where("long > 0").select(
        "licence", "notice", m.alias("m"), (anchors - spare).alias("needed"), most.alias("size"),
        F.sequence("long", most, F.greatest(F.floor(F.col("long") / 4).cast("int"), F.lit(1))).alias("lengths"),
        F.transform("ranked", lambda x: x["pair"]).alias("pairs"), F.transform(F.slice("ranked", F.lit(1), anchors), lambda x: x["pair"]).alias("anchors"),
    )


def find_licences(docs: DataFrame, notices: DataFrame | None = None, least: float = LEAST_DICE) -> DataFrame:
    """``doc_id``, ``licence`` and ``dice`` for every row of ``docs`` and every licence found in it.

    Windows as long as a notice, and up to half as long again, are compared with it wherever they
    begin. A row without any match is returned once, with a null licence; so are null and empty
    texts. Rows that share a ``doc_id`` share the result. Where passages of several licences lie
    on each other, the closest counts; ties go to the last licence by name. Notices of one word
    match nothing.
    """
    notices = default_notices(docs.sparkSession) if notices is None else notices
    known = stored(_templates(notices, least), "licences")
    small = (known.agg(F.sum("m")).first()[0] or 0) <= BROADCAST_PAIRS

    def held(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # Blocks of a text in which windows may begin: those with enough anchors of a notice.
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    anchors = held(known.select("notice", "needed", "size", F.explode("anchors").alias("pair")))
    words = texts.select("row", hashed(plain_words(F.col("text"))).alias("words"))
    # outer explodes: the others add a filter that would compute the arrays twice
    hits = words.select("row", F.posexplode_outer(_pairs(F.col("words"))).alias("at", "pair")).join(anchors, "pair")
    block = F.floor(F.col("at") / F.col("size")).cast("int")
    likely = (
        hits.select("row", "notice", "needed", "size", F.explode(F.array(block, block - 1)).alias("block")).where("block >= 0")
        .groupBy("row", "notice", "needed", "size", "block").agg(F.count("*").alias("n")).where("n >= needed")
        .groupBy("row").agg(F.collect_list(F.struct("notice", "block", "size")).alias("places"))
    )
    likely = stored(likely, "likely")
    if likely.count() <= BROADCAST_TEXTS:
        likely = F.broadcast(likely)

    # The word pairs of each block and the one after it, which windows reach into.
    parts = (
        texts.join(likely, "row").select("doc_id", "row", "places", hashed(plain_words(F.col("text"))).alias("words"))
        .select("doc_id", "row", "places", _pairs(F.col("words")).alias("found"))
        .select("doc_id", "row", F.explode(F.transform("places", lambda p: F.struct(
            p["notice"].alias("notice"), p["block"].alias("block"), F.slice("found", p["block"] * p["size"] + 1, 2 * p["size"]).alias("part")))).alias("place"))
        .select("doc_id", "row", "place.*").join(held(known.select("notice", "licence", "m", "size", "lengths")), "notice")
        .select("doc_id", "row", "notice", "licence", "m", "size", "lengths", "block",
                F.posexplode("part").alias("at", "pair"))
        .join(held(known.select("notice", F.explode("pairs").alias("pair"), F.lit(1).alias("own"))), ["notice", "pair"], "left")
    )
    # A pair counts once in a window, at its first place. So it adds to the windows that begin after
    # its last occurrence and reach it; sums over these changes give the distinct pairs of each window.
    place = ["doc_id", "row", "notice", "block"]
    last = F.coalesce(F.lag("at").over(Window.partitionBy(*place, "pair").orderBy("at")), F.lit(-1))
    own = F.coalesce("own", F.lit(0))
    changes = (
        parts.withColumn("last", last).withColumn("length", F.explode("lengths"))
        .select(*place, "licence", "m", "size", "length", F.explode(F.array(
            F.struct(F.greatest(F.col("last") + 1, F.col("at") - F.col("length") + 1).alias("start"), F.lit(1).alias("n"), own.alias("both")),
            F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("n"), (-own).alias("both")),
        )).alias("c")).select("*", "c.*")
    )
    so_far = Window.partitionBy(*place, "length").orderBy("start")  # with all changes at the same start
    n, both = F.sum("n").over(so_far), F.sum("both").over(so_far)
    passages = (
        changes.select(*place, "licence", "size", "length", "start", (2 * both / (n + F.col("m"))).alias("dice"))
        .where((F.col("dice") >= least) & (F.col("start") < F.col("size")))
        .groupBy(*place, "licence", "size").agg(F.max(F.struct("dice", -F.col("length"), -F.col("start"))).alias("best"))
        .select("doc_id", "row", F.struct("best.dice", "licence").alias("match"),
                (F.col("block") * F.col("size") - F.col("best.col3")).alias("first"), (-F.col("best.col2")).alias("length"))
    )
    # A passage counts if none that is closer lies on its middle.
    middle = F.col("first") + F.floor(F.col("length") / 2)
    found = (
        passages.select("doc_id", "row", "match", middle.alias("middle"), F.explode(F.sequence("first", F.col("first") + F.col("length") - 1)).alias("at"))
        .groupBy("doc_id", "row", "at").agg(F.max("match").alias("best"), F.max(F.when(F.col("at") == F.col("middle"), F.col("match"))).alias("own"))
        .where("own = best").groupBy(F.col("doc_id").alias("of"), F.col("best.licence").alias("licence")).agg(F.max("best.dice").alias("dice"))
    )
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "licence", "dice")
