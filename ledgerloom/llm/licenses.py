"""Finding licence notices in documents, with DataFrame expressions only.

Texts are cut into overlapping windows of two word shingles. Each window has
two MinHash bands, one for an order of the hashes and one for the reverse
order. One of two shingles is always smallest in one of the orders, so a
window that holds a template's shingle is certain to share a band with the
template. Whatever the bands retrieve is then checked exactly: the share of the
template's shingles that stand near the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import with_evaluated

SHINGLE = 5
ORDERS = (0, -1)  # XOR with -1 reverses the order of signed hashes

# Notices as their licences word them.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "Licensed under the BSD License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as a table: license_id and text."""
    return spark.createDataFrame([(k, t) for k, texts in NOTICES.items() for t in texts], "license_id string, text string")


def with_hashes(texts: DataFrame) -> DataFrame:
    """``texts`` plus hashes of all runs of five words, without the rows that have fewer words.

    Words are runs of letters and digits in lower case.
    """
    words = F.split(F.btrim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ", -1)
    rows = with_evaluated(texts.where("text is not null"), "words", words).where(F.size("words") >= SHINGLE)
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE),
                         lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE))))
    return with_evaluated(rows, "hashes", hashes).drop("words")


def band_keys(hashes: str) -> Column:
    """For each order the smallest hash of every window, in place order; the last window has one shingle."""
    def smallest(order: int) -> Column:
        return F.transform(hashes, lambda h, i: F.least(h.bitwiseXOR(F.lit(order)),
                                                        F.get(hashes, i + 1).bitwiseXOR(F.lit(order))))

    return F.concat(*map(smallest, ORDERS))


def single_keys(hashes: str) -> Column:
    """What ``band_keys`` may hold for a window in which only one shingle is the template's."""
    return F.flatten(F.transform(hashes, lambda h: F.array(*(h.bitwiseXOR(F.lit(order)) for order in ORDERS))))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, containment: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): doc_id, license_id, containment and word, its place in the text.

    A notice counts if at least ``containment`` of a template's shingles stand
    together. Where several templates fit, as for two versions of a licence, the
    one with the largest share counts, then the longest. ``templates`` has
    license_id and text, by default ``notice_templates``. It is a list kept by
    people and becomes part of the plan. Templates of fewer than five words are
    never found.

    Null, empty and short texts have no notice. Rows equal in doc_id and text
    count as one; a null doc_id is returned as such. Empty tables give an empty
    result, and other columns are ignored.
    """
    known = with_hashes(templates or notice_templates(docs.sparkSession)).distinct()
    keyed = known.select("license_id", F.array_distinct("hashes").alias("template"), F.explode(
        F.array_union(band_keys("hashes"), single_keys("hashes"))).alias("key"))
    keys = sorted({r["key"] for r in keyed.select("key").collect()})
    wanted = F.split(F.lit(",".join(map(str, keys))), ",").cast("array<long>") if keys else F.array().cast("array<long>")

    hashed = with_hashes(docs.select("doc_id", F.xxhash64("text").alias("row"), "text")).drop("text")
    banded = with_evaluated(hashed, "keys", band_keys("hashes"))
    banded = with_evaluated(banded, "found", F.array_intersect("keys", wanted))
    hits = (banded.where(F.size("found") > 0)
            .withColumn("hit", F.explode(F.filter(
                F.transform("keys", lambda k, i: F.struct(k.alias("key"), F.pmod(i, F.size("hashes")).alias("at"))),
                lambda x: F.array_contains("found", x["key"]))))
            .select("doc_id", "row", "hashes", "hit.key", "hit.at"))
    length = F.size("template")
    near = F.slice("hashes", F.greatest(F.lit(1), F.col("at") + 2 - length), 2 * length)
    share = F.size(F.array_intersect("template", near)) / length
    best = F.max(F.struct(share.alias("containment"), length.alias("length"), "license_id")).alias("best")
    return (hits.join(F.broadcast(keyed), "key").groupBy("doc_id", "row", "at").agg(best)
            .where(F.col("best.containment") >= containment)
            .groupBy("doc_id", "row", "best.license_id")
            .agg(F.max("best.containment").alias("containment"), F.min("at").cast("long").alias("word")).drop("row"))
