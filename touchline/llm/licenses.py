"""Find licence statements in documents.

Texts and templates are compared as sets of five-word shingles. Only texts that share a shingle with
some template can match, so the others are left out first. The rest are cut into windows of
one or more sizes, each overlapping the next by half, so that a template always lies
inside a window at most four times its length. Windows and templates with an equal
MinHash in any band are candidates; with 32 bands of one hash each, a window that
holds a template is retrieved with a probability over 99.9 %. For candidates the share of the
template's shingles that the window contains is computed exactly.

Only built-in functions run. Templates are a short list given by the caller; they are part
of the query plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 32

# Short notices by which texts state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


_GPL = "terms of the GNU General Public License as published by the Free Software Foundation; "
_LEADS = ("licensed under the", "released under the", "distributed under the", "available under the",
          "published under the", "provided under the", "terms of the")
# Other wordings, headers of source files, and passages that only one licence's text has. A name of five words or
# more stands alone, as it also heads the licence's text.
WORDINGS = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License",
                   "Apache License Version 2.0, January 2004"),
    "MIT": (*(f"{lead} MIT License" for lead in _LEADS),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU General Public License v3",
                f"{_GPL}either version 3 of the License", f"{_GPL}version 3 of the License"),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2",
                f"{_GPL}either version 2 of the License", f"{_GPL}version 2 of the License"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0",),
    "BSD-3-Clause": ("the 3-Clause BSD License", "the BSD 3-Clause License",
                     "contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
TEMPLATES = {name: (notice, *WORDINGS[name]) for name, notice in NOTICES.items()}


def _shingles(text: Column) -> Column:
    """Hashes of a text's five-word shingles, in order; words are lower-case letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.when(
        F.size(w) < SHINGLE, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))))[0]


def _least(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))


def _bands(shingles: Column) -> Column:
    """The smallest of a set's hashes under each of ``BANDS`` hash functions."""
    return F.array(*[_least(shingles, band) for band in range(BANDS)])


def scan_licenses(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] | None = None,
                  containment: float = 0.8) -> DataFrame:
    """Licences stated in ``docs(doc_id, text)``: one row per document and licence. A licence
    has one template or several, of which one is enough.

    Returns ``doc_id, license, containment`` (the largest share of a template's shingles
    in one window) and ``first_word``, where the first such window starts. Templates need five words
    or more. Documents without a statement, null and empty texts and rows without an id give no row;
    repeated rows count as one document.
    """
    spark = docs.sparkSession
    templates = TEMPLATES if templates is None else templates
    listed = sorted({(name, t) for name, own in templates.items() for t in ((own,) if isinstance(own, str) else own)})
    rows = (spark.createDataFrame(listed, "license string, template string")
            .select("license", F.array_distinct(_shingles(F.col("template"))).alias("wanted"),
                    F.size(_shingles(F.col("template"))).alias("length")).collect())
    if short := [r["license"] for r in rows if not r["length"]]:
        raise ValueError(f"templates of fewer than {SHINGLE} words: {short}")
    known = spark.createDataFrame(
        [(r["license"], r["wanted"], 2 << math.ceil(math.log2(r["length"]))) for r in rows],
        "license string, wanted array<bigint>, size int")
    all_wanted = F.array(*[F.lit(x) for x in sorted({x for r in rows for x in r["wanted"]})])
    sizes = sorted({2 << math.ceil(math.log2(r["length"])) for r in rows})

    hit = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
           .select("doc_id", _shingles(F.col("text")).alias("shingles"))
           .where(F.arrays_overlap("shingles", all_wanted)))
    windows = hit.select("doc_id", "shingles", F.explode(F.array(*map(F.lit, sizes))).alias("size")).select(
        "doc_id", "shingles", "size", F.explode(F.sequence(
            F.lit(1), F.size("shingles"), (F.col("size") / 2).cast("int"))).alias("start"))
    windows = windows.select("doc_id", "size", "start", F.expr("slice(shingles, start, size)").alias("held"))
    # Only windows with a template's shingle can match.
    windows = windows.where(F.arrays_overlap("held", all_wanted))
    keyed = windows.select("*", F.posexplode(_bands(F.col("held"))).alias("band", "least"))
    template_bands = known.select(
        "license", "wanted", "size", F.posexplode(_bands(F.col("wanted"))).alias("band", "least"))
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    return (keyed.join(F.broadcast(template_bands), ["size", "band", "least"])
            .withColumn("containment", share).where(F.col("containment") >= containment)
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), (F.min("start") - 1).alias("first_word")))
