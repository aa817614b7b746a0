"""License notices in documents: MinHash bands over text windows retrieve templates, containment confirms them.

Shingles run over all words of a document, across line and sentence ends, so wrapping does not matter.
Windows are as long as the template they are compared with and start at every shingle. A band is the
lowest of a window's shingles under one hash. A window that holds four fifths of the template has at
least two thirds of all their shingles in common with it, so that eight bands miss it once in 6,500 times.
Two bands can only be equal where the template's lowest shingle itself stands: windows are cut around
these places and nowhere else, and no collision is lost.

Only DataFrame functions run here, and no text is shuffled: the templates' bands are a small table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.llm.words import let

# Usual wordings of license notices, by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL": ("You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}
SHINGLE = 5
MIN_CONTAINED = 0.8
BANDS = 8
# Cells of the table that tells at once whether a shingle can be the lowest of a template.
CELLS = 1 << 14
SENTENCE_END = "[.!?]+[^\\p{L}\\p{N}]*[ \\t-\\r]+|\\n"


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _shingles(text: Column) -> Column:
    """A hash of every five consecutive words."""
    starts = lambda h: F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE - 1), F.lit(0)))
    joined = lambda h: F.transform(starts(h), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE))))
    return let(F.transform(_words(text), lambda w: F.xxhash64(w)), joined)


def _templates(spark: SparkSession, notices: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Each template's shingles with, per band, the one that is lowest under the band's hash."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    wanted = spark.createDataFrame(rows, "license string, text string").select("license", F.array_distinct(_shingles(F.col("text"))).alias("wanted"))
    ranked = F.transform("wanted", lambda x: F.struct(F.xxhash64(x, "band").alias("rank"), x.alias("shingle")))
    return (
        wanted.where(F.size("wanted") > 0)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .select("license", "wanted", "band", F.array_min(ranked).alias("lowest")).select("license", "wanted", "band", "lowest.*")
    )


def _collides(back: Column, onwards: Column) -> Column:
    """Whether a window of the template's length around a place has the template's value in a band.

    ``back`` holds the shingles from the place backwards, ``onwards`` those that follow it.
    """
    length = F.size("wanted")
    before = F.slice(back, 1, length)
    around = F.transform(F.concat(F.reverse(before), F.slice(onwards, 1, length - 1)), lambda x: F.xxhash64(x, "band"))
    return F.exists(F.sequence(F.lit(1), F.size(before)), lambda start: F.array_min(F.slice(around, start, length)) == F.col("rank"))


def _places(text: Column, possible: Callable[[Column], Column], reach: int) -> Column:
    """Where a text has a possible shingle: the shingles from there back and onwards, and the sentences back."""
    sentences = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda s, i: F.array_repeat(i, F.size(_words(s)))))
    back = lambda x, i: F.reverse(F.slice(x, F.greatest(i + 1 - reach, F.lit(1)), F.least(i + 1, F.lit(reach + 1))))
    place = lambda s, n, i: F.struct(F.get(s, i).alias("shingle"), back(s, i).alias("back"), F.slice(s, i + 2, reach).alias("onwards"), back(n, i).alias("sentences"))
    found = lambda s, n: F.filter(F.transform(s, lambda x, i: F.when(possible(x), place(s, n, i))), lambda p: p.isNotNull())
    return let(_shingles(text), lambda s: let(sentences, lambda n: found(s, n)))


def find_notices(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """``doc_id``, ``license``, ``sentence`` and ``contained`` for each notice found in ``docs``.

    ``sentence`` is where the notice begins and counts from 0; ``contained`` is the share of the
    template's shingles, at least 0.8. Of wordings of one license that begin in a sentence the best
    counts. Documents without a notice, null and empty texts give no row. Repeated rows give their
    notices once.
    """
    templates = _templates(docs.sparkSession, notices).collect()
    known = docs.sparkSession.createDataFrame(templates, "license string, wanted array<long>, band int, rank long, shingle long")
    lowest = sorted({t.shingle for t in templates})
    cells = {x % CELLS for x in lowest}
    table = F.split(F.lit(",".join("1" if c in cells else "0" for c in range(CELLS))), ",").cast("array<boolean>")
    possible = lambda x: F.get(table, F.pmod(x, F.lit(CELLS)).cast("int")) & F.array_contains(F.lit(lowest), x)
    likely = docs.where(F.exists(_shingles(F.col("text")), possible))
    longest = max((len(t.wanted) for t in templates), default=0)
    places = likely.select("doc_id", F.explode_outer(_places(F.col("text"), possible, longest + SHINGLE)).alias("p"))
    reach = F.size("wanted") + SHINGLE
    near = F.slice("p.back", 1, reach + 1)
    share = F.size(F.array_intersect("wanted", F.concat(near, F.slice("p.onwards", 1, reach)))) / F.size("wanted")
    # The template's first shingle that stands here or before is where the notice begins.
    begin = F.filter(F.transform("wanted", lambda x: F.array_position(near, x)), lambda n: n > 0)[0]
    return (
        places.join(F.broadcast(known), F.col("p.shingle") == F.col("shingle"))
        .where(_collides(F.col("p.back"), F.col("p.onwards")))
        .select("doc_id", "license", F.get("p.sentences", (begin - 1).cast("int")).alias("sentence"), share.alias("contained"))
        .where(F.col("contained") >= MIN_CONTAINED)
        .groupBy("doc_id", "license", "sentence").agg(F.max("contained").alias("contained"))
    )
