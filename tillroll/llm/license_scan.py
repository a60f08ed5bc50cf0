"""Licence notices in texts: MinHash retrieval, then exact containment.

A text's words are cut into overlapping windows of six words, two words apart.
Each window has two five-word shingles, so every shingle of the text lies in
exactly one window.  A band is the shingle that comes first under one random
order; a window retrieves the templates with which it shares a band.  A notice
of just one shingle agrees with its window in half of the bands on average, so
14 bands miss it less than once in ten thousand times, and longer notices far
more rarely.  A retrieved template matches if the text holds enough of its
shingles.  A notice of fewer than five words matches where all its words follow
each other.  Everything is a built-in function on one row: no shuffle, no Python.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW_SHINGLES = 2
BANDS = 14
CONTAINMENT = 0.8

# Usual wordings with which texts declare their licence.
NOTICES = {
    "AGPL": "under the terms of the GNU Affero General Public License",
    "AGPL-name": "licensed under the GNU Affero General Public License",
    "All-rights-reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-name": "Apache License 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC0-name": "under CC0",
    "CC0-text": "waived all copyright and related or neighboring rights to",
    "EPL": "under the terms of the Eclipse Public License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL": "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "GPL-name": "licensed under the GNU General Public License",
    "ISC": "under the ISC License",
    "ISC-text": "distribute this software for any purpose with or without fee is hereby granted",
    "LGPL": "under the terms of the GNU Lesser General Public License",
    "LGPL-name": "licensed under the GNU Lesser General Public License",
    "MIT": "Released under the MIT License",
    "MIT-name": "licensed under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
for _code, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES[f"CC-{_code}-4.0"] = f"Licensed under CC {_code} 4.0"
    NOTICES[f"CC-{_code}-4.0-name"] = f"Creative Commons {_name} 4.0 International"
    NOTICES[f"CC-{_code}-3.0"] = f"Licensed under CC {_code} 3.0"
    NOTICES[f"CC-{_code}-3.0-name"] = f"Creative Commons {_name.replace('NoDerivatives', 'NoDerivs')} 3.0 Unported"

_random = random.Random(11)
ORDERS = [_random.getrandbits(64) - (1 << 63) for _ in range(BANDS)]


def once(column: Column, name: str) -> Column:
    """``column`` computed one time per row, however often ``name`` is used afterwards.

    The optimizer does not copy an expression past a generator.
    """
    return F.explode(F.array(column)).alias(name)


def _shingle_table(texts: DataFrame, keep: str) -> DataFrame:
    """``keep``, ``codes`` and ``s``: hashes of all words of letters and digits, in lower case, and of their five-word runs."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    codes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
    texts = texts.select(keep, once(codes, "codes"))
    last = F.size("codes") - SHINGLE_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(F.col("codes"), i + k) for k in range(SHINGLE_WORDS))))
    return texts.select(keep, "codes", once(runs, "s"))


def _bands(at: Column) -> list[Column]:
    """The band shingles of the window whose first shingle has position ``at`` in ``s``."""
    window = [F.get(F.col("s"), at + k) for k in range(WINDOW_SHINGLES)]
    return [F.least(*(h.bitwiseXOR(F.lit(order)) for h in window)) for order in ORDERS]


def _in_a_row(name: str, codes: list[int]) -> Column:
    """A full match of the notice ``name`` if its words follow each other in ``codes``, else null."""
    places = F.sequence(F.lit(0), F.size("codes") - 1)
    here = lambda i: reduce(Column.__and__, [F.get(F.col("codes"), i + k) == code for k, code in enumerate(codes)])
    has_all = reduce(Column.__and__, [F.array_contains("codes", F.lit(code)) for code in codes])
    return F.when(has_all & F.exists(places, here), F.struct(F.lit(name).alias("license"), F.lit(1.0).alias("containment")))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Find the notices in each text: doc_id, license, containment, one row per match.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``notices`` maps
    names to texts.  A match needs the share ``containment`` of the notice's
    shingles anywhere in the text, or all words of a shorter notice in a row.  A
    notice without words matches nothing.  Null and
    empty texts match nothing; repeated rows match each on its own.
    """
    notices = NOTICES if notices is None else notices
    spark: SparkSession = docs.sparkSession
    texts = spark.createDataFrame(list(notices.items()), "name string, text string")
    templates = _shingle_table(texts, "name")
    starts = F.sequence(F.lit(0), F.greatest(F.size("s") - WINDOW_SHINGLES, F.lit(0)))
    rows = templates.select(
        "name", "codes", F.array_distinct("s").alias("shingles"), F.transform(starts, lambda i: F.array(*_bands(i))).alias("windows")
    ).collect()
    known = [row for row in rows if row.shingles]
    short = [row for row in rows if row.codes and not row.shingles]
    if not known and not short:
        return spark.createDataFrame([], "doc_id long, license string, containment double")
    keys = [sorted({window[band] for row in known for window in row.windows}) for band in range(BANDS)]

    found = _shingle_table(docs, "doc_id")
    firsts = F.when(F.size("s") > 0, F.sequence(F.lit(0), F.size("s") - 1, F.lit(WINDOW_SHINGLES))).otherwise(F.array().cast("array<int>"))
    hit = lambda i: reduce(Column.__or__, [band.isin(part) for band, part in zip(_bands(i), keys)])
    matches = F.array().cast("array<struct<license:string,containment:double>>")
    if short:
        matches = F.filter(F.array(*(_in_a_row(row.name, row.codes) for row in short)), lambda m: m.isNotNull())
    found = found.select("doc_id", "s", once(F.filter(firsts, hit), "hits"), matches.alias("short"))
    found = found.where((F.size("hits") > 0) | (F.size("short") > 0))
    bands = F.flatten(F.transform("hits", lambda i: F.array(*_bands(i))))
    table = F.array(*(
        F.struct(
            F.lit(row.name).alias("license"), F.array(*map(F.lit, row.shingles)).alias("shingles"),
            F.array(*(F.lit(k) for k in sorted({k for w in row.windows for k in w}))).alias("bands"),
        )
        for row in known
    )).cast("array<struct<license:string,shingles:array<bigint>,bands:array<bigint>>>")
    retrieved = F.transform(
        F.filter(table, lambda t: F.arrays_overlap(t["bands"], F.col("own"))),
        lambda t: F.struct(
            t["license"].alias("license"), (F.size(F.array_intersect(t["shingles"], F.col("s"))) / F.size(t["shingles"])).alias("containment")
        ),
    )
    matched = found.select("doc_id", "s", "short", once(bands, "own")).select("doc_id", F.explode(F.concat("short", retrieved)).alias("m"))
    return matched.select("doc_id", "m.license", "m.containment").where(F.col("containment") >= containment)
