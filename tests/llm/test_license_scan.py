"""Licence notices against a plain count of shared word runs."""

import random
import re

from tillroll.llm import license_scan


def words_in(text):
    return re.findall(r"[a-z0-9é]+", (text or "").lower())


def runs(text, width=5):
    words = words_in(text)
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def holds(text, notice):
    width = min(5, len(words_in(notice)))
    return len(runs(notice, width) & runs(text, width)) >= 0.8 * len(runs(notice, width))


def test_matches_equal_a_plain_comparison(spark):
    rng = random.Random(4)
    words = ["the", "of", "license", "under", "version", "été", "2", "terms"]
    rows = [(1, None, 0), (2, "", 0), (3, "the mit license", 0), (3, "Released under the MIT License.", 0), (3, "Released under the MIT License.", 0)]
    names = list(license_scan.NOTICES)
    for k in range(10, 400):
        text = [rng.choice(words) for _ in range(rng.randrange(300))]
        if k % 2:
            notice = license_scan.NOTICES[names[k % len(names)]].upper().split()
            if k % 3 == 0:
                notice[rng.randrange(len(notice))] = "x"
            at = rng.randrange(len(text) + 1)
            text[at:at] = notice
        rows.append((k, " ".join(text) + ".", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, s int")
    got = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    expected = sorted(
        (doc_id, name) for doc_id, text, _ in rows for name, notice in license_scan.NOTICES.items()
        if holds(text, notice)
    )
    assert got == expected and len(got) > 100


def test_own_notices_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g " * 20_000)], "doc_id long, text string")
    assert license_scan.scan_licenses(docs, {"own": "b c d e f g a b"}).collect() == [(1, "own", 1.0)]
    assert license_scan.scan_licenses(docs, {"short": "a b", "other": "b a", "blank": "..."}).collect() == [(1, "short", 1.0)]
    assert license_scan.scan_licenses(docs, {}).count() == 0
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_short_notices_and_usual_wordings(spark):
    """Made-up texts around the wordings that licences recommend."""
    texts = {
        "All-rights-reserved": "Copyright 2020 Example. All rights\nreserved.",
        "LGPL": "modify it under the terms of the GNU Lesser General Public License as published",
        "AGPL": "modify it under the terms of the GNU Affero General Public License as published",
        "CC0-1.0": "CC0 1.0 Universal",
        "ISC-text": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "CC-BY-4.0-name": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "": "All reserved rights, all rights are reserved",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(k, name) for k, name in enumerate(texts) if name}
