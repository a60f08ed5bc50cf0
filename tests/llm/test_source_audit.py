"""Source divergence against whole-number arithmetic over plain counters."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def plain(rows, min_docs=3, top=200):
    counts, docs, result = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]

        def share(group):
            total = sum(group[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (group[t] + 1) // total for t in kept}

        groups = {source: group for (other, source), group in counts.items() if other == lang}
        p = {source: share(group) for source, group in groups.items()}
        q = share(sum(groups.values(), Counter()))
        for one, group in groups.items():
            pairs = {two: sum((p[one][t] - p[two][t]) ** 2 // p[two][t] for t in kept) for two in groups if two != one}
            typical = {t: (p[one][t] - q[t]) ** 2 // q[t] for t in kept if group[t] and p[one][t] > q[t]}
            for part, values, ranks in (("pair", pairs, None), ("term", typical, top)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:ranks]
                result += [(lang, one, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(result)


def rows_for(seed):
    """Made-up texts: shared and own words, mixed case, nulls, groups without terms."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "été", "x", "ÉT", "漢") for b in ("a", "Q", "zé", "ii", "ß")]
    rows = [(None, "en", "a"), ("", "en", "b"), ("12 .. 3", "en", "none"), ("solo", "one", None), ("x " * 30_000, None, None), ("x", None, "b")]
    for k in range(300):
        source = rng.choice("aaaabcd")
        text = [rng.choice(words[ord(source) % 7:]) for _ in range(rng.randrange(40))]
        rows.append((rng.choice([" ", "-", "_9"]).join(text), rng.choice(["en", "en", "fr", None]), source))
    return rows + rows[:40]


@pytest.mark.parametrize("block", [1, 300, 400_000])
def test_equals_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(source_audit, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(source_audit.Block, "full", lambda self: sum(map(len, self.counts.values())) > block)
    rows = rows_for(block)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(5)
    got = sorted(tuple(r) for r in source_audit.audit_sources(docs, top_terms=7).collect())
    assert got == plain(rows, top=7)


def test_runs_merge_in_term_order():
    block, parts = [source_audit.Block() for _ in range(3)], []
    for k, texts in enumerate((["b a", "a"], ["c b b"], ["a", "d"])):
        for text in texts:
            block[k].add("en", f"s{k}", text)
        parts += block[k].run(1)
    merged = list(source_audit.merge_parts(iter(sorted(parts, key=lambda p: p["first"]))))
    assert merged == [(b"a", 3, {"s0": 2, "s2": 1}), (b"b", 2, {"s0": 1, "s1": 2}), (b"c", 1, {"s1": 1}), (b"d", 1, {"s2": 1})]


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
