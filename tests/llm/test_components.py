"""Connected components against a plain union of sets."""

import random

import numpy as np
import pytest

from tillroll.llm.components import connected_components, contract
from tillroll.llm.id_filter import possible_matches


def plain(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_up_links(seed):
    rng = random.Random(seed)
    links = [(rng.randrange(-50, 400), rng.randrange(-50, 400)) for _ in range(180)]
    links += [(1000 + k, 1001 + k) for k in range(60)] + [(2000, 2001 + k) for k in range(50)] + [(7, 7), (3000, 3001), (3000, 3001)]
    rng.shuffle(links)
    return links


def test_contraction():
    links = made_up_links(1)
    nodes, lowest = contract(*np.array(links).T)
    assert dict(zip(nodes, lowest)) == {n: c for n, c in plain(links).items() if n != c}


@pytest.mark.parametrize("partitions", [1, 40])
def test_components(spark, partitions):
    links = made_up_links(partitions)
    rows = spark.createDataFrame(links, "a long, b long").repartition(partitions)
    got = connected_components(rows).collect()
    linked = {n for link in links if link[0] != link[1] for n in link}
    assert len(got) == len(linked)
    assert {r.node: r.component for r in got} == {n: c for n, c in plain(links).items() if n in linked}
    assert connected_components(rows.limit(0)).count() == 0


def test_the_id_filter_keeps_every_match_and_little_else(spark):
    docs = spark.range(-500, 20_000).withColumnRenamed("id", "doc_id")
    wanted = docs.where("doc_id % 40 = 0")
    kept = possible_matches(docs, wanted)
    assert kept.where("doc_id % 40 = 0").count() == wanted.count()
    assert kept.count() < wanted.count() + 20
    assert possible_matches(docs, wanted.limit(0)).count() == 0


def test_node_with_most_links(spark):
    """A star, whose links lie in many tasks, with a chain behind it and pairs aside."""
    star = [(1_000, other) for other in range(1_001, 6_000)]
    chain = [(5_999, 999), (999, 7), (7, 6_500)]
    pairs = [(n, n + 1) for n in range(10_000, 12_000, 2)]
    rows = spark.createDataFrame(star + chain + pairs, "a long, b long").repartition(16)
    got = dict(connected_components(rows).collect())
    assert got == dict.fromkeys([7, 999, *range(1_000, 6_000), 6_500], 7) | {n: n - n % 2 for n in range(10_000, 12_000)}
