"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

LOCAL_LINKS = 2_000_000
# A node counts as heavy with more than this share of all links, so there are few of them.
HEAVY_SHARE = 1 / 1000


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every node of ``a`` and ``b`` to the smallest node it is connected with."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _contract_partitions(links: DataFrame) -> DataFrame:
    """``contract`` within each task, before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for batch in batches:
            a.append(batch.column(0).to_numpy())
            b.append(batch.column(1).to_numpy())
            if sum(map(len, a)) > LOCAL_LINKS:
                x, y = contract(np.concatenate(a), np.concatenate(b))
                if len(x) > LOCAL_LINKS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["node", "lower"])
                    x, y = x[:0], y[:0]
                a, b = [x], [y]
        if a:
            x, y = contract(np.concatenate(a), np.concatenate(b))
            yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["node", "lower"])

    return links.mapInArrow(run, "node long, lower long")


def _finished(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select("node", "lower").union(links.select("lower", F.lit(None).cast("long")))
    state = ends.groupBy("node").agg(F.min("lower").alias("low"), F.max("lower").alias("high"), F.count_if(F.col("lower").isNull()).alias("root"))
    return state.where("low != high or (low is not null and root > 0)").isEmpty()


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest id that each node is linked to, itself included, and its number of links."""
    return links.groupBy("node").agg(F.min("lower").alias("low"), F.count("*").alias("links")).select(
        "node", F.least("node", "low").alias("low"), "links")


def _with_lowest(links: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """``links`` with the ``low`` of their node.

    Those of heavy nodes get it from a broadcast table, which has fewer than
    1 / HEAVY_SHARE rows, and are dealt over all tasks of the join.
    """
    heavy = lowest.where(F.col("links") > max(total * HEAVY_SHARE, 1)).select("node", F.col("low").alias("known"))
    spread = links.join(F.broadcast(heavy), "node", "left").withColumn(
        "salt", F.when(F.col("known").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("lower")))
    # 0 for every row, but not as a literal: the optimizer would take that out of the join's keys.
    others = lowest.select("node", F.pmod("links", F.lit(1)).alias("salt"), "low")
    return spread.join(others, ["node", "salt"], "left").select("node", "lower", F.coalesce("known", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    Takes the first two columns of ``links``, ids of type long.  Links are
    contracted within each task first.  Every further pass lets each node hand
    the smallest id it knows to its larger neighbours, then to its smaller
    ones; both halves keep the components and shorten the paths, until each
    node points at the smallest of its component.  The links of a node with
    very many are spread over all tasks.
    """
    a, b = links.columns[:2]
    links = stored(_contract_partitions(links.select(a, b).where(F.col(a) != F.col(b))), "links")
    while not _finished(links):
        total = 2 * links.count()
        both = links.union(links.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        up = _with_lowest(both, _lowest(both), total).where("lower > node").select(
            F.col("lower").alias("node"), F.col("low").alias("lower"))
        low = _lowest(up)
        down = _with_lowest(up, low, total).where("lower != low").select(F.col("lower").alias("node"), F.col("low").alias("lower"))
        links = stored(_contract_partitions(down.union(low.select("node", F.col("low").alias("lower")))), "links")
    roots = links.select(F.col("lower").alias("node"), F.col("lower").alias("component"))
    return links.select("node", F.col("lower").alias("component")).union(roots).distinct()
