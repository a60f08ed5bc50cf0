"""Training conversations from reply trees.

Messages point to the message they answer.  Iterative self-joins double the
distance of each pointer, so all root-to-leaf paths are known after as many
joins as the logarithm of the longest path.  Branches of a tree are ranked by
their mean message score and each chosen path becomes one formatted
conversation with the spans that a model should learn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import checkpoint_dir

OPEN, CLOSE = "<s>", "</s>"
CONTROL = (OPEN, CLOSE, "[INST]", "[/INST]")
_BREAKS = re.compile("|".join(["\\\\", *map(re.escape, CONTROL)]))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(f"{OPEN}((?:\\\\.|[^\\\\\n])*)\n(.*?){CLOSE}", re.DOTALL)


def escape(text: str) -> str:
    """Break every control string in ``text`` with a backslash; double backslashes."""
    return _BREAKS.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for (role, text) turns, and the spans of the assistant's texts in it."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head = OPEN + escape(role).replace("\n", "\\\n") + "\n"
        body = escape(text)
        start = length + len(head)
        if role == "assistant":
            spans.append((start, start + len(body)))
        parts += [head, body, CLOSE]
        length = start + len(body) + len(CLOSE)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every path from a root to a leaf: tree_id, leaf_id, message_id, steps above the leaf.

    Takes tree_id, message_id and parent_id.  A parent that is null or missing
    makes its message a root.  Messages that answer each other in a circle have
    no root and lie on no path.
    """
    checkpoint_dir(messages.sparkSession)
    ids = messages.select("tree_id", "message_id")
    links = messages.select("tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("up"))
    jumps = links.join(ids.withColumnRenamed("message_id", "up"), ["tree_id", "up"], "left_semi").checkpoint()
    parents = jumps.select("tree_id", F.col("up").alias("message_id"))
    paths = ids.join(parents, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), F.col("message_id").alias("node"), F.lit(0).alias("steps")
    )
    parented = jumps.select("tree_id", "node")
    reach, live, before = 1, jumps.count(), None
    while live and live != before:
        higher = paths.join(jumps, ["tree_id", "node"]).select(
            "tree_id", "leaf_id", F.col("up").alias("node"), (F.col("steps") + reach).alias("steps")
        )
        paths = paths.union(higher).checkpoint()
        further = jumps.select("tree_id", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = jumps.join(further, ["tree_id", "up"]).select("tree_id", "node", F.col("top").alias("up")).checkpoint()
        reach, before, live = 2 * reach, live, jumps.count()
    if live:
        roots = paths.join(parented, ["tree_id", "node"], "left_anti").select("tree_id", "leaf_id")
        paths = paths.join(roots, ["tree_id", "leaf_id"], "left_semi")
    return paths.withColumnRenamed("node", "message_id")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the ``branches`` best paths of each tree.

    Takes tree_id, message_id, parent_id, role, text and score; other columns
    are ignored.  Returns tree_id, leaf_id, branch (1 is the best), n_turns,
    formatted, loss_spans (start and end in code points).  Null roles and texts
    count as empty, null scores as 0; equal means are ranked by leaf_id.  Of
    rows that repeat a message_id in a tree, the smallest counts.
    """
    fields = F.struct(
        "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    messages = messages.groupBy("tree_id", "message_id").agg(F.min(fields).alias("m")).select(
        "tree_id", "message_id", "m.*"
    )
    path = Window.partitionBy("tree_id").orderBy(F.desc("mean_score"), "leaf_id")
    turns = root_to_leaf_paths(messages).join(messages, ["tree_id", "message_id"])
    chosen = (
        turns.groupBy("tree_id", "leaf_id")
        .agg(
            F.avg("score").alias("mean_score"),
            F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("place"), "role", "text"))).alias("turns"),
        )
        .withColumn("branch", F.row_number().over(path))
        .where(F.col("branch") <= branches)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("tree_id"), batch.column("leaf_id"), batch.column("branch"),
                    pa.array([len(t) for t in batch.column("turns")], pa.int64()),
                    pa.array([text for text, _ in rows], pa.string()),
                    pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in rows], spans_type),
                ],
                ["tree_id", "leaf_id", "branch", "n_turns", "formatted", "loss_spans"],
            )

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return chosen.select("tree_id", "leaf_id", "branch", "turns").mapInArrow(
        run,
        "tree_id long, leaf_id long, branch int, n_turns long, formatted string, "
        "loss_spans array<struct<start:long,end:long>>",
    )


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each answers the one before.

    Turns are ordered by turn, then role and text; null turns come first.
    Repeated rows are separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text",
    ).withColumns({"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its spans."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [parse_turns(t) for t in texts]
            spans = batch.column("loss_spans").to_pylist()
            learnt = ["".join(unescape(t[s["start"]:s["end"]]) for s in part) for t, part in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("tree_id"),
                    pa.array([len(t) for t in turns], pa.int64()),
                    pa.array([digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns], pa.string()),
                    pa.array([len(t) for t in learnt], pa.int64()),
                    pa.array([digest(t) for t in learnt], pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
