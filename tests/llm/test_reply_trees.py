"""Reply trees: paths against a plain walk, ranking, and reversible formatting."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import reply_trees

MESSAGE = "tree_id long, message_id long, parent_id long, role string, text string, score double"


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb", "", "\\", "<s>"]),
                          st.lists(st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "\\", "\n", "<", "/s>", "x"])).map("".join))))
def test_format_is_reversible(turns):
    text, spans = reply_trees.format_turns(turns)
    assert reply_trees.parse_turns(text) == turns
    learnt = [reply_trees.unescape(text[a:b]) for a, b in spans]
    assert learnt == [t for role, t in turns if role == "assistant"]
    assert text.count("</s>") == text.count("<s>") == len(turns) and "[INST]" not in text


def test_paths_equal_a_plain_walk(spark):
    rng = random.Random(5)
    parents = {(t, m): rng.randrange(m) if m and rng.random() > 0.05 else None for t in (1, 2) for m in range(60)}
    parents |= {(3, m): m - 1 if m else None for m in range(100)}
    parents |= {(4, 0): 1, (4, 1): 0, (4, 2): 1}  # made-up circle: no root
    parents[(5, 7)] = 99  # its parent is missing
    rows = [(t, m, p, "user", f"{t}.{m}", 0.0) for (t, m), p in parents.items()]
    got = reply_trees.root_to_leaf_paths(spark.createDataFrame(rows, MESSAGE)).collect()
    expected = set()
    for tree, leaf in parents:
        if tree == 4 or any(t == tree and p == leaf for (t, _), p in parents.items()):
            continue
        node, steps = leaf, 0
        while node is not None and (tree, node) in parents:
            expected.add((tree, leaf, node, steps))
            node, steps = parents[tree, node], steps + 1
    assert {(r.tree_id, r.leaf_id, r.message_id, r.steps) for r in got} == expected
    assert len(got) == len(expected)


def test_best_branches_come_first(spark):
    rows = [(1, 1, None, "user", "ask", 1.0), (1, 2, 1, "assistant", "poor", 0.0), (1, 3, 1, "assistant", "good", 5.0),
            (1, 4, 1, "assistant", None, None), (1, 4, 1, "assistant", None, None)]
    got = reply_trees.format_conversations(spark.createDataFrame(rows, MESSAGE), branches=2).orderBy("branch").collect()
    assert [reply_trees.parse_turns(r.formatted)[1][1] for r in got] == ["good", "poor"]
    assert reply_trees.format_conversations(spark.createDataFrame([], MESSAGE)).count() == 0


def test_plain_conversations_with_odd_rows(spark):
    # Made-up turns: a null turn, role and text, a repeated row and a tie.
    rows = [(1, 1, "assistant", "b", 9), (1, 0, "user", "a", 9), (1, 0, "user", "a", 9), (1, None, None, None, 9), (2, 0, "assistant", "é", 9)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, score int")
    formatted = reply_trees.format_conversations(reply_trees.linear_messages(conversations))
    got = {r.conv_id: r for r in reply_trees.conversation_digests(formatted).collect()}
    assert got[1].n_turns == 4 and got[2].loss_chars == 1
    assert got[1].turns_sha256 == hashlib.sha256(b"\n\nuser\na\nuser\na\nassistant\nb\n").hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"b").hexdigest()
