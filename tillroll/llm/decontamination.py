"""Benchmark items in training texts: BM25 retrieval with block-max pruning.

The test items form a small inverted index whose postings lie in blocks of
items.  Every text is cut into cells as long as the longest item, so an item
that was copied into a text lies within two neighbouring cells, a passage.
Each passage is a query for all items whose BM25 score reaches a share of the
score that the item gives itself:

1. the best any item can get from a passage's terms rules out most passages;
2. the best that a block of items can get, from maxima stored with the index,
   rules out most blocks, whose postings are skipped;
3. postings of the blocks left are added up.

No bound is below the true score, so nothing above the threshold is lost.  A
retrieved item counts as leaked if the passage holds enough of its question's
word runs and of its answer's words.

Punctuation at the edges of words does not count, because a copied item often
stands in quotes or has a mark after its last word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.text_arrays import Words, shingles_of, text_buffer, text_slices, words_of

K1, B = 1.2, 0.75
BLOCK_ITEMS = 32
SCORE_SHARE = 0.6
OVERLAP = 0.8
RUN_WORDS = 5
MAX_BENCHMARK_CHARS = 200_000_000

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("score_share", T.DoubleType()),
    T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType()),
]))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SENTENCE = re.compile(r"[.?!]\s+(?=\S)|\n+(?=\S)")


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence or line of an item is its answer, the rest the question.

    An item of one sentence is its own question and answer.
    """
    cuts = [m.end() for m in _SENTENCE.finditer(text)]
    return (text[:cuts[-1]], text[cuts[-1]:]) if cuts else (text, text)


def _kinds_of_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Which ASCII bytes are punctuation, and which pairs of first and last byte of longer characters are."""
    single, longer = np.zeros(256, bool), np.zeros((1 << 16, 64), bool)
    for code in range(1 << 16):
        if unicodedata.category(chr(code))[0] in "PS":
            raw = chr(code).encode()
            if len(raw) == 1:
                single[code] = True
            else:
                longer[int.from_bytes(raw[:-1]), raw[-1] & 63] = True
    return single, longer


_ASCII_MARK, _LONG_MARK = _kinds_of_bytes()


def _marks(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to punctuation or symbols of up to three bytes."""
    mark = _ASCII_MARK[data]
    for size, low, high in ((2, 0xC2, 0xDF), (3, 0xE2, 0xEF)):
        first = np.flatnonzero((data >= low) & (data <= high))
        lead = data[first].astype(np.int64)
        if size == 3:
            lead = lead << 8 | data[first + 1]
        first = first[_LONG_MARK[lead, data[first + size - 1] & 63]]
        for k in range(size):
            mark[first + k] = True
    return mark


def bare_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without the punctuation at their edges; words of nothing else stay as they are."""
    spots = np.flatnonzero(_marks(data))
    if len(spots):
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        new = (np.diff(spots, prepend=-2) != 1) | border[spots]
        first = np.flatnonzero(new)
        starts, ends = spots[first], spots[np.append(first[1:], len(spots)) - 1] + 1
        opens = border[starts] | _SPACE[data[starts - 1]]
        closes = border[ends] | _SPACE[data[np.minimum(ends, len(data) - 1)]]
        data = data.copy()
        data[spots[np.repeat(opens != closes, np.diff(first, append=len(spots)))]] = 0x20
    return words_of(data, offsets)


def _words(text: str) -> Words:
    return bare_words(*text_buffer(pa.array([text], pa.string())))


def _spans(first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The places from ``first[row]`` up to ``first[row + 1]`` of all ``rows``."""
    sizes = first[rows + 1] - first[rows]
    return np.repeat(first[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Item:
    item_id: int
    question: np.ndarray  # hashes of word runs
    question_width: int
    answer: np.ndarray  # hashes of words


class ItemIndex:
    """Postings, term bounds and block bounds of all test items."""

    def __init__(self, rows: list[tuple[int, str]], score_share: float = SCORE_SHARE):
        cut = [(item_id, text, _words(text)) for item_id, text in rows]
        cut = [row for row in cut if len(row[2].hashes)]
        self.items = []
        for item_id, text, _ in cut:
            question, answer = map(_words, question_and_answer(text))
            width = min(RUN_WORDS, len(question.hashes))
            self.items.append(Item(item_id, np.unique(shingles_of(question, width)[0]), width, np.unique(answer.hashes)))
        lengths = np.array([len(w.hashes) for _, _, w in cut], np.int64)
        self.cell = int(lengths.max(initial=1))
        counted = [np.unique(w.hashes, return_counts=True) for _, _, w in cut]
        hashes = np.concatenate([h for h, _ in counted] or [np.empty(0, np.uint64)])
        item = np.repeat(np.arange(len(cut)), [len(h) for h, _ in counted])
        count = np.concatenate([c for _, c in counted] or [np.empty(0)])
        self.terms, term = np.unique(hashes, return_inverse=True)
        seen = np.bincount(term, minlength=len(self.terms))
        rarity = np.log(1 + (len(cut) - seen + 0.5) / (seen + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1)) if len(cut) else lengths
        impact = rarity[term] * count * (K1 + 1) / (count + norm[item])
        self.needed = score_share * np.bincount(item, impact, len(cut))
        order = np.lexsort((item, term))
        term, self.item, self.impact = term[order], item[order], impact[order]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.term_bound = np.maximum.reduceat(self.impact, self.first[:-1]) if len(self.terms) else np.empty(0)
        # Each term's postings lie in runs, one per block of items, whose best impact is kept.
        block = self.item // BLOCK_ITEMS
        first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.run_block, self.run_postings = block[first], np.append(first, len(term))
        self.run_bound = np.maximum.reduceat(self.impact, first) if len(first) else np.empty(0)
        self.term_runs = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        starts = np.arange(0, len(cut), BLOCK_ITEMS)
        self.block_needed = np.minimum.reduceat(self.needed, starts) if len(cut) else np.empty(0)

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that reach their threshold for distinct ``terms``, with their scores."""
        runs = _spans(self.term_runs, terms)
        block = self.run_block[runs]
        bound = np.bincount(block, self.run_bound[runs], len(self.block_needed))
        postings = _spans(self.run_postings, runs[(bound >= self.block_needed - 1e-9)[block]])
        if not len(postings):
            return []
        scores = np.bincount(self.item[postings], self.impact[postings], len(self.items))
        return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= self.needed - 1e-9)]

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, dict]]:
        """The leaked items of each text, by item number."""
        words = bare_words(data, offsets)
        found: list[dict[int, dict]] = [{} for _ in range(len(offsets) - 1)]
        if not len(self.terms) or not len(words.hashes):
            return found
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words.hashes)
        owner = words.owners()
        cells = -(-np.diff(words.ptr) // self.cell)
        first = np.cumsum(cells) - cells
        cell = first[owner[known]] + (known - words.ptr[owner[known]]) // self.cell
        key = np.unique(cell * len(self.terms) + term[known])
        cell, term = np.divmod(key, len(self.terms))
        bound = np.bincount(cell, self.term_bound[term], cells.sum() + 1)
        text_of = np.repeat(np.arange(len(cells)), cells)
        paired = np.append(text_of[1:] == text_of[:-1], False)
        best = bound[:-1] + np.where(paired, bound[1:], 0)
        limit = self.needed.min() - 1e-9
        edges = np.searchsorted(cell, np.arange(cells.sum() + 2))
        for k in np.flatnonzero(best >= limit):
            text = text_of[k]
            terms = np.unique(term[edges[k]:edges[k + 1 + paired[k]]])
            for item, score in self.retrieve(terms):
                start = words.ptr[text] + (k - first[text]) * self.cell
                passage = words.hashes[start:min(start + 2 * self.cell, words.ptr[text + 1])]
                leak = self._verify(item, score, passage)
                if leak and leak["question_overlap"] >= found[text].get(item, leak)["question_overlap"]:
                    found[text][item] = leak
        return found

    def _verify(self, number: int, score: float, passage: np.ndarray) -> dict | None:
        item = self.items[number]
        whole = Words(passage, np.array([0, len(passage)]), passage, passage)
        question = np.isin(item.question, shingles_of(whole, item.question_width)[0]).mean()
        answer = np.isin(item.answer, passage).mean()
        if min(question, answer) < OVERLAP:
            return None
        share = score / self.needed[number] * SCORE_SHARE
        return {"item_id": item.item_id, "score_share": share, "question_overlap": question, "answer_overlap": answer}


def build_index(benchmark: DataFrame) -> ItemIndex:
    """Index the test items (item_id, text); null and empty ones are left out.

    Every task holds the whole index, so a benchmark of more than
    MAX_BENCHMARK_CHARS characters is refused.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; split it into parts of {MAX_BENCHMARK_CHARS}")
    return ItemIndex(sorted((r.item_id, r.text) for r in rows.collect()))


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``leaks``: the benchmark items that each text holds.

    Whole texts are searched; a null text counts as empty and holds none.  A
    column named leaks is replaced.  No shuffle.
    """
    index = build_index(benchmark)
    docs = docs.select([c for c in docs.columns if c != "leaks"])
    kind = pa.list_(pa.struct([
        ("item_id", pa.int64()), ("score_share", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()),
    ]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            leaks = [list(found.values()) for found in index.leaks(*text_buffer(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaks, kind)], [*batch.schema.names, "leaks"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("leaks", LEAKS)]))
