"""Byte-level BPE of long texts by tree concatenation.

A text longer than one leaf is halved until every part fits a leaf.  The leaves
are encoded independently, then neighbours are joined pair by pair up the tree.
A cut can fall inside a word, so the tokens around each join are encoded again
as one window; the window grows until its outer tokens equal those that both
sides already had, and then replaces the tokens it covers.  The ids equal those
of encoding the whole text at once, while no single call sees more than a leaf
or a window: a run of a million letters costs no more per letter than prose.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tillroll.llm.text_arrays import text_slices

LEAF_CHARS = 4096
WINDOW_TOKENS = 12
AGREE_TOKENS = 4

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TreeEncoder:
    """Encodes and decodes texts with one byte-level BPE vocabulary.

    ``vocabulary_json`` is the text of a vocabulary file of the tokenizers
    library whose ids rise in the order of the merges.
    """

    def __init__(self, vocabulary_json: str, leaf_chars: int = LEAF_CHARS):
        file = json.loads(vocabulary_json)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.leaf_chars = leaf_chars
        self.special = set(special)
        self.leaf = tiktoken.Encoding("leaf", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token

    def _encode_leaf(self, text: str) -> np.ndarray:
        return self.leaf.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def _bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def _inside_character(self, token: int) -> bool:
        return self.token_bytes[token][0] & 0xC0 == 0x80

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring parts as one text."""
        size = WINDOW_TOKENS
        while True:
            a, b = max(len(left) - size, 0), min(size, len(right))
            while a > 0 and self._inside_character(left[a]):
                a -= 1
            while b < len(right) and self._inside_character(right[b]):
                b += 1
            ids = self._encode_leaf((self._bytes(left[a:]) + self._bytes(right[:b])).decode())
            same_left = a == 0 or np.array_equal(ids[:AGREE_TOKENS], left[a:][:AGREE_TOKENS])
            same_right = b == len(right) or np.array_equal(ids[-AGREE_TOKENS:], right[:b][-AGREE_TOKENS:])
            if same_left and same_right:
                return np.concatenate([left[:a], ids, right[b:]])
            size *= 2

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, equal to those of encoding it in one call."""
        parts = 1
        while parts * self.leaf_chars < len(text):
            parts *= 2
        cuts = [len(text) * k // parts for k in range(parts + 1)]
        level = [self._encode_leaf(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        while len(level) > 1:
            level = [self._join(a, b) for a, b in zip(level[::2], level[1::2])]
        return level[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; broken UTF-8 is replaced."""
        return self._bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tree_encoder(vocabulary_json: str, leaf_chars: int = LEAF_CHARS) -> TreeEncoder:
    """One encoder per vocabulary and Python process."""
    return TreeEncoder(vocabulary_json, leaf_chars)


def encode_and_decode(docs: DataFrame, vocabulary_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encode every text and decode it again.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    ids (array of int), decoded.  A null or empty text gives no ids and an empty
    decoded text.  Repeated rows are encoded each on its own.  No shuffle: each
    task encodes the rows that it reads.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tree_encoder(vocabulary, leaf_chars)
        for batch in text_slices(batches):
            ids = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([encoder.decode(x) for x in ids], pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per document of ``encode_and_decode``: token count and digests of ids and text.

    ids_sha256 covers the ids as little-endian unsigned 32-bit integers,
    decoded_sha256 the decoded text in UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
