"""Word-level BPE ids for many texts, encoding every distinct word once.

The vocabularies meant here lower-case the text, drop white space and mark the
end of each word, so the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm.tree_bpe import byte_alphabet

CACHE_WORDS = 400_000

# How the vocabulary splits a word after normalising it.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Control characters that Python counts as white space and Unicode does not.
_CONTROLS = regex.compile("[\x1c-\x1f]")
_WORD = regex.compile(r"[^\s]+")
_END = "\x00"


class WordEncoder:
    """Ids of texts by a word-end BPE vocabulary (the text of its JSON file)."""

    def __init__(self, vocabulary_json: str):
        self.library = Tokenizer.from_str(vocabulary_json)
        self.library.no_truncation()
        self.library.no_padding()
        file = json.loads(vocabulary_json)
        alphabet = byte_alphabet()
        suffix = file["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in file["added_tokens"]]
        ranks = {}
        for token, i in file["model"]["vocab"].items():
            if token not in self.special:
                ends = token.endswith(suffix)
                plain = token.removesuffix(suffix) if ends else token
                ranks[bytes(alphabet[c] for c in plain) + _END.encode() * ends] = i
        self.space = ranks[b" "]
        self.merges = tiktoken.Encoding(
            "words", pat_str=f"[^{_END} ]+{_END}| ", mergeable_ranks=ranks, special_tokens={}
        )
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and append their ids to the word table."""
        joined = self.library.normalizer.normalize_str(" ".join(words))
        rare = _END in joined or any(s in w for s in self.special for w in words if "<" in w)
        if rare or joined.count(" ") != len(words) - 1:
            each = [e.ids for e in self.library.encode_batch(words, add_special_tokens=False)]
            flat = np.array([i for ids in each for i in ids], np.uint32)
            ends = np.cumsum([len(ids) for ids in each])
        else:
            marked = self.merges.encode_to_numpy(_PARTS.sub(rf"\g<0>{_END}", joined) + " ")
            borders = np.flatnonzero(marked == self.space)
            flat = np.delete(marked, borders)
            ends = borders - np.arange(len(borders))
        first = len(self.index)
        self.index.update(zip(words, range(first, first + len(words))))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        cut = [_WORD.findall(t) if _CONTROLS.search(t) else t.split() for t in texts]
        if len(self.index) > CACHE_WORDS:
            self._forget()
        words = [w for part in cut for w in part]
        new = set(words).difference(self.index)
        if new:
            self._learn(list(new))
        places = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        sizes = self.ends[places + 1] - self.ends[places]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(upto[-1]) + np.repeat(self.ends[places] - upto[:-1], sizes)
        borders = np.concatenate([[0], np.cumsum([len(part) for part in cut])]).astype(np.int64)
        return self.ids[take], np.diff(upto[borders])


@lru_cache(maxsize=2)
def word_encoder(vocabulary_json: str) -> WordEncoder:
    """One encoder per vocabulary and Python process."""
    return WordEncoder(vocabulary_json)
