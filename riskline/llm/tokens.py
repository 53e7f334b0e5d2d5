"""Token ids of whole texts with a public vocabulary file.

Natural text repeats its words, so each Python worker keeps the ids of the words
it has met and gives only new ones to the tokenizer's model.
"""
from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskline.llm import words

#: Words whose ids a worker keeps, with and without punctuation; beyond that it starts anew.
REMEMBERED = 500_000


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """A lower-case word vocabulary that gives the same ids as its tokenizer, but looks repeated words up."""

    #: What the tokenizer gets unchanged: characters that Python treats differently, and special tokens.
    WHOLE = regex.compile(r"[\x1c-\x1f\u0345\u03a3\u0130]|<\|")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        if [x["type"] for x in (*spec["normalizer"]["normalizers"], *steps)] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            raise ValueError(f"{path} is not a lower-case vocabulary of words")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.by_hash: dict[int, bytes] = {}
        self.by_piece: dict[str, bytes] = {}
        # How the model writes each byte, read off characters that hold it.
        samples = [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x10000, 0x400), *range(0x10000, 0x110000, 0x8000)]
        show = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {b: shown for c in map(chr, samples) for b, shown in zip(c.encode(), show(c)[0][0])}

    def _word(self, word: str) -> bytes:
        if self.WHOLE.search(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        out = []
        for piece in self.pieces(unicodedata.normalize("NFC", word).lower()):
            if (ids := self.by_piece.get(piece)) is None:
                shown = piece.encode().decode("latin-1").translate(self.letters)
                ids = self.by_piece[piece] = np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
            out.append(ids)
        return b"".join(out)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each whole text as little-endian 32-bit integers, without special tokens; null has none."""
        first, hashes, data, begin, end = words.find_words(texts, words.NON_SPACE)
        for known in (self.by_hash, self.by_piece):
            if len(known) > REMEMBERED:
                known.clear()
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        found = list(map(self.by_hash.get, names := distinct.tolist()))
        for k in [k for k, ids in enumerate(found) if ids is None]:
            found[k] = self.by_hash[names[k]] = self._word(data[begin[at[k]]:end[at[k]]].tobytes().decode())
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, start = np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size
        size = size[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = flat[np.repeat(start[word] - ends[:-1], size) + np.arange(ends[-1])]
        for low, high in zip(ends[first[:-1]].tolist(), ends[first[1:]].tolist()):
            yield ids[low:high]


@lru_cache(1)
def load(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, kept for all tasks of a worker."""
    return WordTokenizer(path)


def encode_batch(batch: pa.RecordBatch, path: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of each row, the ids ending with ``end_id``."""
    for piece in words.slices(batch):
        for doc_id, ids in zip(piece.column("doc_id").to_pylist(), load(path).encode(piece.column("text"))):
            yield doc_id, np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
