"""Token ids of many texts at once, encoding each distinct word once.

A word is taken with the white space before it. Byte-level tokenizers start a token at such white
space and word tokenizers drop it, so a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text that are encoded together.
CHUNK_BYTES = 8_000_000
#: Put between words; texts that hold it are encoded whole.
_GAP = "\x1f"
#: Words of which Python objects are made at the same time.
_ENCODED_TOGETHER = 10_000
#: White space in the sense of the tokenizers' own patterns.
_SPACE = r"\s\v\x{1c}-\x{1f}\x{85}\pZ"
#: A letter or digit and a punctuation mark, between which tokens never reach. Apostrophes may open a token with letters.
_BEFORE_MARK = r"([\p{Latin}0-9])([!-&(-/:-@\[-`{-~])"


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``pool[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _by_parts(marked: pa.Array, ids_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and how many each has, from those of the distinct parts between gaps (pool, starts, lengths)."""
    split = pc.split_pattern(marked, _GAP)
    parts = split.flatten().dictionary_encode()
    pool, starts, lengths = ids_of(parts.dictionary.to_numpy(zero_copy_only=False))
    at = parts.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths[at])])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    return _gather(pool, starts[at], lengths[at]), np.diff(ends)


class TextEncoder:
    """Ids of texts under one tokenizer; words met before are looked up."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_GAP, *added])  # a token of this kind may take in several words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts, self.lengths = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        ids, lengths = [], []
        for i in range(0, len(texts), _ENCODED_TOGETHER):
            some = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + _ENCODED_TOGETHER], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(some), "<u4"))
            lengths += map(len, some)
        return _join(ids), np.array(lengths, np.int64)

    def _places(self, words: np.ndarray) -> np.ndarray:
        """Where the ids of each word are kept; new words are encoded first."""
        new = [w for w in words if w not in self.known]
        if new and len(self.known) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = words.tolist()
        if new:
            ids, lengths = self._encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths, self.pool = np.concatenate([self.lengths, lengths]), np.concatenate([self.pool, ids])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{_GAP} "), "\n", f"{_GAP}\n")
        runs = pc.match_substring_regex(texts, rf"[{_SPACE}][ \n]")  # white space in a row stays with the next word
        if pc.any(runs).as_py():
            marked = pc.replace_with_mask(marked, runs, pc.replace_substring_regex(
                texts.filter(runs), rf"([^{_SPACE}])([ \n])", rf"\1{_GAP}\2"))
        def known_ids(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            place = self._places(words)
            return self.pool, self.starts[place], self.lengths[place]

        def parts_ids(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, lengths = _by_parts(pc.replace_substring_regex(pa.array(words, pa.string()), _BEFORE_MARK, rf"\1{_GAP}\2"), known_ids)
            return ids, np.cumsum(lengths) - lengths, lengths

        return _by_parts(marked, parts_ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row as unsigned 32-bit numbers, and how many each text has; null texts have none."""
        texts = texts.fill_null("")
        parts, at = [], 0
        cuts = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
        for size in np.unique(cuts, return_counts=True)[1].tolist():
            chunk = texts.slice(at, size)
            at += size
            whole = pc.match_substring_regex(chunk, self.whole)
            ids, lengths = self._by_words(chunk.filter(pc.invert(whole)))
            if pc.any(whole).as_py():
                others, more = self._encode(chunk.filter(whole).to_pylist())
                order = np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))
                ids, lengths = np.concatenate([ids, others]), np.concatenate([lengths, more])
                starts = np.cumsum(lengths) - lengths
                ids, lengths = _gather(ids, starts[order], lengths[order]), lengths[order]
            parts.append((ids, lengths))
        return _join([p[0] for p in parts]).astype("<u4"), _join([p[1] for p in parts])


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process, which keeps its words from one task to the next."""
    return TextEncoder(tokenizer_json)
