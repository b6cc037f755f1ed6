r"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE merges apply to.

The words are the matches of this pattern, computed with array comparisons of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import tokenizers

from jobledger.llm.arrays import run_start_mask

# This byte never occurs in valid UTF-8, so it can delimit texts. It forms its own word and produces no tokens.
SEPARATOR = b"\xff"

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _EDGE, _BLANK, _LETTER, _NUMBER, _OTHER = range(6)
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_SEPARATOR_CODE_POINT = ord(SEPARATOR.decode("utf-8", "surrogateescape"))


def join_texts(texts: Sequence[bytes]) -> bytes:
    """Concatenate the texts, terminating each with `SEPARATOR`."""
    return SEPARATOR.join([*texts, b""])


def split_at_offsets(data: bytes, starts: np.ndarray) -> pa.ListArray:
    """Split `join_texts` output into one word list per text, given the start offsets of words and separators."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    separator_indices = np.flatnonzero(
        np.frombuffer(data, np.uint8)[starts] == ord(SEPARATOR)
    )
    return pa.ListArray.from_arrays(np.append(0, separator_indices + 1), words)


class WordSplitter:
    """Splits texts into words. Each match of `atomic_tokens` is kept as one word and acts as a text boundary."""

    def __init__(self, atomic_tokens: Iterable[bytes] = ()):
        longest_first = sorted(atomic_tokens, key=len, reverse=True)
        self._whole = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._kinds[_SEPARATOR_CODE_POINT] = _EDGE
        # Character classes depend on the Unicode version, so classify each character with the tokenizers library.
        self._removers = {
            char_class: tokenizers.normalizers.Replace(tokenizers.Regex(pattern), "")
            for char_class, pattern in _CLASSES.items()
        }

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        data = join_texts(texts)
        offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        utf32 = data.decode("utf-8", "surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        code_points = np.frombuffer(bytearray(utf32), "<u4")
        matches = self._whole.finditer(data) if self._whole else ()
        atomic_spans = np.searchsorted(
            offsets, np.array([match.span() for match in matches], np.int64)
        ).tolist()
        for start, end in atomic_spans:
            code_points[start:end] = _SEPARATOR_CODE_POINT
        is_word_start = self._openings(code_points)
        for start, end in atomic_spans:
            is_word_start[start + 1 : end] = False
        return split_at_offsets(data, offsets[is_word_start])

    def _openings(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_word_start = run_start_mask(char_classes) | (char_classes == _EDGE)
        # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
        is_last_whitespace = (char_classes[:-1] == _BLANK) & (char_classes[1:] > _BLANK)
        is_word_start[:-1] |= is_last_whitespace
        is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return is_word_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        uncached = np.flatnonzero(char_classes == _UNSEEN)
        for code_point in np.unique(code_points[uncached]).tolist():
            matching = (
                char_class
                for char_class, remover in self._removers.items()
                if not remover.normalize_str(chr(code_point))
            )
            self._kinds[code_point] = next(matching, _OTHER)
        char_classes[uncached] = self._kinds[code_points[uncached]]
        return char_classes
