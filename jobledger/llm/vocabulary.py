"""Vocabularies of public tokenizers: token id to bytes mappings and BPE merge rules."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobledger.llm.arrays import run_start_mask

# Limit the file size because the vocabulary is shipped to every task.
MAX_FILE_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to the same code point, and the rest to code points starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a file from `folder` (default: $TOKENIZER_DIR). Only the Spark driver needs access to it."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return path.read_bytes()


def list_offsets(rows: pa.Array) -> np.ndarray:
    """Return each row's start offset in the flattened list column, plus the end offset. Null rows count as empty."""
    return np.append(0, np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy()))


def list_slices(rows: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Split a list column at row boundaries into slices of about `chunk_size` values."""
    chunk_starts = np.flatnonzero(run_start_mask(list_offsets(rows)[:-1] // chunk_size))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(rows)])
    )


class Vocabulary:
    """A mapping from token ids to bytes."""

    def __init__(self, entries: Sequence[bytes]):
        self.size = len(entries)
        self.lengths = np.array([len(entry) for entry in entries], np.int32)
        self._entries = pa.array([*entries, b""], pa.binary())

    def entries_only(self) -> Vocabulary:
        """Return a decode-only copy of this vocabulary to ship to tasks."""
        return Vocabulary(self._entries[:-1].to_pylist())

    def joined_bytes(self, rows: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes. Null rows, null ids and unknown ids decode to empty bytes."""
        ids = pc.list_flatten(rows).fill_null(self.size).to_numpy()
        token_bytes = self._entries.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets(rows), token_bytes), b""
        )


class BytePairVocabulary(Vocabulary):
    """A byte-level BPE vocabulary parsed from `tokenizer.json`. Any other tokenization step raises ValueError.

    `byte_tokens` maps each byte to its token id. `merges_before[right][left]` holds a merge's rank and the
    resulting token. `tails[token]` lists the successive rightmost tokens as `token` is built, from its last
    byte to the token itself, each with the rank of the merge that consumes it. `added` maps tokens that are
    matched verbatim instead of merged to their ids, and `special` is the subset that are control tokens.
    """

    def __init__(self, tokenizer_json: bytes | str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        model = config["model"]
        added = config.get("added_tokens") or []
        self.added = {token["content"].encode(): token["id"] for token in added}
        self.special = {
            token["content"].encode() for token in added if token["special"]
        }
        entries = {token_id: content for content, token_id in self.added.items()}
        for piece, token_id in model["vocab"].items():
            if token_id not in entries:
                entries[token_id] = bytes(_CHAR_TO_BYTE[char] for char in piece)
        super().__init__(
            [entries.get(token_id, b"") for token_id in range(max(entries) + 1)]
        )

        sentinel_rank = len(model["merges"])
        self.byte_tokens = [
            model["vocab"][char]
            for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self.tails = {
            token_id: ((token_id, sentinel_rank),) for token_id in self.byte_tokens
        }
        self.merges_before: dict[int, dict[int, tuple[int, int]]] = {}
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                model["vocab"][piece] for piece in (*pair, "".join(pair))
            )
            if (
                left not in self.tails
                or right not in self.tails
                or merged in self.tails
            ):
                raise ValueError(
                    f"Merge {rank} must make a new token from earlier ones"
                )
            self.merges_before.setdefault(right, {})[left] = (rank, merged)
            self.tails[merged] = (
                *self.tails[right][:-1],
                (right, rank),
                (merged, sentinel_rank),
            )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config.get("normalizer"),
        "its own splitting": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "fewer than 256 bytes": not all(
            char in model["vocab"] for char in _CHAR_TO_BYTE
        ),
        "context for added tokens": any(
            token.get(option)
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
        **{option: model.get(option) for option in options},
    }
    if violations := [
        feature for feature, is_present in unsupported.items() if is_present
    ]:
        raise ValueError(
            f"Only a plain byte-level BPE is supported, and this one has {', '.join(violations)}"
        )
