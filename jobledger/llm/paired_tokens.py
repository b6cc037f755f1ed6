"""Encode each text with both a byte-level BPE and a SentencePiece model, for token alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from jobledger.llm.arrays import text_chunks, to_utf8_bytes
from jobledger.llm.bpe import (
    CHUNK_BYTES,
    BytePairEncoder,
    Encodings,
    WordCache,
    sanitize_texts,
)
from jobledger.llm.pretokenizer import SEPARATOR, join_texts, split_at_offsets
from jobledger.llm.vocabulary import BytePairVocabulary, Vocabulary

_SPACE_MARK = "▁"


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece vocabulary. Pieces are stored as UTF-8, mapping U+2581 to a space and <0xHH> to byte HH."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        entries = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(
                model.id_to_piece(list(range(model.get_piece_size())))
            )
        ]
        super().__init__(entries)
        self.file = model_proto
        self.stays_within_words = not any(
            re.search(rb"[^ ] ", entry) for entry in entries
        )


class SentencePieceEncoder:
    """Encodes texts as lists of token IDs. Use one instance per task.

    Each text must already have the leading space that the model prepends. If no piece spans a word
    and the following space, each distinct word is encoded once and cached.
    """

    def __init__(self, vocabulary: SentencePieceVocabulary):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.file)
        self._by_words = vocabulary.stays_within_words
        self._memory = WordCache()

    def __call__(self, prefixed_texts: Sequence[bytes]) -> pa.ListArray:
        data = join_texts(prefixed_texts)
        is_space, is_separator = (
            np.frombuffer(data, np.uint8) == ord(byte) for byte in (b" ", SEPARATOR)
        )
        is_word_start = is_separator | np.roll(is_separator, 1)
        if self._by_words:
            # Keep a trailing space with its word, because the model emits no tokens for a lone space.
            is_word_start |= (
                is_space & ~np.roll(is_space, 1) & ~np.roll(is_separator, -1)
            )
        return self._memory(
            split_at_offsets(data, np.flatnonzero(is_word_start)), self._encode_words
        )

    def _encode_words(self, words: list[bytes]) -> Encodings:
        return zip(
            words, self._model.encode([word[1:] for word in words], num_threads=1)
        )


def paired_tokens(
    docs: DataFrame, vocab_a: BytePairVocabulary, vocab_b: SentencePieceVocabulary
) -> DataFrame:
    """Return `doc_id`, `a_ids` and `b_ids`, where both arrays encode the full text with a leading space.

    No special tokens are added, and special token strings are treated as plain text. Both arrays are
    empty if the text is null or empty, or if either encoding fails to round-trip, as `vocab_b` does for
    U+2581. Other columns are dropped, rows are deduplicated with `deduplicate_by_key`, and empty input
    produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a = BytePairEncoder(vocab_a, match_special=False)
        encode_b = SentencePieceEncoder(vocab_b)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            prefixed = [b" " + text for text in to_utf8_bytes(chunk["text"])]
            a_ids, b_ids, expected = (
                encode_a(prefixed),
                encode_b(prefixed),
                pa.array(prefixed, pa.binary()),
            )
            is_lossless = pc.and_(
                pc.equal(vocab_a.joined_bytes(a_ids), expected),
                pc.equal(vocab_b.joined_bytes(b_ids), expected),
            )
            a_ids, b_ids = (
                pc.if_else(is_lossless, ids, pa.scalar([], ids.type))
                for ids in (a_ids, b_ids)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
            )

    return sanitize_texts(docs).mapInArrow(
        encode_batches, "doc_id bigint, a_ids array<int>, b_ids array<int>"
    )
