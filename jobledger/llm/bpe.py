"""Byte-pair encoding (BPE) using a depth-first traversal of a trie of distinct words, plus decoding.

Dropping the last token of an encoding gives the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The last token is therefore the only state needed per prefix, and the
state after the next byte can be derived from earlier states. The traversal propagates these states down the
trie, so shared prefixes are encoded only once.

Each task builds tries of its uncached words. Texts and words are never shuffled, so a very frequent word
or text only costs a cache lookup.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from jobledger.llm.arrays import text_chunks, to_utf8_bytes
from jobledger.llm.corpus import texts_by_id
from jobledger.llm.pretokenizer import SEPARATOR, WordSplitter
from jobledger.llm.vocabulary import (
    BytePairVocabulary,
    Vocabulary,
    list_offsets,
    list_slices,
)

Encodings = Iterable[tuple[bytes, Sequence[int]]]

CHUNK_BYTES = 2 << 20
CHUNK_TOKENS = 1 << 17
REMEMBERED_BYTES = 64 << 20
_ENTRY_OVERHEAD_BYTES = 120


class WordTrie:
    """A trie of words, stored as a list of branches in depth-first order.

    Each branch holds a word and the length of its common prefix with the previous word. It has one
    node for each byte after that prefix.
    """

    def __init__(self, words: Iterable[bytes]):
        self.branches: list[tuple[int, bytes]] = []
        prev_word = b""
        for word in sorted(words):
            prefix_len = 0
            for prev_byte, byte in zip(prev_word, word):
                if prev_byte != byte:
                    break
                prefix_len += 1
            self.branches.append((prefix_len, word))
            prev_word = word

    def encodings(self, vocabulary: BytePairVocabulary) -> Encodings:
        """Yield each word with its tokens, visiting each node once.

        Each node starts as a single-byte token and is repeatedly merged leftwards. The preceding prefix
        merges as it would in isolation, so the merge candidates are the tails of its last token. The token
        merges with the first candidate that is not consumed by an earlier merge.
        """
        byte_tokens = vocabulary.byte_tokens
        tails = vocabulary.tails
        merges_before = vocabulary.merges_before
        lengths = vocabulary.lengths.tolist()
        # The last token of each prefix on the path to the current node.
        last_tokens: list[int] = []
        for prefix_len, word in self.branches:
            del last_tokens[prefix_len:]
            for left_pos, byte in enumerate(word[prefix_len:], prefix_len - 1):
                token = byte_tokens[byte]
                while left_pos >= 0 and (merges := merges_before.get(token)):
                    for tail, consumed_rank in tails[last_tokens[left_pos]]:
                        if tail in merges and merges[tail][0] < consumed_rank:
                            token = merges[tail][1]
                            left_pos = left_pos - lengths[tail]
                            break
                    else:
                        break
                last_tokens.append(token)
            yield word, _backtrack_tokens(last_tokens, lengths)


def _backtrack_tokens(last_tokens: Sequence[int], lengths: Sequence[int]) -> list[int]:
    tokens, end = [], len(last_tokens) - 1
    while end >= 0:
        tokens.append(last_tokens[end])
        end -= lengths[last_tokens[end]]
    return tokens[::-1]


class WordCache:
    """Maps lists of words to lists of token ids, passing only distinct uncached words to `encode_fn`.

    The cache is cleared at about `REMEMBERED_BYTES`, which affects performance but not results.
    """

    def __init__(self):
        self._packed, self._bytes = {SEPARATOR: b""}, 0

    def __call__(
        self, words: pa.ListArray, encode_fn: Callable[[list[bytes]], Encodings]
    ) -> pa.ListArray:
        if self._bytes > REMEMBERED_BYTES:
            self._packed, self._bytes = {SEPARATOR: b""}, 0
        dict_array = pc.dictionary_encode(
            words.values, memory_pool=pa.system_memory_pool()
        )
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        for word, tokens in encode_fn(
            [word for word in distinct_words if word not in self._packed]
        ):
            self._packed[word] = packed = array("i", tokens).tobytes()
            self._bytes += len(word) + len(packed) + _ENTRY_OVERHEAD_BYTES

        packed_ids = [self._packed[word] for word in distinct_words]
        offsets = (
            np.append(0, np.cumsum(np.fromiter(map(len, packed_ids), np.int64))) // 4
        )
        ids_by_word = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        ).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            list_offsets(ids_by_word)[list_offsets(words)], ids_by_word.values
        )


class BytePairEncoder:
    """Encodes UTF-8 texts as lists of token ids. Use one instance per task."""

    def __init__(self, vocabulary: BytePairVocabulary, match_special: bool):
        ignored = set() if match_special else vocabulary.special
        self._added = {
            content: token
            for content, token in vocabulary.added.items()
            if content not in ignored
        }
        self._vocabulary, self._split = vocabulary, WordSplitter(self._added)
        self._memory = WordCache()

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        return self._memory(self._split(texts), self._encode_words)

    def _encode_words(self, words: list[bytes]) -> Encodings:
        yield from (
            (word, [self._added[word]]) for word in words if word in self._added
        )
        yield from WordTrie(
            word for word in words if word not in self._added
        ).encodings(self._vocabulary)


def sanitize_texts(docs_df: DataFrame) -> DataFrame:
    """Return `texts_by_id` with invalid UTF-8 sequences replaced by U+FFFD."""
    return texts_by_id(docs_df).withColumn("text", make_valid_utf8("text"))


def encode_documents(
    docs_df: DataFrame, vocabulary: BytePairVocabulary, *, match_special: bool = True
) -> DataFrame:
    """Tokenize each document, returning its `doc_id` and the same `ids` as the tokenizers library.

    No tokens are added, and there is no truncation or padding. Special token strings map to their ids, or are
    treated as plain text if `match_special` is False. Merges of equal rank are applied leftmost first. Null or
    empty texts produce no ids, and runtime is linear in text and word length. Other columns are dropped,
    rows are deduplicated with `deduplicate_by_key`, and empty input produces empty output.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(vocabulary, match_special)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": encoder(to_utf8_bytes(chunk["text"])),
                }
            )

    return sanitize_texts(docs_df).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to ''. Invalid UTF-8, such as from an
    array truncated mid-character, is replaced by U+FFFD.
    """
    entries = vocabulary.entries_only()

    @arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            entries.joined_bytes(batch[row_slice])
            for batch in batches
            for row_slice in list_slices(batch, CHUNK_TOKENS)
        )

    return make_valid_utf8(token_bytes(ids).cast("string"))
