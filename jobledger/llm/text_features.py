"""Language-independent, document-level features that measure how closely a text resembles prose."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from jobledger.llm.arrays import (
    HashedWords,
    chunk_slices,
    run_start_mask,
    to_utf8_bytes,
)

_CHUNK_BYTES = 1 << 18
# Shorter texts have too few repeated character n-grams to distinguish natural language from random text.
MIN_NGRAM_BYTES = 200

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "vowel_share": b"aeiou",
    "digit_share": string.digits.encode(),
    "symbol_share": b"#*$%&|<>=+~^_@\\/{}[]",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "character_coincidence",
    "character_pair_lift",
    "character_triple_lift",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Null and empty texts yield all zeros."""
    features = np.zeros((len(texts), len(FEATURES)))
    for rows in chunk_slices(texts, _CHUNK_BYTES):
        chunk = to_utf8_bytes(texts[rows])
        words = HashedWords(chunk)
        stats = (
            _byte_shares(chunk)
            | _word_features(words)
            | _line_features(chunk, words)
            | _character_ngram_features(chunk)
        )
        stats["distinct_word_share"], stats["top_word_share"] = _ngram_diversity(
            words, 1
        )
        stats["distinct_trigram_share"], stats["top_trigram_share"] = _ngram_diversity(
            words, 3
        )
        features[rows] = np.column_stack([stats[name] for name in FEATURES])
    return features


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_shares(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    table = byte_to_class.tobytes()
    encoded_texts = (np.frombuffer(text.translate(table), np.uint8) for text in texts)
    counts = np.array(
        [
            np.bincount(codes, minlength=len(_BYTE_CLASSES) + 1)
            for codes in encoded_texts
        ]
    )
    return dict(zip(_BYTE_CLASSES, _safe_ratio(counts.T, counts.sum(axis=1))))


def _character_ngram_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute the character index of coincidence and the lift of bigram and trigram collisions over chance.

    Natural language repeats syllables, so its lifts are well above 1, while random letters score about 1.
    All three features are 0 for texts shorter than `MIN_NGRAM_BYTES`.
    """
    unigram_prob, bigram_prob, trigram_prob = np.array(
        [_collision_probabilities(text) for text in texts]
    ).T
    baseline = np.where(unigram_prob > 0, unigram_prob, 1)
    return {
        "character_coincidence": unigram_prob,
        "character_pair_lift": bigram_prob / baseline**2,
        "character_triple_lift": trigram_prob / baseline**3,
    }


def _collision_probabilities(text: bytes) -> list[float]:
    """Return the unigram, bigram and trigram collision probabilities, using the low 5 bits of each byte."""
    if len(text) < MIN_NGRAM_BYTES:
        return [0.0, 0.0, 0.0]
    unigrams = (np.frombuffer(text, np.uint8) & 31).astype(np.uint16)
    bigrams = unigrams[:-1] << 5 | unigrams[1:]
    trigrams = bigrams[:-1] << 5 | unigrams[2:]
    return [
        (np.bincount(codes).take(codes).sum() - len(codes))
        / max(len(codes) * (len(codes) - 1), 1)
        for codes in (unigrams, bigrams, trigrams)
    ]


def _word_features(words: HashedWords) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return _safe_ratio(
            prefix_sums[words.first + words.counts] - prefix_sums[words.first],
            words.counts,
        )

    return {
        "words": words.counts,
        "mean_word_bytes": mean_per_text(lengths),
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths > 20),
    }


def _line_features(texts: Sequence[bytes], words: HashedWords) -> dict[str, np.ndarray]:
    non_blank_lines = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts = np.array([len(lines) for lines in non_blank_lines])
    distinct = np.array([len(set(lines)) for lines in non_blank_lines])
    return {
        "words_per_line": _safe_ratio(words.counts, counts),
        "distinct_line_share": _safe_ratio(distinct, counts),
    }


def _ngram_diversity(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram ratio and most frequent n-gram's share, for n-grams of `width` words."""
    text_idx, start = words.windows(width)
    hashes = words.rolling(width)[words.first[text_idx] + start]
    # A chunk has fewer than 2**20 texts, so one packed key sorts by text index and then by n-gram hash.
    sorted_keys = np.sort(text_idx.astype(np.uint64) << 44 | hashes >> 20)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    totals = np.maximum(words.counts - width + 1, 0)
    max_freq = np.zeros_like(totals)
    np.maximum.at(
        max_freq, text_idx[run_starts], np.diff(run_starts, append=len(sorted_keys))
    )
    return _safe_ratio(
        np.bincount(text_idx[run_starts], minlength=len(totals)), totals
    ), _safe_ratio(max_freq, totals)
