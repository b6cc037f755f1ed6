"""Generate synthetic negatives from good texts so a classifier learns to reject gibberish absent from labelled data.

Labelled corpora only contrast good and bad prose. A model trained on them alone never learns to reject
random letters formatted like prose, and gives them its highest score.
"""

from __future__ import annotations

import string
import zlib

import numpy as np

_LETTERS = np.frombuffer(string.ascii_lowercase.encode(), np.uint8)
_CONSONANTS = np.setdiff1d(_LETTERS, np.frombuffer(b"aeiou", np.uint8))

_LETTER_CORRUPTIONS = {
    "random_letters": lambda letters, rng: rng.choice(_LETTERS, len(letters)),
    "random_consonants": lambda letters, rng: rng.choice(_CONSONANTS, len(letters)),
    "shuffled_letters": lambda letters, rng: rng.permutation(letters),
}

CORRUPTIONS = ("one_letter", *_LETTER_CORRUPTIONS)


def corrupt_text(text: bytes, corruption: str) -> bytes:
    """Deterministically corrupt a UTF-8 text using one of the `CORRUPTIONS`.

    Only the letters a-z are replaced. A text made up mostly of other characters would barely be affected,
    so it is replaced with a single repeated letter instead.
    """
    rng = np.random.default_rng(zlib.crc32(text))
    data = np.frombuffer(text, np.uint8).copy()
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    if corruption == "one_letter" or 2 * is_letter.sum() < len(data):
        return bytes([rng.choice(_LETTERS)]) * len(data)
    data[is_letter] = _LETTER_CORRUPTIONS[corruption](data[is_letter], rng)
    return data.tobytes()
