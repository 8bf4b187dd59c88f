"""Words of a text as 64-bit hashes, for operators that compare word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maps every ASCII character that is no letter or digit to a space and A-Z to a-z.
_LETTERS_DIGITS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def blank_separated(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only) between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def letter_digit_words(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only) of ASCII letters and digits and of any other script."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS_DIGITS).split()


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used as a hash."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def gram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words, by the position of its first word."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + word_hashes[i:i + count]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    found = hashes(blank_separated(text))
    return np.unique(gram_hashes(found, min(size, len(found)))) if len(found) else found
