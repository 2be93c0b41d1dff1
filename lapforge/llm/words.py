"""Splitting UTF-8 text into words at the speed of bytes."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# everything below 128 but digits and letters parts words
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
MIX = np.uint64(0x9E3779B97F4A7C15)


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return text.encode().translate(LOWER).split() if text else []


def ordered_shingles(words: list[bytes], width: int = 5) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` words in order; a shorter text is one run."""
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = len(words) - width + 1
    out = np.full(runs, width, np.uint64)
    for i in range(width):
        out = (out ^ ids[i : i + runs]) * MIX
        out ^= out >> np.uint64(29)
    return out


def shingles(words: list[bytes], width: int = 5) -> np.ndarray:
    """The distinct hashes of ``ordered_shingles``, sorted."""
    return np.unique(ordered_shingles(words, width))
