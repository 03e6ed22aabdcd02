"""Hashes of words and of windows of consecutive words, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from tillroll.llm.common import in_slices

# Odd multipliers, one per independent window hash.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    """The 64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def hash_words(texts: Iterable[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, one after the other, and the number of words of each text.

    Words end at space, tab, \\n, \\v, \\f and \\r, where ``bytes.split`` cuts.
    ``lower`` turns A-Z, and no other letters, into lower case first.
    """
    known = _WordHashes()
    found = [np.zeros(0, np.uint64)]
    for text in texts:
        spelled = (text or "").encode()
        words = (spelled.lower() if lower else spelled).split()
        found.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    return np.concatenate(found), np.array([len(x) for x in found[1:]], np.int64)


def hash_windows(words: np.ndarray, width: int, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
    """Hash of the window of ``width`` words at each place; windows may run from one text into the next."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    factor = np.uint64(multiplier)
    with np.errstate(over="ignore"):
        for k in range(width):
            hashes = hashes * factor + words[k : k + len(hashes)]
        # Mixes the high bits into the low ones, as equal low bits of the words would show.
        hashes ^= hashes >> np.uint64(32)
        hashes *= factor
        hashes ^= hashes >> np.uint64(29)
    return hashes


def shingles(texts: Iterable[str | None], width: int, lower: bool = False) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's windows of ``width`` words; a shorter text is one window as a whole."""
    for part in in_slices(texts):
        words, counts = hash_words(part, lower)
        windows, end = hash_windows(words, width), 0
        for n in counts:
            start, end = end, end + n
            yield np.unique(windows[start : end - width + 1] if n >= width else hash_windows(words[start:end], max(1, n)))
