"""Word and shingle hashes of whole texts, computed inside Spark tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

from retailflow.llm.remembering import remembered

#: Distinct words remembered per Python worker; the store is emptied when full, which only costs time.
REMEMBERED_WORDS = 500_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Maps a word to the 8 bytes of its hash, computing each word once."""

    def __missing__(self, word: bytes) -> bytes:
        value = self[word] = xxh3_64_digest(word)
        return value


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, in order."""
    known = remembered("word hashes", WordHashes)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    return np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on the whole input."""
    values = (values ^ (values >> np.uint64(30))) * MIXER
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text with fewer than ``size`` words has its whole word sequence as the one
    shingle; a text without words (or null) has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out * GOLDEN + hashes[i:i + count])
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]
