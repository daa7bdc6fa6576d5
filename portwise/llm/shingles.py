"""Word shingles of texts as sets of 64-bit hashes, computed for many texts at once.

Words are runs of characters other than ASCII white space; A to Z count as a to z. A text with fewer
words than a shingle takes is one shingle as a whole; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed together up to this many bytes; one longer text is hashed alone.
CHUNK_BYTES = 4_000_000

_RANDOM = np.random.default_rng(20_240_607)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    codes = _BYTE[data]
    inside = codes != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    text_ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    powers = np.full(int((ends - starts).max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.zeros(len(data), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    codes *= powers[np.minimum(place, len(powers) - 1)]
    return mix(np.add.reduceat(codes, starts)), counts


def _shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles, repeats included, and the number of each text's."""
    hashes, counts = _hash_words(texts)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    mixed = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        mixed += padded[k : k + len(hashes)] * _PLACE[k]
    ends = np.cumsum(counts)
    keep = np.ones(len(hashes), bool)
    for start, end in zip((ends - counts)[counts > 0], ends[counts > 0]):
        if end - start >= words:
            keep[end - words + 1 : end] = False
        else:
            mixed[start] = np.append(hashes[start:end] * _PLACE[: end - start], _PLACE[-1]).sum()
            keep[start + 1 : end] = False
    return mix(mixed[keep]), np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))


def shingle_chunks(texts: list[bytes | None], words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of ``texts`` in order: shingles with repeats, and how many each text has."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or b"") > CHUNK_BYTES:
            yield _shingles(held, words)
            held, size = [], 0
        held.append(text or b"")
        size += len(held[-1]) + 1
    if held:
        yield _shingles(held, words)
