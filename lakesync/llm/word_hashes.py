"""Hashes of the words of many texts at once, computed on their UTF-8 bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes looked at together; a longer text is cut between words.
BLOCK_BYTES = 1 << 21
ODD = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(20240601)
# A random 64-bit value for each byte; A-Z count as a-z.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

# Words are what white space leaves: everything but space, tab, line feed to carriage return.
SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, ODD)]))


def words_of_block(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and stop of each maximal run of ``word_bytes``."""
    inside = np.concatenate([[False], word_bytes[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, stops
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    place[~inside[1:-1]] = 0
    values = BYTE_VALUES[data] * _powers(int(place.max()) + 1)[place]
    values[~inside[1:-1]] = 0
    return mix(np.add.reduceat(values, starts)), starts, stops


def blocks(data: bytes, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of one text of about ``BLOCK_BYTES``, cut where no word goes on, and their start."""
    array = np.frombuffer(data, np.uint8)
    start = 0
    while start < len(array):
        stop = start + BLOCK_BYTES
        while stop < len(array):
            gaps = np.flatnonzero(~word_bytes[array[stop:stop + BLOCK_BYTES]])
            if len(gaps):
                stop += int(gaps[0])
                break
            stop += BLOCK_BYTES
        yield start, array[start:stop]
        start = stop


def hashed_words(texts: list[str], word_bytes: np.ndarray = SPACED_WORDS
                 ) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its number, UTF-8 bytes and the hash, start and stop of its words."""
    group: list[tuple[int, bytes]] = []
    size = 0

    def together() -> Iterator[tuple]:
        joined = b"\n".join(data for _, data in group)
        hashes, starts, stops = words_of_block(np.frombuffer(joined, np.uint8), word_bytes)
        begin = 0
        limits = np.cumsum([len(data) + 1 for _, data in group])
        cuts = np.searchsorted(starts, limits)
        first = 0
        for (number, data), limit, cut in zip(group, limits, cuts):
            yield number, data, hashes[first:cut], starts[first:cut] - begin, stops[first:cut] - begin
            begin, first = int(limit), cut

    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if len(data) > BLOCK_BYTES:
            yield from together() if group else ()
            group, size = [], 0
            parts = [(offset, *words_of_block(part, word_bytes)) for offset, part in blocks(data, word_bytes)]
            yield (number, data, np.concatenate([p[1] for p in parts]),
                   np.concatenate([p[2] + p[0] for p in parts]), np.concatenate([p[3] + p[0] for p in parts]))
            continue
        group.append((number, data))
        size += len(data)
        if size >= BLOCK_BYTES:
            yield from together()
            group, size = [], 0
    if group:
        yield from together()


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; one for all words where there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * ODD + words[i:len(words) - size + 1 + i]
    return mix(total + np.uint64(size))
