"""Words of many texts at once as numpy arrays, for use inside Spark tasks.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUP_BYTES = 500_000
SPACES = b" \t\n\v\f\r"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that near values give unrelated ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(texts: list, fold: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split texts into runs of about ``GROUP_BYTES``: first and last index, joined bytes, start of each text.

    A null text counts as empty. A text above the limit forms a run of its own. Without ``fold``, A-Z stay as they are.
    """
    first, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if parts and size + len(data) > GROUP_BYTES:
            yield first, i, *_joined(parts, fold)
            first, size, parts = i, 0, []
        parts.append(data)
        size += len(data) + 1
    if parts:
        yield first, len(texts), *_joined(parts, fold)


def _joined(parts: list[bytes], fold: bool) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(p) + 1 for p in parts])
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    return _FOLD[data] if fold else data, starts


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word of space-terminated ``data``."""
    inside = ~_IS_SPACE[data]
    change = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return change[::2], change[1::2]


def _parts(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Space-terminated data in parts of about ``GROUP_BYTES`` that end between words, each with its place."""
    start = 0
    while start < len(data):
        stop = start + GROUP_BYTES
        while stop < len(data) and not _IS_SPACE[data[stop - 1]]:
            spaces = np.flatnonzero(_IS_SPACE[data[stop:stop + GROUP_BYTES]])
            stop += int(spaces[0]) + 1 if len(spaces) else GROUP_BYTES
        yield start, data[start:stop]
        start = stop


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and 64-bit hash of each word. Long texts are read in parts, so that little memory is used beyond the result."""
    found = [(at + starts, hashes) for at, part in _parts(data) for starts, hashes in [_hashes_of_part(part)]]
    if len(found) == 1:
        return found[0]
    return np.concatenate([np.zeros(0, np.int64), *(s for s, _ in found)]), np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)])


def _hashes_of_part(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_bounds(data)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.int64) - np.repeat(before, lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max() + 1, _BASE))
        values = (data[~_IS_SPACE[data]].astype(np.uint64) + np.uint64(1)) * powers[place]
        return starts, mix(np.add.reduceat(values, before) + lengths.astype(np.uint64))


def shingle_sets(texts: list, width: int = 5) -> Iterator[np.ndarray]:
    """The distinct hashed ``width``-word shingles of each text, ascending.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for first, last, data, bounds in groups(texts):
        starts, words = word_hashes(data)
        cuts = np.searchsorted(starts, bounds)
        with np.errstate(over="ignore"):
            factors = mix(np.arange(1, width + 1, dtype=np.uint64) * _BASE)
            whole = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
            for k in range(width):
                whole += words[k:k + len(whole)] * factors[k]
            whole = mix(whole)
            for i in range(last - first):
                a, b = cuts[i], cuts[i + 1]
                if b - a >= width:
                    yield np.unique(whole[a:b - width + 1])
                elif b > a:
                    yield mix(np.array([(words[a:b] * factors[:b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
                else:
                    yield np.zeros(0, dtype=np.uint64)
