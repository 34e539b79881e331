"""Find stretches of text that repeat a sequence of words over and over.

A run is a longest stretch of consecutive words with smallest period q (words
q apart are equal) that holds at least four periods and six words.

Periods are searched scale by scale. At the scale of b words, for periods from
b to 2b - 1, the text is cut into blocks of b words. Every run of such a period
contains whole blocks that come again q words later. The sum of squared
differences between a block and every place of the words that follow is a
convolution, computed exactly with a number-theoretic transform; it is zero
where the block comes again. Blocks in a row with the same distance seed a run,
whose ends are then found by comparing words.

Work is spared where no new run can be: a run holds each of its words four
times, and what lies in a run of a shorter period adds nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.text_arrays import SPACES, groups, mix, word_hashes

#: A prime with roots of unity up to order 2**27, enough for texts of 2**28 words.
PRIME, ROOT, ORDER = 15 * 2**27 + 1, 31, 27
MIN_PERIODS, MIN_WORDS = 4, 6
CELLS = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime; the quotient by whole-number division is faster than the remainder."""
    product = a * b
    product -= product // np.uint64(PRIME) * np.uint64(PRIME)
    return product


def _less(a: np.ndarray) -> np.ndarray:
    """Bring values below twice the prime under it."""
    return np.minimum(a, a - np.uint64(PRIME))  # what falls below zero wraps to a high value


def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(half, dtype=np.uint64)
    done = 1
    while done < half:
        powers[done:2 * done] = _times(powers[:done], np.uint64(pow(root, done, PRIME)))
        done *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        x = rows.reshape(count, -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1]
        rows = np.stack([_less(a + b), _times(a + (np.uint64(PRIME) - b), _powers(half, False))], axis=2)
        half //= 2
    return rows.reshape(count, size)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        x = rows.reshape(count, -1, 2, half)
        a, b = x[:, :, 0], _times(x[:, :, 1], _powers(half, True))
        rows = np.stack([_less(a + b), _less(a + (np.uint64(PRIME) - b))], axis=2)
        half *= 2
    return _times(rows.reshape(count, size), np.uint64(pow(size, PRIME - 2, PRIME)))


def _recurrences(words: np.ndarray, starts: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by place in ``starts``) and distances from ``b`` to ``2b - 1`` at which they come again.

    Squared differences are summed modulo the prime: no recurrence is missed, and the words are compared later.
    """
    found = []
    step = max(1, CELLS // (2 * b))
    for at in range(0, len(starts), step):
        begin = starts[at:at + step, None]
        block = words[begin + np.arange(b)]
        after = words[begin + np.arange(b, 3 * b)]
        turned = np.zeros_like(after)
        turned[:, :b] = block[:, ::-1]
        common = _transform_back(_times(_transform(turned), _transform(after)))[:, b - 1:2 * b - 1]
        squares = _times(after, after).cumsum(axis=1, dtype=np.uint64)
        squares[:, b:] -= squares[:, :b].copy()
        total = _times(block, block).sum(axis=1, dtype=np.uint64)[:, None] + squares[:, b - 1:2 * b - 1]
        row, shift = np.nonzero((total + np.uint64(2) * (np.uint64(PRIME) - common)) % np.uint64(PRIME) == 0)
        found.append((at + row, b + shift))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _inside(known: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each stretch lies in one of the known runs, given as ascending starts and the furthest end so far."""
    starts, ends = known
    at = np.searchsorted(starts, start, side="right") - 1
    return (at >= 0) & (ends[np.maximum(at, 0)] >= end) if len(starts) else np.zeros(len(start), dtype=bool)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs of texts joined in one array: first word, length and period, by start and period.

    ``words`` holds a 64-bit value per word and ``text`` the number of its text, ascending. No run crosses texts.
    """
    n = len(words)
    with np.errstate(over="ignore"):
        own = mix(words + mix(text.astype(np.uint64) + np.uint64(1)))  # equal words of two texts differ
    _, number, times = np.unique(own, return_inverse=True, return_counts=True)
    frequent = np.concatenate([[0], np.cumsum(times[number] >= MIN_PERIODS)])
    text_end = np.searchsorted(text, text, side="right")
    length = text_end - np.searchsorted(text, text)
    longest = int(length.max(initial=0))
    runs: list[tuple[int, int, int]] = []
    b = 1
    while MIN_PERIODS * b <= longest:
        padded = np.concatenate([number.astype(np.uint64), np.full(3 * b, len(times), dtype=np.uint64)])
        ordered = sorted((s, s + size) for s, size, _ in runs)
        known = (np.array([s for s, _ in ordered], dtype=np.int64), np.maximum.accumulate(np.array([e for _, e in ordered] or [0], dtype=np.int64)))
        starts = np.arange(0, n - b + 1, b)
        starts = starts[(frequent[starts + b] - frequent[starts] == b) & (length[starts] >= MIN_PERIODS * b) & (starts + 2 * b <= text_end[starts])]
        starts = starts[~_inside(known, starts, starts + 3 * b)]
        block, distance = _recurrences(padded, starts, b)
        begin = starts[block]
        order = np.lexsort((begin, distance))
        begin, distance = begin[order], distance[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(begin) != b) | (np.diff(distance) != 0)])) if len(begin) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(begin)))
        begin, distance = begin[first], distance[first]
        enough = (count + 2) * b - 2 >= (MIN_PERIODS - 1) * distance
        begin, distance, count = begin[enough], distance[enough], count[enough]
        new = ~_inside(known, begin, begin + count * b + distance)
        for x, q, k in zip(begin[new].tolist(), distance[new].tolist(), count[new].tolist(), strict=True):
            low, high = max(0, x - b), min(n - q, x + (k + 1) * b)
            equal = np.concatenate([[False], number[low:high] == number[low + q:high + q], [False]])
            change = np.flatnonzero(equal[1:] != equal[:-1])
            for s, e in zip(change[::2].tolist(), change[1::2].tolist(), strict=True):
                if e - s + q >= max(MIN_WORDS, MIN_PERIODS * q) and low + s <= x + k * b and low + e >= x:
                    runs.append((low + s, e - s + q, q))
        b *= 2
    return np.array(sorted(set(runs), key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _digest(texts: list) -> Iterator[tuple]:
    """For each text the columns of ``digest_runs``."""
    for first, last, data, bounds in groups(texts, fold=False):
        starts, words = word_hashes(data)
        cuts = np.searchsorted(starts, bounds)
        runs = find_runs(words, np.repeat(np.arange(last - first), np.diff(cuts)))
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        space = _IS_SPACE[data]
        clean = np.where(space, np.uint8(32), data)
        # a byte stays with its word, and so does the first space after it
        word = np.repeat(np.arange(-1, len(starts)), np.diff(np.concatenate([[0], starts, [len(data)]])))
        after_word = np.concatenate([[False], ~space[:-1]])
        stays = (word >= 0) & (~space | after_word) & (kept[word] if len(kept) else False)
        of_text = np.searchsorted(runs[:, 0], cuts)
        for i in range(last - first):
            mine = runs[of_text[i]:of_text[i + 1]] - [cuts[i], 0, 0]
            text = clean[bounds[i]:bounds[i + 1]][stays[bounds[i]:bounds[i + 1]]].tobytes()[:-1]
            best = max(mine.tolist(), key=lambda r: (r[1], -r[0], -r[2]), default=None)
            listed = "".join(f"{s},{size},{q}\n" for s, size, q in mine.tolist())
            yield (len(mine), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                   hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text).hexdigest(), text)


SCHEMA = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def _of_texts(docs: DataFrame, id_column: str, text_column: str, with_text: bool) -> DataFrame:
    schema = SCHEMA + (", collapsed string" if with_text else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(*row[:-1], row[-1].decode()) if with_text else row[:-1] for row in _digest(texts.tolist())]
            made = pd.DataFrame(rows, columns=names)
            yield made.astype(dict.fromkeys(("start", "length", "period", "exponent_milli"), "Int64"))

    return docs.select(F.col(id_column), F.pandas_udf(describe, schema)(F.col(text_column)).alias("found")).select(id_column, "found.*")


def digest_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``start`` counts words from 0. Of equally long runs the first counts, then that of the smaller period; without runs
    these columns are null. Runs are digested as lines ``start,length,period``. The collapsed text keeps the first
    period of each run and joins words with single spaces. Null texts and texts without words have no runs.
    """
    return _of_texts(docs, id_column, text_column, with_text=False)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``digest_runs``, with the text itself in ``collapsed``."""
    return _of_texts(docs, id_column, text_column, with_text=True)
