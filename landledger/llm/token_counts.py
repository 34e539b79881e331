"""Token counts of whole texts under a merge-based subword model.

Pre-tokens (a run of spaces with the word after it) are encoded apart,
because no piece of the model spans their borders. Those not seen before are
laid out as ragged numpy arrays of symbols, and all sequences advance
together: in each round every sequence applies its lowest-ranked adjacent
pair at all of its places. What is left are the tokens; a character outside
the vocabulary counts once for each of its UTF-8 bytes.

A null text has 0 bytes and 0 tokens, as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_PRETOKENS = 400_000
_SPACE = "▁"
_NO_PAIR = np.int64(2**62)


class MergeTable:
    """Vocabulary of a model file, and the piece that each pair of adjacent pieces merges into."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {m.id_to_piece(i): i for i in range(m.get_piece_size())
                    if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        rank = {i: r for r, i in enumerate(sorted(self.ids.values(), key=lambda i: (-m.get_score(i), i)))}
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank[i] << 32 | i
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in sorted(pairs)], dtype=np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and piece (in the high and low half) of each pair, or a value above all ranks."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], _NO_PAIR)

    def count(self, pretokens: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        lengths = np.array([len(p) for p in pretokens], dtype=np.int64)
        chars, place = np.unique(np.frombuffer("".join(pretokens).encode("utf-32-le", "surrogatepass"), dtype="<u4"), return_inverse=True)
        known = np.array([self.ids.get(_SPACE if c == 32 else chr(c), -1) for c in chars], dtype=np.int64)
        n_bytes = np.array([1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF) for c in chars], dtype=np.int64)
        symbol, row = known[place], np.repeat(np.arange(len(pretokens)), lengths)
        total = np.bincount(row, weights=np.where(symbol < 0, n_bytes[place] - 1, 0), minlength=len(pretokens)).astype(np.int64)
        while len(symbol) > 1:
            pair = np.full(len(symbol), _NO_PAIR)
            pair[:-1] = np.where(row[:-1] == row[1:], self.look_up(symbol[:-1], symbol[1:]), _NO_PAIR)
            starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            sizes = np.diff(np.append(starts, len(row)))
            best = np.minimum.reduceat(pair, starts)
            active = np.repeat(best < _NO_PAIR, sizes)
            done = ~active
            total += np.bincount(row[done], minlength=len(total))
            if not active.any():
                return total
            take = (pair == np.repeat(best, sizes)) & active
            at = np.flatnonzero(take)
            run = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
            odd = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 1
            at = at[~odd]
            symbol = symbol.copy()
            symbol[at] = pair[at] & 0xFFFFFFFF
            keep = active
            keep[at + 1] = False
            symbol, row = symbol[keep], row[keep]
        return total + np.bincount(row, minlength=len(total))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)."""
    pretoken = re.compile(r" *[^ \n]+|\n| +")

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, seen = MergeTable(model), {}
        for texts in batches:
            found = []
            for start in range(0, len(texts), 500):
                split = [pretoken.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in texts.iloc[start:start + 500]]
                fresh = list(set().union(*split).difference(seen))
                if fresh:
                    seen.update(zip(fresh, table.count(fresh).tolist(), strict=True))
                found += [sum(map(seen.__getitem__, words)) for words in split]
                if len(seen) > CACHED_PRETOKENS:
                    seen.clear()
            yield pd.Series(found, dtype="int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    n_tokens = F.pandas_udf(counts, "long")(text)
    return (docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
