"""Pack documents into fixed-length token sequences.

Every task packs the documents it reads, online and best-fit, with a bounded
number of open sequences. A bitset says which amounts of free space occur
among them, so the tightest fit for a piece is one bit scan away. When all
places are taken the fullest open sequence closes.

Sequences still open at the end of a task are packed once more as whole
blocks, a group of tasks at a time, so that few of them stay part-filled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.byte_pairs import byte_pairs
from landledger.sources.scratch import stored

TASKS_PER_GROUP = 16
_LONG_SPACE = re.compile(r"\s{1000}")
#: How byte-level tokenizers split a text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: They write visible bytes as the character of that number, and the others as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class BestFit:
    """Open bins keyed by free space. ``place`` gives the bin and offset of an item of ``size``."""

    def __init__(self, capacity: int, open_bins: int, first_bin: int = 0) -> None:
        self.capacity, self.open_bins, self.next_bin = capacity, open_bins, first_bin
        self.by_space: dict[int, list[int]] = {}
        self.spaces = self.count = 0

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.spaces &= ~(1 << space)
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int, list[int]]:
        """Bin and offset for the item, and the bins that closed on the way."""
        closed = []
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.count >= self.open_bins:
                closed.append(self._take((self.spaces & -self.spaces).bit_length() - 1))
            space, number = self.capacity, self.next_bin
            self.next_bin += 1
        if space == size:
            closed.append(number)
        else:
            self.by_space.setdefault(space - size, []).append(number)
            self.spaces |= 1 << (space - size)
            self.count += 1
        return number, self.capacity - space, closed


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes, for a byte-level tokenizer whose ids follow its merge order.

    Usual texts are encoded in groups, each distinct word once. For the others ``tiktoken`` gives the same ids as
    ``tokenizers`` in a fraction of the time. Its split cannot take very long runs of white space, so texts with such runs
    go to ``tokenizers``, as do texts that hold one of the added tokens.
    """

    def __init__(self, tokenizer: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = {t["content"] for t in json.loads(tokenizer)["added_tokens"]}
        ranks = {bytes(map(_BYTE_OF.__getitem__, piece)): i for piece, i in self.tokenizer.get_vocab().items() if piece not in self.added}
        self.fast = tiktoken.Encoding("texts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pairs = byte_pairs(tokenizer)

    def encode(self, text: str) -> bytes:
        if _LONG_SPACE.search(text) or any(token in text for token in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_to_numpy(text, disallowed_special=())
        return np.asarray(ids, dtype="<u4").tobytes()

    def encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` for each of many texts."""
        for blocks in self.pairs.encode_each(texts, lambda text: [np.frombuffer(self.encode(text), dtype="<u4")]):
            yield b"".join(np.asarray(ids, dtype="<u4").tobytes() for ids in blocks)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One instance for all tasks of a Python worker."""
    return Encoder(tokenizer)


def _cut(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; all but the first are full."""
    n = len(ids) // 4
    first = n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, open_bins: int = 256,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in its sequence.

    ``tokenizer`` is the tokenizer file's JSON text. Every document's ids are
    followed by ``end_id``, so a null or empty text is a piece of one token.
    Repeated rows are packed each for themselves. ``sequence_id`` numbers are
    unique, not gapless; ``offset`` runs from 0 without gaps in a sequence.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        bins = BestFit(capacity, open_bins, TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["id"], encoder.encode_each(batch["text"]), strict=True):
                ids += end
                for piece, (start, length) in enumerate(_cut(ids, capacity)):
                    number, offset, _ = bins.place(length)
                    rows.append((number, offset, length, doc_id, piece, start, zlib.crc32(ids[4 * start:4 * (start + length)])))
            yield pd.DataFrame(rows, columns=["bin", "offset", "length", "doc_id", "piece", "start", "ids_crc32"])

    # ids travel as strings: pandas would turn whole numbers beside a null into floating-point ones
    source = docs.select(F.col(id_column).cast("long").cast("string").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    pieces = stored(source.mapInPandas(place, "bin long, offset int, length int, doc_id string, piece int, start long, ids_crc32 long"), "pieces")
    return _merge_part_filled(pieces, capacity, open_bins)


def _merge_part_filled(pieces: DataFrame, capacity: int, open_bins: int) -> DataFrame:
    """Pack the part-filled sequences of several tasks together and move their pieces along."""
    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, names = BestFit(capacity, open_bins), {}
        for batch in batches:
            rows = []
            for old, filled in zip(batch["bin"], batch["filled"], strict=True):
                number, shift, _ = bins.place(filled)
                rows.append((old, names.setdefault(number, old), shift))
            yield pd.DataFrame(rows, columns=["bin", "sequence_id", "shift"])

    filled = pieces.groupBy("bin").agg(F.sum("length").cast("int").alias("filled")).filter(F.col("filled") < capacity)
    group = F.shiftright("bin", 36) / F.lit(TASKS_PER_GROUP)
    moved = (filled.repartition(F.floor(group)).sortWithinPartitions(F.col("filled").desc(), "bin")
             .mapInPandas(again, "bin long, sequence_id long, shift int"))
    return (pieces.join(stored(moved, "moved-sequences"), "bin", "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    F.coalesce("sequence_id", "bin").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("shift", F.lit(0))).cast("long").alias("offset")))
