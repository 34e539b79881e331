"""Encode texts into byte-pair tokens and back as a stream, in constant memory.

Byte-pair merges apply in the order of the merge list, so text that follows
can change tokens before it, but only so far: each change further to the left
needs a later merge whose right part begins with the left part of the one
before. The longest such chain in the merge list gives the *lookahead*, the
number of bytes after which a token can no longer change. The encoder keeps
a window a few times as long, emits the tokens that are final and goes on with
the rest, whatever the length of a text or of a single word in it.

Usual texts have short words that return often. A group of such texts is
cut into words as numpy arrays, and each distinct word is merged once.

Decoding turns ids into bytes and bytes into text with an incremental UTF-8
decoder, which holds back the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.text_arrays import mix

Ids = list[int] | np.ndarray

#: How byte-level tokenizers split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: They write visible bytes as the character of that number, and the others as those from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in VISIBLE} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}

BLOCK = 1 << 15
#: Words up to this many characters are remembered, up to that many of them.
SHORT_WORD, REMEMBERED = 64, 1 << 19
#: Texts are encoded together in groups of about this many characters, unless they have words of more than ``LONG_WORD`` bytes.
GROUP_CHARS, LONG_WORD = 1 << 20, 256

_SAFE_CUT = regex.compile(r"\S(?=\s)")
_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
_BASE = 0x9E3779B97F4A7C15
_NO_PAIR = np.int64(2**62)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The class of every character, as ``SPLIT`` tells them apart."""
    classes, characters = np.full(0x110000, _OTHER, dtype=np.uint8), "".join(map(chr, range(0x110000)))
    for name, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _SPACE)):
        for match in regex.finditer(name, characters):
            classes[match.start():match.end()] = kind
    return classes


def word_starts(chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the words of ``SPLIT`` start in the characters of several texts. ``ends`` are the places of the line feeds put after each text, which count as words."""
    kind = _character_classes()[chars]
    kind[ends] = _END
    new = np.diff(kind, prepend=255) != 0
    new[ends] = True
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] < _SPACE))  # of white space, the last character stands apart
    new[last] = True
    new[last[chars[last] == 32] + 1] = False  # or belongs to the word after it, if it is a space
    quote = np.flatnonzero((chars == 39) & new)
    quote = quote[kind[quote + 1] == _LETTER]
    first, second = chars[quote + 1], chars[quote + 2]
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = np.any([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    new[quote[one | two] + 1] = False
    new[quote[one] + 2] = True
    new[quote[two] + 3] = True
    return np.flatnonzero(new)


def _pick(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and sizes, one after the other."""
    before = np.cumsum(size) - size
    return flat[np.repeat(start - before, size) + np.arange(size.sum())]


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """After how many further bytes a token is final, whatever follows.

    Compare two texts that begin alike. Their tokens agree up to a front, at first the end of the common part. A merge
    moves the front left, by the length of its left part, only if its right part stands after the front in one text
    and not in the other. That right part begins with the left part of the merge that moved the front before. So the
    furthest way is a longest path through the merges in their order.
    """
    left_of: dict[bytes, bytes] = {}
    furthest: dict[bytes, int] = {}
    most = 0
    for left, right in merges:
        if left + right in left_of or any(len(part) > 1 and part not in left_of for part in (left, right)):
            raise ValueError("merges must use parts that earlier merges made, and make each token once")
        way, start = 0, right
        while start is not None:
            way = max(way, furthest.get(start, 0))
            start = left_of.get(start)
        furthest[left] = max(furthest.get(left, 0), way + len(left))
        most = max(most, furthest[left])
        left_of[left + right] = left
    return most


class BytePairs:
    """The vocabulary and merges of a byte-level tokenizer file, with streaming encoding and decoding."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model = spec["model"]
        if (spec.get("normalizer") or model.get("ignore_merges") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])):
            raise ValueError("only byte-level tokenizers without normalisation and space rules are supported")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(map(BYTE_OF.__getitem__, piece)) for piece, i in model["vocab"].items() if piece not in added}
        id_of = {data: i for i, data in self.bytes_of.items()}
        self.bytes_of |= {i: content.encode() for content, i in added.items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merges = [tuple(bytes(map(BYTE_OF.__getitem__, part)) for part in pair) for pair in pairs]
        self.lookahead = sufficient_lookahead(merges)
        self.window = self.lookahead + max(self.lookahead, *map(len, id_of))
        self.byte_id = [id_of[bytes([b])] for b in range(256)]
        self.rank = {(id_of[left], id_of[right]): i for i, (left, right) in enumerate(merges)}
        self.made = [id_of[left + right] for left, right in merges]
        self.added = added
        self.added_pattern = regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None
        self.known: dict[str, tuple[int, ...]] = {}
        pairs = np.array(list(self.rank), dtype=np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_rank = np.append(np.argsort(keys), _NO_PAIR)
        self.pair_key = np.append(np.sort(keys), _NO_PAIR)
        self._forget()

    def _forget(self) -> None:
        """Start an empty store of words: their hashes in order, and where in ``word_ids`` the ids of each lie."""
        self.word_hash, self.word_ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.word_at = self.word_size = np.zeros(0, dtype=np.int64)

    def _merged(self, data: bytes) -> list[int]:
        """Apply the merges to one window, always the first of the list that fits, from left to right; return the ids."""
        rank, none = self.rank, len(self.made)
        ids = [self.byte_id[b] for b in data]
        ranks = [rank.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) < none:
            i = ranks.index(first)
            ids[i] = self.made[first]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank.get((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank.get((ids[i], ids[i + 1]), none)
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the merge list of each pair of ids, or a value above all places."""
        key = left << 32 | right
        at = np.searchsorted(self.pair_key, key)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], _NO_PAIR)

    def _merged_together(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, and their number in each. In a round each word applies the first merge that fits, at all of its places.

        A merge makes only pairs that come later in the list, so this is the order in which one word alone is merged.
        """
        ids, row = np.array(self.byte_id, dtype=np.int64)[data], np.repeat(np.arange(len(lengths)), lengths)
        made, done = np.array([*self.made, 0], dtype=np.int64), []
        ranks = np.append(np.where(row[:-1] == row[1:], self._ranks(ids[:-1], ids[1:]), _NO_PAIR), _NO_PAIR)
        while len(ids):
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            first = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(row)))
            keep = first < _NO_PAIR
            done.append((row[~keep], ids[~keep]))
            at = np.flatnonzero(keep & (ranks == first))
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # of places that overlap, as in "aaa", every other one counts
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = made[ranks[at]]
            keep[at + 1] = False
            changed = np.zeros(len(ids), dtype=bool)
            changed[at] = True
            ids, row, ranks, changed = ids[keep], row[keep], ranks[keep], np.flatnonzero(changed[keep])
            for left in (changed - 1, changed):
                left = left[(left >= 0) & (left < len(ids) - 1)]
                ranks[left] = np.where(row[left] == row[left + 1], self._ranks(ids[left], ids[left + 1]), _NO_PAIR)
            ranks[-1:] = _NO_PAIR
        rows, ids = (np.concatenate(parts) for parts in zip(*done, strict=True))
        return ids[np.argsort(rows, kind="stable")].astype(np.int32), np.bincount(rows, minlength=len(lengths))

    def encode_together(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of each text, or None if it has a very long word. Added tokens are not looked for.

        Words are told apart by 64-bit hashes, and their ids are remembered from call to call.
        """
        joined = "\n".join(texts) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = word_starts(chars, ends)
        last_word = np.searchsorted(starts, ends)
        if len(data) > len(chars):
            width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
            starts = (np.cumsum(width) - width)[starts]
        lengths = np.diff(starts, append=len(data))
        too_long = lengths > LONG_WORD
        skipped = np.logical_or.reduceat(too_long, np.append(0, last_word[:-1] + 1)).tolist()
        starts[too_long], lengths[too_long] = len(data) - 1, 1  # a line feed stands for a very long word

        # A word's hash is a polynomial of its bytes: a difference of sums over the whole data, moved to the word's start.
        powers, back = (np.cumprod(np.full(len(data), base, dtype=np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers))
        hashes = mix((sums[starts + lengths] - sums[starts]) * back[starts] + lengths.astype(np.uint64))
        words, sample, which = np.unique(hashes, return_index=True, return_inverse=True)

        if len(self.word_hash) + len(words) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.word_hash, words)
        fresh = (place == len(self.word_hash)) | (np.append(self.word_hash, np.uint64(0))[place] != words)
        if fresh.any():
            sample = sample[fresh]
            ids, sizes = self._merged_together(_pick(data, starts[sample], lengths[sample]), lengths[sample])
            self.word_at = np.insert(self.word_at, place[fresh], len(self.word_ids) + np.cumsum(sizes) - sizes)
            self.word_size = np.insert(self.word_size, place[fresh], sizes)
            self.word_hash = np.insert(self.word_hash, place[fresh], words[fresh])
            self.word_ids = np.append(self.word_ids, ids)
            place = np.searchsorted(self.word_hash, words)
        sizes = self.word_size[place][which]
        sizes[last_word] = 0
        ids = _pick(self.word_ids, self.word_at[place][which], sizes)
        stops = np.cumsum(sizes)[last_word].tolist()
        return [None if skip else ids[a:b] for skip, a, b in zip(skipped, [0, *stops], stops)]

    def _stream_word(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Ids of one word that arrives in chunks: those out of reach of the bytes that follow are emitted at once."""
        window, size = b"", self.window
        for chunk in chunks:
            window += chunk
            at = 0
            while len(window) - at >= size:
                stable, start = [], at
                for i in self._merged(window[at:at + size]):
                    if at + len(self.bytes_of[i]) > start + size - self.lookahead:
                        break
                    stable.append(i)
                    at += len(self.bytes_of[i])
                yield stable
            window = window[at:]
        yield self._merged(window)

    def _word(self, word: str) -> tuple[int, ...]:
        ids = tuple(i for some in self._stream_word([word.encode()]) for i in some)
        if len(word) <= SHORT_WORD:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _plain(self, text: str, start: int, end: int) -> Iterator[list[int]]:
        """Ids of the part of a text without added tokens, block by block.

        No word runs on from a visible character to white space, so blocks end there. Where that never comes within
        reach, words are taken one at a time, and long ones in chunks.
        """
        known = self.known
        while start < end:
            cut = _SAFE_CUT.search(text, min(start + BLOCK, end), min(start + 4 * BLOCK, end))
            stop = cut.end() if cut else end
            if stop - start <= 4 * BLOCK:
                together = self.encode_together([text[start:stop]])[0] if stop - start > BLOCK // 4 else None
                if together is not None:
                    yield together.tolist()
                else:
                    ids: list[int] = []
                    for word in SPLIT.findall(text[start:stop]):
                        ids += known.get(word) or self._word(word)
                    yield ids
                start = stop
                continue
            for match in SPLIT.finditer(text, start, end):
                a, b = match.span()
                yield from self._stream_word(text[i:min(i + BLOCK, b)].encode() for i in range(a, b, BLOCK))
                if b - start > BLOCK:
                    break
            start = b

    def encode(self, text: str) -> Iterator[list[int]]:
        """The text's ids in blocks of bounded size. Strings of added tokens are those tokens, as the library does by default."""
        start = 0
        for match in self.added_pattern.finditer(text) if self.added_pattern else ():
            yield from self._plain(text, start, match.start())
            yield [self.added[match.group()]]
            start = match.end()
        yield from self._plain(text, start, len(text))

    def encode_each(self, texts: Iterable[str | None], encode_alone: Callable[[str], Iterable[Ids]] | None = None) -> Iterator[Iterable[Ids]]:
        """For each text its ids in blocks. Null counts as empty.

        Texts of one block are encoded in groups. Longer ones, and those with added tokens or very long words, go to ``encode_alone``,
        by default ``encode``.
        """
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += min(len(group[-1]), BLOCK)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group, encode_alone or self.encode)
                group, size = [], 0
        if group:
            yield from self._encode_group(group, encode_alone or self.encode)

    def _encode_group(self, group: list[str], encode_alone: Callable[[str], Iterable[Ids]]) -> Iterator[Iterable[Ids]]:
        alone = [len(text) > BLOCK or any(token in text for token in self.added) for text in group]
        together = self.encode_together(["" if apart else text for text, apart in zip(group, alone, strict=True)])
        for text, apart, ids in zip(group, alone, together, strict=True):
            yield encode_alone(text) if apart or ids is None else [ids]

    def decode(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of ids that arrive in blocks. Bytes that form no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def byte_pairs(tokenizer: str) -> BytePairs:
    """One instance for all tasks of a Python worker, with the words that it remembers."""
    return BytePairs(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``ids``, which replaces one of that name. A null text has no ids. ``tokenizer`` is the content of the tokenizer file."""
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(tokenizer)
        for texts in batches:
            yield pd.Series([[i for ids in blocks for i in ids] for blocks in pairs.encode_each(texts)], dtype="object")

    return docs.withColumn("ids", F.pandas_udf(encode, "array<int>")(F.col(text_column)))


def decode_ids(tokens: DataFrame, tokenizer: str, ids_column: str = "ids") -> DataFrame:
    """``tokens`` with the column ``decoded``, which replaces one of that name. Null ids give an empty text; an id outside the vocabulary is an error."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(tokenizer)
        for rows in batches:
            yield pd.Series(["".join(pairs.decode([[] if ids is None else ids])) for ids in rows], dtype="object")

    return tokens.withColumn("decoded", F.pandas_udf(decode, "string")(F.col(ids_column)))


def digest_round_trip(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text, keeping digests only: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Ids are digested as decimal numbers joined by commas, the decoded text in UTF-8. A null text counts as empty. Both
    streams are digested as they flow, so even the longest text adds no more than one block to the memory.
    """
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(tokenizer)
        for texts in batches:
            rows = []
            for encoded in pairs.encode_each(texts):
                listed, count = hashlib.sha256(), 0

                def seen(blocks: Iterator[list[int]]) -> Iterator[list[int]]:
                    nonlocal count
                    for ids in blocks:
                        ids = ids if isinstance(ids, list) else ids.tolist()
                        if ids:
                            listed.update((("," if count else "") + ",".join(map(str, ids))).encode())
                            count += len(ids)
                            yield ids

                decoded = hashlib.sha256()
                for part in pairs.decode(seen(encoded)):
                    decoded.update(part.encode())
                rows.append((count, listed.hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    made = F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(F.col(text_column))
    return docs.select(F.col(id_column), made.alias("made")).select(id_column, "made.*")
