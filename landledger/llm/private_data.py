"""Find and hide personal data in whole texts.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A
skip-chain conditional random field then looks at what the patterns left
open: other strings that look like such data. Neighbouring mentions in a
document are linked in a chain, and doubtful mentions are linked over any
distance to a certain one that they repeat or resemble. Loopy message passing lets a certain
mention settle its doubtful repetitions, as when a phone number returns
without its country code.

The field's weights are learned from the corpus itself: how often the
patterns accept mentions of each shape, and how labels follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: What may be personal data although no pattern accepts it.
_MENTION = re.compile(r"(?<![\w@.])[\w.%+-]{1,64}(?:@| at )[\w-]{1,64}(?:(?:\.| dot )[\w-]{1,64})+|(?<![\w.])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w])", re.ASCII)


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield 0, start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Kind, start and end of all that the patterns accept, by kind and place."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _mentions(text: str, certain: list[Span]) -> list[tuple[int, int, int | None]]:
    """Start, end and known kind of the certain spans and of the doubtful mentions beside them, by place."""
    if "@" not in text and not _DIGIT.search(text):
        return []
    taken = sorted((s, e) for _, s, e in certain)
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else np.zeros(0, dtype=int)
    found: list[tuple[int, int, int | None]] = [(s, e, k) for k, s, e in certain]
    for m in _MENTION.finditer(text):
        before = int(np.searchsorted(starts, m.end()))  # spans that start before the mention ends
        if not before or ends[before - 1] <= m.start():
            found.append((*m.span(), None))
    return sorted(found, key=lambda x: x[:2])


def _shape(mention: str) -> str:
    """A coarse form: the marks in it and how many digits."""
    marks = "".join(c for c in "@+(.- " if c in mention)
    return f"{marks}{min(20, len(_DIGIT.findall(mention)))}"


def _likeness(mention: str) -> str:
    """What similar mentions share: the local part of an address, or a number's last ten digits."""
    if "@" in mention or " at " in mention:
        return re.split("@| at ", mention)[0].lower()
    return "".join(_DIGIT.findall(mention))[-10:]


class SkipChainField:
    """Log potentials of label given shape, of labels in sequence, and of labels over a skip link."""

    def __init__(self, shapes: dict[str, np.ndarray], follow: np.ndarray, agreement: float = 4.0) -> None:
        self.shapes, self.follow = shapes, follow
        self.skip = np.eye(OTHER + 1) * agreement
        self.unseen = np.array([*[-3.0] * OTHER, 0.0])

    def labels(self, text: str, mentions: list[tuple[int, int, int | None]], rounds: int = 1000) -> np.ndarray:
        """The likeliest label of each mention.

        A doubtful mention is linked straight to a certain one of the same likeness, wherever that stands, so its other
        repetitions have no say. As the certain label is fixed, such a link is a constant. Without a certain one, it is
        linked to the first of its likeness. Links thus grow with the mentions and not with their pairs. Messages pass
        until they settle; ``rounds`` only guards against messages that never do.
        """
        n = len(mentions)
        own = np.zeros((n, OTHER + 1))
        links = [(i, i + 1, self.follow) for i in range(n - 1)]
        likes = [_likeness(text[start:end]) for start, end, _ in mentions]
        certain: dict[str, set[int]] = {}
        for like, (_, _, kind) in zip(likes, mentions, strict=True):
            if kind is not None:
                certain.setdefault(like, set()).add(kind)
        first: dict[str, int] = {}
        for i, (start, end, kind) in enumerate(mentions):
            if kind is not None:
                own[i] = -50.0
                own[i, kind] = 0.0
                continue
            own[i] = self.shapes.get(_shape(text[start:end]), self.unseen)
            if likes[i] in certain:
                own[i] += self.skip[list(certain[likes[i]])].sum(axis=0)
            elif first.setdefault(likes[i], i) != i:
                links.append((first[likes[i]], i, self.skip))
        if not links:
            return own.argmax(axis=1)
        a, b = (np.array([x[k] for x in links]) for k in (0, 1))
        table = np.stack([x[2] for x in links])
        to_a, to_b = np.zeros((len(links), OTHER + 1)), np.zeros((len(links), OTHER + 1))
        for turn in range(rounds):
            belief = own.copy()
            np.add.at(belief, a, to_a)
            np.add.at(belief, b, to_b)
            new_b = _log_sum((belief[a] - to_a)[:, :, None] + table, 1)
            new_a = _log_sum((belief[b] - to_b)[:, None, :] + table, 2)
            if turn >= 20:  # halve the steps of messages that swing to and fro
                new_a, new_b = (new_a + to_a) / 2, (new_b + to_b) / 2
            moved = max(np.abs(new_a - to_a).max(), np.abs(new_b - to_b).max())
            to_a, to_b = new_a, new_b
            if moved < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, a, to_a)
        np.add.at(belief, b, to_b)
        return belief.argmax(axis=1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    out = np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)
    return out - out.max(axis=1, keepdims=True)


def learn_field(docs: DataFrame, text_column: str = "text") -> SkipChainField:
    """Learn the weights from all documents; only counts per shape and label pair reach the driver.

    A mention that no pattern accepts may still be personal data, so it counts only a tenth against its shape. All weights
    have a floor, however large the corpus: shape and both neighbours together never outweigh a certain repetition.
    """
    def observe(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            found = _mentions(text, certain_spans(text)) if text else []
            kinds = [OTHER if k is None else k for _, _, k in found]
            rows.append([f"{k}|{_shape(text[s:e])}" for (s, e, _), k in zip(found, kinds, strict=True)]
                        + [f"{x}>{y}" for x, y in zip(kinds, kinds[1:], strict=False)])
        return pd.Series(rows)

    seen = F.explode(F.pandas_udf(observe, "array<string>")(F.col(text_column)))
    shapes: dict[str, np.ndarray] = {}
    follow = np.ones((OTHER + 1, OTHER + 1))
    for row in docs.select(seen.alias("what")).groupBy("what").count().collect():
        what, n = row["what"], row["count"]
        if re.fullmatch(r"\d>\d", what):
            follow[int(what[0]), int(what[2])] += n
        else:
            kind, shape = what.split("|", 1)
            shapes.setdefault(shape, np.full(OTHER + 1, 0.05))[int(kind)] += n if int(kind) != OTHER else n / 10
    floor = log(0.05)
    return SkipChainField({s: np.maximum(np.log(c / c.sum()), floor) for s, c in shapes.items()},
                          0.2 * np.log(np.maximum(follow / follow.sum(axis=1, keepdims=True), 0.1)))


def all_spans(text: str, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """The certain spans, and these with the ones that the field adds, both by kind and place."""
    certain = certain_spans(text)
    mentions = _mentions(text, certain)
    if all(kind is not None for _, _, kind in mentions):
        return certain, certain
    added = [(int(label), start, end) for (start, end, kind), label in zip(mentions, field.labels(text, mentions), strict=True)
             if kind is None and label != OTHER]
    return certain, sorted(certain + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_private_data(docs: DataFrame, field: SkipChainField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``certain`` (what the patterns accept) and
    ``spans`` (with those added), both as ``kind:start:end`` in code points. A null text has none."""
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            certain, spans = all_spans(text, field) if text else ([], [])
            rows.append((*(sum(k == kind for k, _, _ in certain) for kind in range(OTHER)), _written(certain), _written(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "certain", "spans"])

    found = F.pandas_udf(find, ", ".join(f"n_{k} long" for k in KINDS) + ", certain string, spans string")(F.col(text_column))
    return docs.select(F.col(id_column), found.alias("found")).select(id_column, "found.*")


def hide_private_data(docs: DataFrame, field: SkipChainField, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with each span in the text replaced by its kind, as in ``[email]``."""
    def hide(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans = sorted((s, e, k) for k, s, e in all_spans(text, field)[1]) if text else []
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype="object")

    return docs.withColumn(text_column, F.pandas_udf(hide, "string")(F.col(text_column)))
