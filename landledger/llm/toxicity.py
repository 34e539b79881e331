"""Score texts for insults with a string-kernel support vector machine.

Two words are alike when they share subsequences of four letters; a
subsequence with one letter skipped counts too, at a lower weight. So an
insult is still found with a letter inserted, and marks between letters and
digits standing for letters are undone first. Words that begin alike are
alike too, which tells insults with changing endings from harmless words made
of the same syllables.

Kernel values against a fixed set of landmark words (the Nystroem method)
give each word a short feature vector, on which a linear machine is trained.
Labels are known for documents only: in each round, the most suspicious word
of every toxic document stands for it, against the words of clean documents,
which weigh more the more documents they are the most suspicious word of.
Since the kernel is a sum over subsequences, the trained machine folds into
one weight per subsequence. Scoring a word is then a few table look-ups, and
whole corpora can be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from landledger.llm.text_arrays import groups, word_bounds
from landledger.sources.scratch import Scratch

#: Places for subsequences in the lower half of a weight table, and for word beginnings in the upper half.
SIZE = 1 << 21
SKIP_WEIGHT = 0.8
#: Lengths of the word beginnings that count, and their weight.
BEGINNINGS, BEGINNING_WEIGHT = (3, 4, 5, 6, 7), 1.5
#: Places of four letters within a word, and the weight of such a subsequence.
PATTERNS = [((0, 1, 2, 3), 1.0), ((0, 2, 3, 4), SKIP_WEIGHT), ((0, 1, 3, 4), SKIP_WEIGHT), ((0, 1, 2, 4), SKIP_WEIGHT)]

_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(64) % 5
for _digit, _meant in zip("013457@$", "oieastas", strict=True):
    _LETTER[ord(_digit)] = _LETTER[ord(_meant)]


def _letters(texts: list) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each group of texts: first and last index, letter codes, each letter's word, each word's text."""
    for first, last, data, bounds in groups(texts):
        starts, ends = word_bounds(data)
        codes = _LETTER[data]
        at = np.flatnonzero(codes)
        word = np.searchsorted(starts, at, side="right") - 1
        yield first, last, codes[at], word, np.searchsorted(bounds, starts, side="right") - 1


def _beginnings(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each length: the codes of the words' first letters, told apart by whether the word goes on after them."""
    first = np.flatnonzero(np.diff(word, prepend=-1))
    end = np.append(first[1:], len(word))
    name = np.zeros(len(first), dtype=np.uint64)
    for length in range(1, BEGINNINGS[-1] + 1):
        long_enough = first + length <= end
        first, end, name = first[long_enough], end[long_enough], name[long_enough]
        name = name << np.uint64(5) | codes[first + length - 1].astype(np.uint64)
        if length in BEGINNINGS:
            whole = name << np.uint64(1) | (first + length < end).astype(np.uint64)
            yield (whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64) + SIZE // 2, word[first], BEGINNING_WEIGHT


def _subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern and each length of beginning: the codes found, the words they are in, and the weight."""
    for places, weight in PATTERNS:
        n = len(codes) - places[-1]
        if n > 0:
            inside = np.flatnonzero(word[:n] == word[places[-1]:])
            a, b, c, d = (codes[inside + k] for k in places)
            yield (a << 15) | (b << 10) | (c << 5) | d, word[inside], weight
    yield from _beginnings(codes, word)


def _word_values(codes: np.ndarray, word: np.ndarray, n_words: int, table: np.ndarray) -> np.ndarray:
    """The sum of table weights over each word's subsequences, divided by the word's own kernel norm."""
    total, norm = np.zeros(n_words), np.zeros(n_words)
    for found, words, weight in _subsequences(codes, word):
        total += weight * np.bincount(words, weights=table[found], minlength=n_words)
        norm += weight * weight * np.bincount(words, minlength=n_words)
    return total / np.sqrt(np.maximum(norm, 1.0))


def _text_values(texts: list, table: np.ndarray) -> np.ndarray:
    """Each text's highest word value; the lowest possible for a text without words."""
    best = np.full(len(texts), -np.inf)
    for first, _last, codes, word, text in _letters(texts):
        if len(text):
            np.maximum.at(best, first + text, _word_values(codes, word, len(text), table))
    return best


class ToxicityModel:
    """A weight for each subsequence, and the logistic curve from a text's highest word value to its score."""

    def __init__(self, found: np.ndarray, weights: np.ndarray, slope: float, middle: float) -> None:
        self.found, self.weights, self.slope, self.middle = found, weights, slope, middle

    def table(self) -> np.ndarray:
        table = np.zeros(SIZE, dtype=np.float32)
        table[self.found] = self.weights
        return table

    def scores(self, texts: list, table: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (_text_values(texts, table) - self.middle), -30, 30)))


def _spread(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequence, word and normalised weight of each entry of the words' kernel features."""
    parts = []
    for first, _last, codes, word, text in _letters(words):
        parts += [(f, first + text[w], np.full(len(f), weight)) for f, w, weight in _subsequences(codes, word)]
    found, row, weight = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    norm = np.sqrt(np.maximum(np.bincount(row, weights=weight**2, minlength=len(words)), 1.0))
    return found, row, weight / norm[row]


def _fit_machine(words: list[str], positive: np.ndarray, weight: np.ndarray, landmarks: list[str]) -> np.ndarray:
    """Train on labelled words in the landmarks' Nystroem space; return the folded weight table."""
    found, row, value = _spread(landmarks)
    kernel = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    between = np.zeros((len(landmarks), len(landmarks)))
    f, r, v = _spread(words)
    for k in range(len(landmarks)):
        table = np.zeros(SIZE, dtype=np.float32)
        np.add.at(table, found[row == k], value[row == k])
        kernel[:, k] = np.bincount(r, weights=v * table[f], minlength=len(words))
        between[k] = np.bincount(row, weights=value * table[found], minlength=len(landmarks))
    values, vectors = np.linalg.eigh(between)
    keep = values > 1e-6
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x, y = np.c_[kernel @ whiten.astype(np.float32), np.ones(len(words), dtype=np.float32)], np.where(positive, 1.0, -1.0)
    del kernel
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = np.flatnonzero(y * (x @ w) < 1)
        square, target = 1e-2 * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(inside), 2000):
            some = inside[at:at + 2000]
            xi = x[some].astype(np.float64)
            weighted = (xi * weight[some, None]).T
            square += weighted @ xi
            target += weighted @ y[some]
        new = np.linalg.solve(square, target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(SIZE)
    np.add.at(table, found, value * (whiten @ w[:-1])[row])
    return table


def _with_letter(word: str, place: int) -> str:
    """The word with one letter put in, as writers do to hide an insult."""
    return word[:place] + "xqzvkj"[place % 6] + word[place:]


def fit(texts: list[str], toxic: np.ndarray, n_landmarks: int = 512, rounds: int = 3) -> ToxicityModel:
    """Train on labelled texts held in memory. Unless both labels occur on texts with words, every text scores 0."""
    toxic = np.asarray(toxic, dtype=bool)
    worded = {bool(label) for text, label in zip(texts, toxic, strict=True) if text.split()}
    if len(worded) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 1.0, np.inf)
    seen = [sorted(set(t.lower().split())) for t in texts]
    vocabulary = sorted(set().union(*seen))
    place = {w: i for i, w in enumerate(vocabulary)}
    members = [np.array([place[w] for w in s], dtype=np.int64) for s in seen]
    # first guess: subsequences in many more toxic than clean documents
    f, r, _v = _spread(vocabulary)
    order = np.argsort(r, kind="stable")
    f, cuts = f[order], np.searchsorted(r[order], np.arange(len(vocabulary) + 1))
    counts = np.zeros((2, SIZE), dtype=np.float32)
    for words, label in zip(members, toxic, strict=True):
        if len(words):
            counts[int(label), np.unique(np.concatenate([f[cuts[w]:cuts[w + 1]] for w in words]))] += 1
    share = (counts + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    table = np.maximum(np.log(share[1] / share[0]), 0) * np.sqrt(counts[1] / toxic.sum())  # what harmless words share with an insult does not clear it
    clean_words = np.unique(np.concatenate([m for m, t in zip(members, toxic, strict=True) if not t]))
    blocks = list(_letters(vocabulary))
    for _ in range(rounds):
        value = np.full(len(vocabulary), -np.inf)
        for first, _last, codes, word, text in blocks:
            np.maximum.at(value, first + text, _word_values(codes, word, len(text), table))
        top = np.array([m[np.argmax(value[m])] if len(m) else -1 for m in members])
        witness, times = np.unique(top[toxic & (top >= 0)], return_counts=True)
        feared, alarms = np.unique(top[~toxic & (top >= 0)], return_counts=True)
        hard = clean_words[np.argsort(-value[clean_words], kind="stable")]
        negative = np.unique(np.concatenate([feared, hard[:4000], hard[::max(1, len(hard) // 8000)]]))
        cost = np.ones(len(negative))
        cost[np.searchsorted(negative, feared)] += alarms
        chosen = np.concatenate([witness, negative])
        positive = np.arange(len(chosen)) < len(witness)
        weight = np.concatenate([times / times.sum(), cost / cost.sum()]) * 1000
        half = n_landmarks // 2
        bent = [_with_letter(vocabulary[i], k) for i in witness for k in range(1, len(vocabulary[i]))]
        marks = [*witness[np.argsort(-times, kind="stable")][:half], *feared[np.argsort(-alarms, kind="stable")][:half // 2],
                 *negative[::max(1, 2 * len(negative) // half)][:half // 2]]
        table = _fit_machine([vocabulary[i] for i in chosen] + bent, np.append(positive, np.ones(len(bent), dtype=bool)),
                             np.append(weight, np.full(len(bent), 100 / max(1, len(bent)))), [vocabulary[i] for i in dict.fromkeys(marks)])
    best = _text_values(texts, table)
    best = np.where(np.isfinite(best), best, best[np.isfinite(best)].min())
    cuts = np.unique(np.quantile(best, np.linspace(0, 1, 401)))
    # the shares of errors, not their number: clean texts abound, and rare insults score lowest
    errors = np.array([(best[toxic] < c).mean() + (best[~toxic] >= c).mean() for c in cuts])
    middle = cuts[errors <= errors.min() + 1e-9].mean()
    found = np.flatnonzero(table)
    return ToxicityModel(found, table[found].astype(np.float32), 6 / max(best.std(), 1e-6), middle)


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents_per_label: int = 3000, characters_per_label: int = 12_000_000, longest_text: int = 16_000,
                   id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks 0 or 1.

    Per label these are the different texts with the smallest hashes, up to both limits, and none longer than
    ``longest_text`` characters, so that one document cannot fill the sample. They are chosen by hash and length alone.
    Only chosen texts reach Spark's driver, whatever the size of the tables.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(F.length("text") <= longest_text)
    scratch = Scratch(docs.sparkSession)
    hashes = texts.select("id", F.xxhash64("text").alias("hash"), F.length("text").alias("size"))
    found = scratch.store(hashes.join(known, "id").groupBy("toxic", "hash").agg(F.min("size").alias("size"), F.min("id").alias("id")), "labelled-texts")
    chosen = []
    for label in (0, 1):
        size = 0
        for row in found.filter(F.col("toxic") == label).orderBy("hash").limit(documents_per_label).collect():
            size += row["size"]
            if size > characters_per_label:
                break
            chosen.append((row["id"], row["hash"], label))
    scratch.remove(found)
    few = docs.sparkSession.createDataFrame(chosen, StructType([texts.schema["id"], StructField("hash", LongType()), StructField("label", IntegerType())]))
    sample = texts.join(F.broadcast(few), "id").filter(F.xxhash64("text") == F.col("hash")).select("hash", "label", "text").dropDuplicates(["hash", "label"])
    rows = sorted(sample.collect(), key=lambda r: (r["label"], r["hash"]))
    return fit([r["text"] for r in rows], np.array([r["label"] == 1 for r in rows], dtype=bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5). Texts without words score 0."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist(), table), dtype="float64")

    value = F.pandas_udf(score, "double")(F.col(text_column))
    return docs.select(F.col(id_column), value.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
