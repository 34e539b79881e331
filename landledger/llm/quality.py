"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule names a measure and the range in which a text passes. Measures and
rules are Spark column expressions, so the filter runs without user functions.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words and fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
WINDOW = 8
#: Distinct words are counted in blocks of this many words, as their share of a whole text falls with its length.
BLOCK = 1000

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """a and are as at be by for from in is it of on or that the this to was with
als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec dans de des du elle en est et il la le les par pas pour que qui sur un une
con del el es la las lo los no para por que se su una y""".split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = [
    Rule("mean_word_length", 2, 20),
    Rule("symbols_per_word", high=0.3),
    Rule("exclamations_per_word", high=0.3),
    Rule("stop_word_ratio", low=0.03),
    Rule("repeated_line_ratio", high=0.5),
    Rule("distinct_word_ratio", low=0.05),
]


def _covered(repeats: Column) -> Column:
    """Words covered by the windows that start at the ascending positions ``repeats``."""
    gaps = F.zip_with(repeats, F.slice(repeats, 2, F.greatest(F.size(repeats), F.lit(1))), lambda a, b: F.least(F.lit(WINDOW), b - a))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _joined(hashes: str, by: int) -> Column:
    """Each hash of the array joined with the one ``by`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + by)))


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and ratios of each text. ``distinct_word_ratio`` is the mean over blocks of ``BLOCK`` words, by their length."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    inner = F.btrim(text, F.lit(SPACES))
    bare = text
    for space in SPACES:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    df = docs.select(
        F.col(id_column), F.length(bare).cast("long").alias("word_chars"),
        F.when(inner != "", F.transform(F.split(inner, f"[{SPACES}]+"), lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")).alias("_hashes"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]+", "")).alias("_exclamations"))
    df = df.select(
        id_column, "word_chars", "n_symbols", "_exclamations", "_hashes", F.size("_hashes").cast("long").alias("n_words"),
        F.size("_lines").alias("_n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_hashes", lambda h: h.isin([F.xxhash64(F.lit(w)) for w in STOP_WORDS]))).alias("_stop_words"),
        F.size(F.array_distinct(F.transform("_hashes", lambda h, i: F.xxhash64(h, F.floor(i / BLOCK))))).alias("_distinct_words"))
    for step in (1, 2):
        df = df.withColumn("_hashes", _joined("_hashes", step))
    # a repeated window needs repeated runs of four words, which most texts do not have
    df = df.withColumn("_hashes", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), _joined("_hashes", 4)))
    df = df.withColumn("_windows", F.slice("_hashes", 1, F.greatest(F.col("n_words").cast("int") - (WINDOW - 1), F.lit(0)))).drop("_hashes")
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                                         F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeats = F.filter(F.transform("_sorted", lambda x, k: F.when(
        (F.get("_sorted", k - 1)["h"] == x["h"]) | (F.get("_sorted", k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())
    counted = df.withColumn("_repeats", F.sort_array(repeats)).withColumn("n_repeat_words", F.coalesce(_covered(F.col("_repeats")), F.lit(0)).cast("long"))
    # One array element per text: Spark does not move later filters below it, where each would repeat all the work above.
    columns = [id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_exclamations", "_stop_words", "_n_lines", "_distinct_words"]
    counted = counted.select(F.inline_outer(F.array(F.struct(*columns))))
    words = F.greatest("n_words", F.lit(1))
    return counted.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / words).alias("mean_word_length"), (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_exclamations") / words).alias("exclamations_per_word"), (F.col("_stop_words") / words).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("repeated_line_ratio"),
        (F.col("_distinct_words") / words).alias("distinct_word_ratio"))


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 20, max_repeated_percent: int = 30,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the measures that the rules use.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated_percent`` percent of them in repeated eight-word
    windows. ``kept`` also needs every rule to pass.
    """
    passed = F.lit(True)
    for rule in RULES if rules is None else rules:
        passed = passed & F.col(rule.measure).between(rule.low, rule.high)
    measured = measure_texts(docs, id_column, text_column)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    first = [id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(*first, failed.alias("base_failed"), (~failed & passed).alias("kept"), *[c for c in measured.columns if c not in first])
