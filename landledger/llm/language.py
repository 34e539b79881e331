"""Tell a text's language by how well each language's own text compresses it.

Each language has a profile: a bounded sample of its text, used as a raw
Zstandard dictionary. A text is cut into blocks, every block is compressed
with every profile, and the language with the smallest total wins. When the
runner-up is about as small, the answer is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
UNKNOWN = "und"


def learn_profiles(labelled: DataFrame, documents_per_language: int = 300, bytes_per_language: int = 30_000,
                   text_column: str = "text", language_column: str = "lang") -> dict[str, bytes]:
    """Each language's profile, from at most ``documents_per_language`` of its documents.

    The documents are those with the smallest text hashes, each text once, and
    each gives an equal share of ``bytes_per_language``, so long texts do not
    crowd out the others. Rows without language or text teach nothing.
    """
    share = bytes_per_language // documents_per_language
    known = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).filter("lang IS NOT NULL AND text IS NOT NULL AND text <> ''")
    known = known.withColumn("h", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("h")
    first = known.select("lang", "h").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= documents_per_language)
    # hashes are chosen first, so that only the beginnings of chosen texts move
    chosen = known.join(F.broadcast(first), ["lang", "h"]).select("lang", "n", F.lower(F.substring("text", 1, bytes_per_language)).alias("part"))
    chosen = chosen.dropDuplicates(["lang", "n"])
    parts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "n").collect():
        parts.setdefault(row["lang"], []).append(row["part"].encode("utf-8", "replace"))
    return {lang: b"\n".join(p[:max(share, bytes_per_language // len(found))] for p in found) for lang, found in parts.items()}


def identify_language(docs: DataFrame, profiles: dict[str, bytes], margin: float = 0.02, level: int = 6,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``score`` grows with the winner's lead over the runner-up; ``accepted`` is
    false when that lead is below ``margin`` of the runner-up's size. A text
    that is null or has no letter gives ``und``, score 0, not accepted.
    """
    languages = sorted(profiles)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard

        settings = zstandard.ZstdCompressionParameters.from_level(level, min_match=3, window_log=17, write_content_size=0, write_dict_id=0)
        coders = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(profiles[k], dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                  for k in languages]

        def one(text: str | None) -> tuple[str, float, bool]:
            if not text or not languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, False
            data = text.lower().encode("utf-8", "replace")
            blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = sorted((sum(len(coder.compress(b)) for b in blocks), k) for coder, k in zip(coders, languages, strict=True))
            lead = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], min(1.0, 0.5 + 2 * lead), lead >= margin

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    found = F.pandas_udf(predict, "lang_pred string, score double, accepted boolean")(F.col(text_column))
    return docs.select(F.col(id_column), found.alias("found")).select(id_column, "found.*")
