"""Repeat-sales price index: price levels per quarter from parcels that were sold more than once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.sequences import with_previous


def fit_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares levels of one neighborhood's quarters.

    ``pairs`` has one row per two quarters: ``earlier``, ``later``, the number of sales pairs ``n`` and the sum of their log
    price ratios ``change``. Each linked set of quarters has its own base, the earliest, where the level is 0.
    """
    quarters, place = np.unique(np.concatenate([pairs["earlier"], pairs["later"]]), return_inverse=True)
    a, b = place[:len(pairs)], place[len(pairs):]
    base = np.arange(len(quarters))
    while (base[a] != base[b]).any():
        lowest = np.minimum(base[a], base[b])
        np.minimum.at(base, a, lowest)
        np.minimum.at(base, b, lowest)
    n, change = pairs["n"].to_numpy(dtype=float), pairs["change"].to_numpy()
    matrix, target, count = np.zeros((len(quarters),) * 2), np.zeros(len(quarters)), np.zeros(len(quarters), dtype=np.int64)
    for i, j, sign in ((a, b, -1), (b, a, 1)):
        np.add.at(matrix, (i, i), n)
        np.add.at(matrix, (i, j), -n)
        np.add.at(target, i, sign * change)
        np.add.at(count, i, pairs["n"].to_numpy())
    free = np.flatnonzero(base != np.arange(len(quarters)))
    level = np.zeros(len(quarters))
    level[free] = np.linalg.solve(matrix[np.ix_(free, free)], target[free])
    return pd.DataFrame({"neighborhood": pairs["neighborhood"].iloc[0], "quarter_start": quarters, "base_quarter": quarters[base],
                         "n_pairs": count, "price_index": 100 * np.exp(level)})


def repeat_sales_price_index(sales: DataFrame) -> DataFrame:
    """Per neighborhood and quarter: ``base_quarter``, ``n_pairs`` and ``price_index`` (100 at the base).

    Each priced sale pairs with the parcel's sale before it, and counts for its own neighborhood. Pairs are summed by their
    two quarters first, so what one task solves is bounded by the number of quarters, not of sales.
    """
    order = ["sale_date", "sale_id", "amt_sale_price", "neighborhood"]
    sold = sales.filter("parcel_id IS NOT NULL AND sale_date IS NOT NULL AND amt_sale_price > 0").select("parcel_id", *order).distinct()
    paired = with_previous(sold, "parcel_id", order, ["sale_date", "amt_sale_price"]).filter("previous IS NOT NULL")
    ratio = F.log(F.col("amt_sale_price").cast("double")) - F.log(F.col("previous.amt_sale_price").cast("double"))
    changes = paired.select("neighborhood", F.trunc("previous.sale_date", "quarter").alias("earlier"), F.trunc("sale_date", "quarter").alias("later"), ratio.alias("ratio"))
    summed = changes.filter("earlier <> later").groupBy("neighborhood", "earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("ratio").alias("change"))
    return summed.groupBy("neighborhood").applyInPandas(fit_levels, "neighborhood string, quarter_start date, base_quarter date, n_pairs long, price_index double")
