"""How often records change, estimated from checks at irregular times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from placeyard.functions.shipping import ship_by_value

ship_by_value(__name__)

# Halvings of the range that holds the rate: enough for all digits of a double.
HALVINGS = 64


def rates(days: pd.Series, counts: pd.Series, calm: pd.Series) -> pd.Series:
    """The most probable rate for each row's gaps with a change (length, number) and days in gaps without one.

    At the rate r that makes all gaps most probable, the sum of t / (exp(r t) - 1) over the gaps
    with a change equals the days without one. The sum falls with r, which lies between
    n / (all days) and n / (days without a change) for n changes.
    """
    owner = np.repeat(np.arange(len(days)), [len(d) for d in days])
    if not len(owner):
        return pd.Series(np.zeros(len(days)))
    t, n, calm = np.concatenate(list(days)).astype(float), np.concatenate(list(counts)).astype(float), calm.to_numpy(float)
    changes = np.bincount(owner, n, len(days))
    low, high = changes / (calm + np.bincount(owner, n * t, len(days))), changes / calm
    with np.errstate(over="ignore"):
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            above = np.bincount(owner, n * t / np.expm1(middle[owner] * t), len(days)) > calm
            low, high = np.where(above, middle, low), np.where(above, high, middle)
    return pd.Series((low + high) / 2)


def change_rates(gaps: DataFrame, key: str, prior_days: int) -> DataFrame:
    """(key, rate): changes a day for every ``key`` of ``gaps`` (key, days, changed).

    A row with null ``days`` only names its key. Every key gets two gaps of ``prior_days`` more,
    one with a change and one without, so that few checks give a moderate rate. Gaps are
    counted by length first: a key has no more lengths than its history has days.
    """
    by_length = gaps.groupBy(key, "days").agg(F.count_if("changed").alias("n_changed"), F.count_if(~F.col("changed")).alias("n_calm"))
    lengths = F.collect_list(F.when((F.col("days") > 0) & (F.col("n_changed") > 0), F.struct("days", F.col("n_changed").alias("n"))))
    prior = F.array(F.struct(F.lit(prior_days).alias("days"), F.lit(1).cast("long").alias("n")))
    known = by_length.groupBy(key).agg(
        F.concat(lengths, prior).alias("changed"),
        (F.coalesce(F.sum(F.col("days") * F.col("n_calm")), F.lit(0)) + prior_days).cast("double").alias("calm"),
    )
    return known.select(key, _rate(F.col("changed.days"), F.col("changed.n"), F.col("calm")).alias("rate"))


def _rate(days: Column, counts: Column, calm: Column) -> Column:
    return pandas_udf(rates, "double")(days, counts, calm)
