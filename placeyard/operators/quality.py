"""Clean-up updates and integrity audits over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeyard.schemas import FLAG_COLUMNS, LENGTH_LIMITS


def _valid():
    """A rating that is neither null nor NaN."""
    return F.col("rating").isNotNull() & ~F.isnan("rating")


def mean_rating(etab: DataFrame) -> DataFrame:
    """One row: mean rating of places whose rating is neither null nor NaN, and their number."""
    valid = F.when(_valid(), F.col("rating"))
    return etab.agg(F.avg(valid).alias("avg_rating"), F.count(valid).alias("n_valid"))


def impute_ratings(etab: DataFrame) -> DataFrame:
    """Null and NaN ratings replaced by the mean valid rating (null when there is none).

    The mean is one scalar, computed once and applied as a literal: no join is needed.
    """
    mean = mean_rating(etab).first()["avg_rating"]
    fill = F.lit(mean).cast("double")
    return etab.withColumn("rating", F.when(_valid(), F.col("rating")).otherwise(fill))


def default_options(options: DataFrame) -> DataFrame:
    """Null amenity flags set to false; no row is added or removed."""
    return options.fillna(False, subset=FLAG_COLUMNS)


def _count_rule(table: str, rule: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations"))


def _repeated_or_null(df: DataFrame, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
    return counted.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations"))


def _repeated(df: DataFrame, key: str) -> DataFrame:
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))


def _orphans(child: DataFrame, etab: DataFrame) -> DataFrame:
    missing = child.select("id_etab").join(etab.select("id_etab"), "id_etab", "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def _too_long(table: str, df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """The length rules of one table, counted in one pass."""
    counts = df.agg(*(F.count(F.when(F.length(column) > limit, 1)).alias(column) for column, limit in limits.items()))
    rules = [F.struct(F.lit(table).alias("table_name"), F.lit(f"len_{c}").alias("rule"), F.col(c).alias("violations")) for c in limits]
    return counts.select(F.inline(F.array(*rules)))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule) with the number of rows breaking it, zeros included.

    Rules: ``pk`` (id repeated or null), ``unique_place`` (external id repeated), ``fk`` (child
    whose place is missing) and ``len_<column>`` (text over its length limit).
    """
    etab = tables["etab"]
    parts = [
        _count_rule("etab", "pk", _repeated_or_null(etab, "id_etab")),
        _count_rule("etab", "unique_place", _repeated(etab, "google_place_id")),
        _count_rule("options", "pk", _repeated_or_null(tables["options"], "id_etab")),
        _count_rule("reviews", "pk", _repeated_or_null(tables["reviews"], "id_review")),
        _count_rule("opening_period", "pk", _repeated_or_null(tables["opening_period"], "id_period")),
        _count_rule("tombstone", "pk", _repeated_or_null(tables["tombstone"], "key")),
    ]
    for child in ["options", "reviews", "opening_period"]:
        parts.append(_count_rule(child, "fk", _orphans(tables[child], etab)))
    parts += [_too_long(table, tables[table], limits) for table, limits in LENGTH_LIMITS.items()]
    return reduce(DataFrame.unionByName, parts)


def cascade_delete(tables: dict[str, DataFrame], place_ids: DataFrame) -> dict[str, DataFrame]:
    """Next state of the place table and its three children without the given places."""
    doomed = place_ids.select("id_etab").distinct()
    return {
        name: tables[name].join(doomed, "id_etab", "left_anti")
        for name in ["etab", "options", "reviews", "opening_period"]
    }


def shared_phones(places: DataFrame) -> DataFrame:
    """One row per place whose phone digits another place also has, with the group size.

    Groups are counted, never collected, so a number shared by many places stays one
    aggregate row before it is joined back.
    """
    from placeyard.functions.text import digits_only

    phones = places.select(
        "google_place_id", "nom", digits_only(F.col("internationalPhoneNumber")).alias("digits")
    ).where(F.length("digits") > 0)
    shared = phones.groupBy("digits").agg(F.count(F.lit(1)).alias("n_places")).where(F.col("n_places") > 1)
    return phones.join(shared, "digits").select("digits", "google_place_id", "nom", "n_places")
