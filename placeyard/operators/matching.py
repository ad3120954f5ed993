"""Matching directory listings to place documents through saved text searches.

A listing's search query is its name and address joined by one space. The candidate is the
first-ranked place of the latest saved search for that query, and its document the latest
landed one. A pair is accepted when a listing phone has the same (non-empty) digits as the
document phone; failing that, when the normalised names are both non-empty and one contains
the other. National and international forms of one number do not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeyard.functions.text import digits_only, normalize_names
from placeyard.operators.dedup import latest_per_key

PLACE_PREFIX = "places/"


def search_query(nom: Column, adresse: Column) -> Column:
    return F.concat(nom, F.lit(" "), adresse)


def first_candidates(hits: DataFrame) -> DataFrame:
    """Per query: the lowest-ranked place of the latest search."""
    return latest_per_key(
        hits.select("query", "searched_at", "rank", "place_id"), ["query"], ["searched_at", -F.col("rank")], ["place_id"]
    )


def with_first_rank(hits: DataFrame) -> DataFrame:
    """The first-ranked hit of each query's latest search; a search that lacks rank 1 leaves none."""
    latest = hits.groupBy("query").agg(F.max("searched_at").alias("searched_at"))
    return hits.where("rank = 1").join(latest, ["query", "searched_at"], "left_semi")


def latest_documents(docs: DataFrame) -> DataFrame:
    """Per external id: name and phone of the latest crawl, then latest landing."""
    slim = docs.where(F.col("name").isNotNull()).select(
        "name",
        "crawl_date",
        "landed_at",
        F.col("displayName.text").alias("doc_name"),
        F.col("internationalPhoneNumber").alias("doc_phone"),
    )
    return latest_per_key(slim, ["name"], ["crawl_date", "landed_at"], ["doc_name", "doc_phone"])


def lookup(listings: DataFrame, hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Listings (nom, adresse, ...) with their first candidate and its document; others drop."""
    with_query = listings.withColumn("query", search_query(F.col("nom"), F.col("adresse")))
    candidates = with_query.join(first_candidates(hits), "query", "inner")
    documents = latest_documents(docs)
    joined = candidates.join(documents, F.concat(F.lit(PLACE_PREFIX), candidates["place_id"]) == documents["name"], "inner")
    return joined.drop("query", "name")


def phone_matches(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per pair key: whether some listing phone has the document phone's non-empty digits.

    Phones are exploded rather than collected, so no per-listing array is built.
    """
    phones = pairs.select(*keys, "doc_phone", F.explode("tel").alias("phone"))
    hit = (digits_only(F.col("phone")) == digits_only(F.col("doc_phone"))) & (F.length(digits_only(F.col("phone"))) > 0)
    return phones.groupBy(*keys).agg(F.max(hit.cast("int")).alias("_phone_hit"))


def name_match(nom: Column, doc_name: Column) -> Column:
    a, b = normalize_names(nom), normalize_names(doc_name)
    return (F.length(a) > 0) & (F.length(b) > 0) & ((F.instr(b, a) > 0) | (F.instr(a, b) > 0))


def matched_by(phone_hit: Column, nom: Column, doc_name: Column, otherwise: str | None) -> Column:
    decision = F.when(F.coalesce(phone_hit, F.lit(0)) == 1, F.lit("phone")).when(name_match(nom, doc_name), F.lit("name"))
    return decision.otherwise(F.lit(otherwise)) if otherwise is not None else decision
