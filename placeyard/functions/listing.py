"""Listing field cleaning and landing file keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeyard.functions.text import slugify, strip_white_space

MAP_LINK = "Voir le plan"
RAW_PREFIX = "raw"
LISTING_SOURCE = "page_jaune"


def clean_name(c: Column) -> Column:
    return strip_white_space(c)


def clean_address(c: Column) -> Column:
    """Cut the address before the first map link, then strip."""
    return strip_white_space(F.substring_index(c, MAP_LINK, 1))


def clean_phones(c: Column) -> Column:
    """Strip each phone, drop blank ones, keep order; null when none is left."""
    kept = F.filter(F.transform(c, lambda x: strip_white_space(x)), lambda x: x.isNotNull() & (F.length(x) > 0))
    return F.when(F.size(kept) > 0, kept)


def complete_listings(listings):
    """Listings that carry both a name and an address; empty strings count as present."""
    return listings.dropna(subset=["nom", "adresse"])


def file_key(nom: Column, adresse: Column, activity: Column) -> Column:
    """``<name slug>_-_<address slug>-_-<activity>``; the activity is not slugged."""
    return F.concat(slugify(nom), F.lit("_-_"), slugify(adresse), F.lit("-_-"), activity)


def dated_path(file_id: Column, day: Column, source: str = LISTING_SOURCE) -> Column:
    """``raw/<source>/<yyyy-MM-dd>/<file key>.json``."""
    return F.concat(
        F.lit(f"{RAW_PREFIX}/{source}/"), F.date_format(day, "yyyy-MM-dd"), F.lit("/"), file_id, F.lit(".json")
    )
