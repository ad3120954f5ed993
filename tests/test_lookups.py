"""Lookup planning, text matching and as-of details against versions computed row by row."""

import math
import re
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from placeyard.functions.text import canon_text
from placeyard.operators.asof import known_at
from placeyard.operators.change_rates import rates

# Every crawl day of a place with the details that are compared, in order.
CRAWLS_SQL = """
SELECT name, crawl_date, rating, internationalPhoneNumber, formattedAddress, displayName.text
FROM place_docs WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, crawl_date ORDER BY file_id DESC, landed_at DESC) = 1 ORDER BY name, crawl_date
"""


def log_likelihood(rate, gaps):
    return sum(math.log(-math.expm1(-rate * t)) if changed else -rate * t for t, changed in gaps)


def test_rate_makes_the_gaps_most_probable():
    rng = np.random.default_rng(4)
    for _ in range(30):
        gaps = [(int(rng.integers(1, 200)), bool(rng.random() < 0.6)) for _ in range(rng.integers(0, 12))] + [(30, True), (30, False)]
        changed = Counter(t for t, c in gaps if c)
        found = rates([list(changed)], [list(changed.values())], pd.Series([sum(t for t, c in gaps if not c)]))[0]
        best = log_likelihood(found, gaps)
        assert all(best >= log_likelihood(found * factor, gaps) for factor in (0.5, 0.999, 1.001, 2))


def pieces(*parts):
    words = re.sub(r"[\W_]+", " ", canon_text(" ".join(part or "" for part in parts))).strip()
    return {f" {words} "[i : i + 3] for i in range(len(words))} if words else set()


def brute_matches(listings, places):
    stored = {place: pieces(*parts) for place, *parts in places}
    stored = {place: found for place, found in stored.items() if found}
    counts = Counter(piece for found in stored.values() for piece in found)
    weigh = lambda found: sum(math.log((len(stored) + 1) / (counts[piece] + 1)) for piece in found)
    result = {}
    for listing in set(listings):
        asked = pieces(*listing)
        for place, found in stored.items() if asked else ():
            either = weigh(asked | found)
            if either and weigh(asked & found) / either >= 0.4:
                result[*listing, place] = weigh(asked & found) / either
    return result


PLACE, LISTING = "google_place_id string, nom string, adresse string", "nom string, adresse string"


def test_versions_of_the_same_time_of_earlier_days_and_of_none(spark):
    at = lambda day, hour: datetime(2025, 3, day, hour)
    nan = float("nan")
    versions = [("a", at(1, 5), 1.0), ("a", at(1, 5), nan), ("a", at(1, 5), None), ("a", at(4, 9), None), ("b", at(2, 1), 2.0), (None, at(1, 1), 9.0)]
    events = {("a", at(1, 4)): None, ("a", at(1, 5)): (at(1, 5), "nan"), ("a", at(3, 0)): (at(1, 5), "nan"), ("a", at(4, 8)): (at(1, 5), "nan"), ("a", at(4, 9)): (at(4, 9), "None"), ("a", at(30, 0)): (at(4, 9), "None"), ("b", at(1, 23)): None, ("c", at(9, 9)): None, (None, at(9, 9)): None}
    asked = spark.createDataFrame([*events, *events], "k string, t timestamp_ntz")
    found = known_at(asked, spark.createDataFrame(versions, "k string, t timestamp_ntz, v double"), "k", "t", ["v"]).collect()
    assert len(found) == 2 * len(events)
    assert all((r.known and (r.known.t, str(r.known.v))) == events[r.k, r.t] for r in found)
