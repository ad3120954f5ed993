"""Nearest places against all distances computed in memory."""

import numpy as np
import pytest

from placeyard.operators import geography
from placeyard.plans import analytics, loading

SCHEMA = "google_place_id string, latitude double, longitude double"


def distances(rows):
    lat, lon = np.radians([r[1] for r in rows]), np.radians([r[2] for r in rows])
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(half, 1)))


def check(found, rows, k=5):
    """Distances equal those of the ``k`` nearest, each neighbour is as far as said, equal spots rank by id."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    at = {r[0]: i for i, r in enumerate(rows)}
    apart, near = distances(rows) if rows else None, {}
    for place, rank, neighbour, metres in found:
        near.setdefault(place, []).append((rank, neighbour, metres))
    assert set(near) == (set(at) if len(rows) > 1 else set())
    for place, listed in near.items():
        listed.sort()
        row = apart[at[place]].copy()
        others = np.sort(np.delete(row, at[place]))[:k]
        assert [rank for rank, _, _ in listed] == list(range(1, len(others) + 1))
        assert np.allclose([metres for _, _, metres in listed], others, rtol=1e-9, atol=1e-4)
        assert np.allclose([row[at[neighbour]] for _, neighbour, _ in listed], [m for _, _, m in listed], rtol=1e-9, atol=1e-4)
        assert len({neighbour for _, neighbour, _ in listed} - {place}) == len(listed)
        spots = [(metres, rows[at[neighbour]][1:], neighbour) for _, neighbour, metres in listed]
        assert all(a[2] < b[2] for a, b in zip(spots, spots[1:]) if a[1] == b[1])


def test_poles_meridian_equal_spots_and_a_crowded_city(spark):
    rng = np.random.default_rng(2)
    spots = [(48.85 + rng.normal() / 300, 2.35 + rng.normal() / 300) for _ in range(600)]  # a city
    spots += [(48.85, 2.35)] * 80  # one address
    spots += [(float(np.degrees(np.arcsin(rng.uniform(-1, 1)))), rng.uniform(-180, 180)) for _ in range(150)]  # anywhere
    spots += [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.9, -120.0), (89.9, 60.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.999), (0.0, -179.999), (-0.0, 0.0), (0.0, 0.0)]
    rows = [(f"p{i}", *spot) for i, spot in enumerate(spots)]
    rows += [("null", None, 2.0), ("nan", float("nan"), 2.0), ("north", 90.1, 0.0), ("east", 0.0, 180.5)]
    found = geography.nearest(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    check(found, [r for r in rows if r[0] != "nan"])


@pytest.mark.parametrize("count", [0, 1, 2, 6])
def test_few_places(spark, count):
    rows = [(f"p{i}", 10.0 * i, -5.0 * i) for i in range(count)]
    check(geography.nearest(spark.createDataFrame(rows, SCHEMA)).collect(), rows)


def test_nearest_of_the_loaded_places(spark, sf001):
    places = [tuple(r) for r in loading.load_places(spark, sf001).select("google_place_id", "latitude", "longitude").collect()]
    places = [p for p in places if not any(v is None or v != v for v in p[1:])]
    check(analytics.nearest_places(spark, sf001).collect(), places)


def test_area_is_read_from_the_last_postal_code(spark):
    addresses = {"12345 rue A, 75011 Paris": "75", "1 rue B 97110 X": "971", "98000 Monaco": "980", "123456 rue": None, None: None, "75001": "75"}
    frame = spark.createDataFrame([(a,) for a in addresses], "address string")
    assert {r[0]: r[1] for r in frame.select("address", analytics.postal_area(frame.address)).collect()} == addresses
