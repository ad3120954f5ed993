"""Hand-built edge cases of clean-up and incremental loading (all rows made up for the test)."""

import datetime as dt

from placeyard import schemas
from placeyard.operators import quality
from placeyard.plans import loading

FLAGS = schemas.FLAG_COLUMNS


def test_rating_imputation(spark):
    etab = spark.createDataFrame([("a", 4.0), ("b", None), ("c", float("nan")), ("d", 2.0)], "google_place_id string, rating double")
    got = {r.google_place_id: r.rating for r in quality.impute_ratings(etab).collect()}
    assert got == {"a": 4.0, "b": 3.0, "c": 3.0, "d": 2.0}
    none_valid = spark.createDataFrame([("a", None), ("b", float("nan"))], "google_place_id string, rating double")
    assert [r.rating for r in quality.impute_ratings(none_valid).collect()] == [None, None]


def _doc(name, day, rating=4.0, flags=None, reviews=None, file_id="f"):
    flags = flags or [None] * len(FLAGS)
    return (
        file_id, day, dt.datetime.combine(day, dt.time(12)), name, "+33 1 00 00 00 00", "1 rue", None,
        (48.0, 2.0), rating, None, (("10",), ("20",)), ("summary",), ("Chez " + name,),
        *flags, reviews, None,
    )


def _review(author, text, when):
    return (("fr", text), when, 5.0, "il y a 1 mois", (author,))


def test_flag_rows_and_defaults(spark):
    d = dt.date(2025, 1, 1)
    one_false = [False] + [None] * (len(FLAGS) - 1)
    docs = spark.createDataFrame([_doc("places/a", d), _doc("places/b", d, flags=one_false)], schemas.LANDED_DOCUMENT)
    options = loading.build_options(docs).collect()
    assert [r.google_place_id for r in options] == ["places/b"]
    defaulted = quality.default_options(loading.build_options(docs)).first()
    assert [defaulted[f] for f in FLAGS] == [False] * len(FLAGS)


def test_stored_place_is_never_refreshed_but_new_reviews_load(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    first = [_review("Ann", "Bon", "2024-12-01T10:00:00Z")]
    second = first + [_review("Bob", "Top", "2025-01-20T10:00:00Z")]
    listings = spark.createDataFrame([], schemas.LANDED_LISTING)
    empty = spark.createDataFrame([], schemas.TOMBSTONE)
    store = loading.new_store(spark, "test-refresh")
    batch1 = spark.createDataFrame([_doc("places/a", d1, 4.0, reviews=first)], schemas.LANDED_DOCUMENT)
    batch2 = spark.createDataFrame([_doc("places/a", d2, 2.5, reviews=second)], schemas.LANDED_DOCUMENT)
    r1 = loading.run_load(store, batch1, listings, "k", tombstones=empty)
    r2 = loading.run_load(store, batch2, listings, "k", tombstones=empty)
    assert (r1["places_inserted"], r1["reviews_inserted"]) == (1, 1)
    assert (r2["places_inserted"], r2["reviews_inserted"]) == (0, 1)
    place = store.read("etab").collect()
    assert len(place) == 1 and place[0].rating == 4.0 and place[0].start_price == 10.0
    assert store.read("reviews").count() == 2


def test_shared_phones(spark):
    rows = [
        ("places/1", "Chez A", "+33 1 99 00 12 34"),
        ("places/2", "Chez A bis", "+33 1 99 00 12 34"),
        ("places/3", "Chez A ter", "+33 (1) 99-00-12-34"),
        ("places/4", "Seul", "+33 5 00 00 00 00"),
        ("places/5", "Sans", None),
        ("places/6", "Vide", "n/a"),
        ("places/7", "Vide aussi", "n/a"),
    ]
    places = spark.createDataFrame(rows, "google_place_id string, nom string, internationalPhoneNumber string")
    got = sorted((r.google_place_id, r.digits, r.n_places) for r in quality.shared_phones(places).collect())
    assert got == [("places/1", "33199001234", 3), ("places/2", "33199001234", 3), ("places/3", "33199001234", 3)]


def test_matching_cases(spark):
    from pyspark.sql import functions as F

    from placeyard.operators import matching

    # Made-up listing and candidate pairs.
    pairs = [
        (1, "Alpha", ["00", "+33 1 99 00 12 34"], "Beta", "+33199001234", "phone"),
        (2, "Alpha", ["01 99 00 12 34"], "Beta", "+33 1 99 00 12 34", None),
        (3, "Bistrot", None, "Le Bistrot!", None, "name"),
        (4, "Café Bleu", None, "Cafe Bleu", None, None),
        (5, "!!!", None, "Beta", None, None),
        (6, "Alpha", ["n/a"], "Beta", "n/a", None),
    ]
    df = spark.createDataFrame(
        [p[:5] for p in pairs], "id int, nom string, tel array<string>, doc_name string, doc_phone string"
    )
    hits = matching.phone_matches(df, ["id"])
    decided = df.join(hits, "id", "left").select(
        "id", matching.matched_by(F.col("_phone_hit"), F.col("nom"), F.col("doc_name"), None).alias("m")
    )
    assert {r.id: r.m for r in decided.collect()} == {p[0]: p[5] for p in pairs}


def test_place_pages_cover_every_place_once(spark, odd):
    from placeyard.operators import reads as read_ops

    places = loading.load_places(spark, odd).checkpoint(eager=True)
    total = places.count()
    seen = []
    for skip in range(0, total + 150, 150):
        page = [r.id_etab for r in read_ops.page(places, skip, 150).collect()]
        assert page == sorted(page)
        seen.extend(page)
    assert len(seen) == total == len(set(seen))
    assert read_ops.page(places, total, 150).count() == 0
