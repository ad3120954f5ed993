from helpers import assert_same, duck

from placeyard import schemas
from placeyard.plans import loading


def test_load_places_matches_sql(spark, sf001):
    df = loading.load_places(spark, sf001)
    assert df.columns == [f.name for f in schemas.ETAB.fields]
    assert_same(df, loading.LATEST_PLACES_SQL, sf001, [f.name for f in schemas.ETAB.fields])


def test_dedup_places_matches_sql(spark, odd):
    df = loading.dedup_places(spark, odd)
    assert_same(df, loading.LATEST_PLACES_SQL, odd, ["google_place_id", "crawl_date", "file_id", "rating"])


def test_flatten_and_numeric_match_sql(spark, odd):
    assert_same(loading.flatten_places(spark, odd), loading.FLATTENED_PLACES_SQL, odd)
    assert_same(loading.cast_numeric_fields(spark, odd), loading.NUMERIC_FIELDS_SQL, odd)


def test_load_options_and_periods_match_sql(spark, odd):
    assert_same(loading.load_options(spark, odd), loading.LATEST_OPTIONS_SQL, odd)
    periods = loading.load_periods(spark, odd)
    assert_same(periods, loading.DISTINCT_PERIODS_SQL, odd, ["google_place_id", *schemas.PERIOD_TIME_COLUMNS])
    assert periods.select("id_period").distinct().count() == periods.count()


def test_reload_adds_nothing(spark, odd):
    report = {r["metric"]: r["n"] for r in loading.reload_adds_nothing(spark, odd).collect()}
    for metric in ["places_inserted", "options_inserted", "reviews_inserted", "periods_inserted"]:
        assert report[metric] == 0
    _, [(n_docs, n_null, n_places)] = duck(
        "SELECT count(*), count(*) FILTER (WHERE name IS NULL), count(DISTINCT name) FROM place_docs", odd
    )
    assert (report["documents_read"], report["rejected"], report["places_stored"]) == (n_docs, n_null, n_places)


def test_resumed_load_completes_without_repeats(spark, sf0001):
    from placeyard.sources import inputs

    docs, listings = inputs.read_documents(spark, sf0001), inputs.read_listings(spark, sf0001)
    tomb = inputs.read_tombstones(spark, sf0001)
    # "s3cret" is a made-up key secret for the test.
    whole = loading.new_store(spark, "test-whole")
    loading.run_load(whole, docs, listings, "s3cret", tombstones=tomb)
    for stop in ["places", "options"]:
        resumed = loading.new_store(spark, f"test-stop-{stop}")
        loading.run_load(resumed, docs, listings, "s3cret", tombstones=tomb, stop_after=stop)
        ids_before = sorted(map(tuple, resumed.read("etab").select("google_place_id", "id_etab").collect()))
        loading.run_load(resumed, docs, listings, "s3cret", tombstones=tomb)
        ids_after = sorted(map(tuple, resumed.read("etab").select("google_place_id", "id_etab").collect()))
        assert ids_before == ids_after
        for table in ["etab", "options", "reviews", "opening_period"]:
            a = sorted(map(repr, map(tuple, whole.read(table).collect())))
            b = sorted(map(repr, map(tuple, resumed.read(table).collect())))
            assert a == b, table


def test_empty_input_writes_nothing(spark, sf0001):
    from placeyard.sources import inputs

    docs = inputs.read_documents(spark, sf0001).limit(0)
    store = loading.new_store(spark, "test-empty")
    report = loading.run_load(store, docs, inputs.read_listings(spark, sf0001), "k", tombstones=inputs.read_tombstones(spark, sf0001))
    assert all(v == 0 for v in report.values())
    assert not store.exists("etab")
    assert store.read_or_empty("etab").count() == 0
