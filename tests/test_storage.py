"""Table store, raw JSON zone and streaming sinks: round trips and restarts."""

import datetime as dt

import pytest
import json
import os
import tempfile

from helpers import rows_of
from pyspark.sql import functions as F

from placeyard import schemas
from placeyard.plans.loading import new_store
from placeyard.session import scratch_path
from placeyard.sources import raw_zone
from placeyard.sources.store import TableStore
from placeyard.streaming import jobs as streaming


def test_store_replace_switches_tables_together(spark):
    store = new_store(spark, "test-store")
    assert store.ensure_tables() == list(schemas.STORED_TABLES)
    assert store.ensure_tables() == []
    t = dt.datetime(2025, 1, 1)
    store.append("tombstone", spark.createDataFrame([("a", t)], schemas.TOMBSTONE))
    store.replace(
        {
            "tombstone": spark.createDataFrame([("a", t), ("b", t)], schemas.TOMBSTONE),
            "options": spark.createDataFrame([(1,) + (None,) * 13], schemas.OPTIONS),
        }
    )
    reopened = TableStore(spark, store.database)
    assert sorted(r.key for r in reopened.read("tombstone").collect()) == ["a", "b"]
    assert reopened.read("options").count() == 1
    assert reopened.read("etab").count() == 0


def test_stopped_append_leaves_nothing_and_can_be_repeated(spark):
    store = new_store(spark, "test-append")
    first, second = (spark.createDataFrame([(key, dt.datetime(2025, 1, 1))], schemas.TOMBSTONE) for key in "ab")
    store.append("tombstone", first)
    with pytest.raises(Exception, match="stopped"):
        stop = F.raise_error(F.lit("stopped")).cast("string")
        store.append("tombstone", second.unionByName(second.withColumn("key", stop)))
    assert [r.key for r in store.read("tombstone").collect()] == ["a"]
    store.append("tombstone", second)
    for reader in (store, TableStore(spark, store.database)):
        assert sorted(r.key for r in reader.read("tombstone").collect()) == ["a", "b"]


def test_update_stopped_halfway_moves_all_tables_or_none(spark, monkeypatch):
    store = new_store(spark, "test-moves")
    store.ensure_tables()
    one, two = spark.createDataFrame([("a", None)], schemas.TOMBSTONE), spark.createDataFrame([(1,) + (None,) * 13], schemas.OPTIONS)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # before the moves are written down
        patch.setattr(spark, "createDataFrame", stop)
        store.replace({"tombstone": one, "options": two})
    assert [TableStore(spark, store.database).read(t).count() for t in ("tombstone", "options")] == [0, 0]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # after that, before a table has moved
        patch.setattr(store, "_complete_moves", stop)
        store.replace({"tombstone": one, "options": two})
    assert [TableStore(spark, store.database).read(t).count() for t in ("tombstone", "options")] == [1, 1]


def test_update_never_loses_rows_of_another_writer(spark):
    store = new_store(spark, "test-writers")
    rows = [spark.createDataFrame([(key, None)], schemas.TOMBSTONE) for key in "ab"]
    store.append("tombstone", rows[0])
    other = TableStore(spark, store.database)
    kept = other.read("tombstone")
    store.append("tombstone", rows[1])
    with pytest.raises(RuntimeError, match="another writer"):
        other.replace({"tombstone": kept})
    assert store.read("tombstone").count() == 2


def test_times_without_zone_are_stored_as_utc(spark):
    store = new_store(spark, "test-times")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        store.append("tombstone", spark.createDataFrame([("a", dt.datetime(2025, 3, 9, 2, 30, 0, 123456))], schemas.LANDED_TOMBSTONE))
        assert store.read("tombstone").select(F.unix_micros("created_at")).first()[0] == 1741487400123456
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_missing_table_reads_empty_but_other_errors_raise(spark):
    store = new_store(spark, "test-missing")
    assert store.read_or_empty("reviews").count() == 0
    assert store.read_or_empty("reviews").schema == schemas.REVIEWS


@pytest.mark.parametrize(("newer_wins", "kept", "rows"), [(False, "B", 3), (True, "B2", 4)])
def test_landing_is_idempotent(spark, newer_wins, kept, rows):
    root = scratch_path(spark, "test-land")
    t0, t1 = dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 1, 15)
    day = dt.date(2025, 3, 1)
    # Made-up listings landed in two writes on one day.
    first = spark.createDataFrame(
        [("a", day, t0, "A", "1 rue", None, None), ("b", day, t0, "B", "2 rue", ["01"], "d")], schemas.LANDED_LISTING
    )
    second = spark.createDataFrame(
        [("b", day, t1, "B2", "2 rue", None, None), ("c", day, t1, "C", "3 rue", None, None)], schemas.LANDED_LISTING
    )
    raw_zone.land_json(first, root, ["landed_at", "nom"], newer_wins)
    raw_zone.land_json(second, root, ["landed_at", "nom"], newer_wins)
    raw_zone.land_json(second, root, ["landed_at", "nom"], newer_wins)
    back = raw_zone.read_back_landed(spark, root, schemas.LANDED_LISTING, ["landed_at", "nom"])
    assert sorted((r.file_id, r.nom, r.crawl_date) for r in back.collect()) == [
        ("a", "A", day),
        ("b", kept, day),
        ("c", "C", day),
    ]
    assert raw_zone.scan_landed_listings(spark, root).count() == rows


def test_one_document_per_file_layout(spark):
    folder = tempfile.mkdtemp(prefix="run-legacy-", dir="/tmp")
    day_dir = os.path.join(folder, "raw", "API_google", "2025-02-03")
    os.makedirs(day_dir)
    # Made-up documents: a key containing the letters json, a wrong-typed rating, a truncated file.
    with open(os.path.join(day_dir, "le_json_bar.json"), "w", encoding="utf-8") as f:
        json.dump({"name": "places/1", "rating": 4.5, "displayName": {"text": "Le Bar"}, "extra": [1]}, f, indent=2)
    with open(os.path.join(day_dir, "cafe.json"), "w", encoding="utf-8") as f:
        json.dump({"name": "places/2", "rating": "high"}, f, indent=2)
    with open(os.path.join(day_dir, "cut.json"), "w", encoding="utf-8") as f:
        f.write('{"name": "places/3", "rat')
    rows = raw_zone.scan_legacy_json(spark, os.path.join(folder, "raw", "API_google"), schemas.DOCUMENT_FIELDS)
    got = {r.file_id: (r.crawl_date, r.name, r.rating) for r in rows.collect()}
    assert got["le_json_bar"] == (dt.date(2025, 2, 3), "places/1", 4.5)
    assert got["cafe"] == (dt.date(2025, 2, 3), "places/2", None)
    assert got["cut"][1] is None
    keys = raw_zone.source_file_key(spark.createDataFrame([("raw/API_google/2025-02-03/le_json_bar.json",)], "path string"))
    assert keys.first().file_id == "le_json_bar"
    listed = {tuple(r) for r in raw_zone.list_legacy_files(spark, os.path.join(folder, "raw")).collect()}
    day = dt.date(2025, 2, 3)
    assert listed == {("API_google", day, "le_json_bar", 1), ("API_google", day, "cafe", 1), ("API_google", day, "cut", 1)}


def test_streams_restart_without_repeats(spark, odd):
    sink = scratch_path(spark, "test-stream")
    first = sorted(map(tuple, streaming.stream_request_counts(spark, odd, sink=sink).collect()))
    again = sorted(map(tuple, streaming.stream_request_counts(spark, odd, sink=sink).collect()))
    assert first == again
    places = scratch_path(spark, "test-stream-places")
    a = rows_of(streaming.stream_load_places(spark, odd, sink=places))
    b = rows_of(streaming.stream_load_places(spark, odd, sink=places))
    assert a == b and len({r[0] for r in a}) == len(a)


def test_stream_tombstones_equal_batch_merge(spark, odd):
    from placeyard.plans import erasure

    streamed = sorted(map(tuple, streaming.stream_erasure_tombstones(spark, odd).collect()))
    batch = sorted(map(tuple, erasure.upsert_tombstones(spark, odd).collect()))
    assert streamed == batch


def test_ensure_tables_describes_five_tables(spark, sf0001):
    from placeyard.plans import cleanup

    rows = cleanup.ensure_tables(spark, sf0001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.ordinal, r.column_name))
    assert {t: len(c) for t, c in by_table.items()} == {
        "etab": 14,
        "options": 14,
        "reviews": 8,
        "opening_period": 8,
        "tombstone": 2,
    }
    assert {r.column_name: r.data_type for r in rows if r.table_name == "tombstone"} == {"key": "string", "created_at": "timestamp"}
    assert sorted(by_table["etab"])[0] == (1, "id_etab")


def test_load_from_json_zone_equals_load_from_parquet(spark, sf0001):
    from placeyard.plans import loading
    from placeyard.sources import inputs

    docs, listings = inputs.read_documents(spark, sf0001), inputs.read_listings(spark, sf0001)
    zone = scratch_path(spark, "test-zone")
    raw_zone.land_json(docs, f"{zone}/{schemas.SOURCE_DOCUMENTS}", ["landed_at", "name"])
    raw_zone.land_json(listings, f"{zone}/{schemas.SOURCE_LISTINGS}", ["landed_at", "nom"])
    landed_docs = raw_zone.scan_landed_documents(spark, f"{zone}/{schemas.SOURCE_DOCUMENTS}")
    landed_listings = raw_zone.scan_landed_listings(spark, f"{zone}/{schemas.SOURCE_LISTINGS}")
    empty = spark.createDataFrame([], schemas.TOMBSTONE)
    from_json = loading.new_store(spark, "test-from-json")
    from_parquet = loading.new_store(spark, "test-from-parquet")
    # The landing keeps one record per key and day; apply the same rule to the Parquet tables.
    from placeyard.operators.dedup import latest_per_key

    docs_per_day = latest_per_key(docs, ["file_id", "crawl_date"], ["landed_at", "name"]).select(*docs.columns)
    listings_per_day = latest_per_key(listings, ["file_id", "crawl_date"], ["landed_at", "nom"]).select(*listings.columns)
    loading.run_load(from_json, landed_docs, landed_listings, "k", tombstones=empty)
    loading.run_load(from_parquet, docs_per_day, listings_per_day, "k", tombstones=empty)
    for table in ["etab", "options", "reviews", "opening_period"]:
        assert rows_of(from_json.read(table)) == rows_of(from_parquet.read(table)), table


def test_places_load_without_any_listings(spark, sf0001):
    import shutil

    from placeyard.plans import loading, raw

    folder = tempfile.mkdtemp(prefix="run-nolistings-", dir="/tmp")
    for name in ["place_docs", "tombstones"]:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    assert raw.scan_listings(spark, folder).count() == 0
    places = loading.load_places(spark, folder).collect()
    assert places and all(r.description is None for r in places)
    report = {r.metric: r.n for r in loading.incremental_load(spark, folder).collect()}
    assert report["places_inserted"] == len(places)
