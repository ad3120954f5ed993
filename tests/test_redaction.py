"""Redacting the raw zone, moving to a new key secret, and landing whole documents."""

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

import pytest
from brute import read, review_elements
from helpers import SECRET
from pyspark.sql import functions as F

from placeyard.functions.text import review_key_text
from placeyard.operators import privacy
from placeyard.plans import cleanup, erasure, loading, raw, redaction
from placeyard.session import scratch_path
from placeyard.sources import inputs, raw_zone

NEW_SECRET = "made-up-next-secret"


def texts_of(reviews):
    return None if reviews is None else [(r.get("originalText") or {}).get("text") for r in reviews]


def test_redaction_matches_brute_force(spark, odd):
    erased = set(read(odd, "tombstones")["key"].dropna())
    expected = []
    for doc in read(odd, "place_docs").itertuples(index=False):
        kept = doc.reviews
        if kept is not None:
            kept = [
                r for r in kept
                if review_key_text(SECRET, (r.get("authorAttribution") or {}).get("displayName"), (r.get("originalText") or {}).get("text")) not in erased
            ]
        removed = 0 if kept is None else len(doc.reviews) - len(kept)
        expected.append((doc.file_id, doc.crawl_date, doc.name, removed, None if kept is None else len(kept), texts_of(kept)))
    got = [tuple(r) for r in redaction.redact_raw_documents(spark, odd).collect()]
    assert sum(r[3] for r in got) > 0
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def redacted_zone(spark, root):
    docs, zone = inputs.read_input(spark, root, "place_docs"), scratch_path(spark, "test-redact")
    raw_zone.write_by_day(docs, zone, "append")
    return docs, zone, redaction.redact_zone(spark, zone, docs.schema, inputs.read_tombstones(spark, root), SECRET)


def test_redaction_leaves_no_copy_and_changes_nothing_else(spark, sf0001):
    docs, zone, left = redacted_zone(spark, sf0001)
    tombstones = inputs.read_tombstones(spark, sf0001)
    # Every file left in the folder, hidden ones included, is free of erased reviews.
    assert spark.read.parquet(f"{zone}/_replacing").count() == 0
    again = privacy.without_erased_reviews(left, tombstones, SECRET)
    assert again.agg(F.sum("n_removed")).first()[0] == 0
    assert left.count() == docs.count()
    others = [c for c in docs.columns if c != "reviews"]
    same = lambda frame: sorted((repr(tuple(r)) for r in frame.select(others).collect()))
    assert same(left) == same(docs)

    folder = tempfile.mkdtemp(prefix="run-redacted-", dir="/tmp")
    left.drop(raw_zone.ERASED_COUNT).write.parquet(f"{folder}/place_docs.parquet")
    for table in ("tombstones", "dir_listings"):
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), folder)
    assert erasure.raw_erasure_exposure(spark, sf0001).count() > 0
    assert erasure.raw_erasure_exposure(spark, folder).count() == 0
    for load in (loading.load_places, loading.load_options, loading.load_reviews, loading.load_periods):
        assert sorted(map(repr, load(spark, folder).collect())) == sorted(map(repr, load(spark, sf0001).collect())), load


def test_stopped_redaction_loses_no_document(spark, sf0001, monkeypatch):
    docs, zone = inputs.read_input(spark, sf0001, "place_docs"), scratch_path(spark, "test-stopped")
    raw_zone.write_by_day(docs, zone, "append")
    write, lost = raw_zone.write_by_day, []

    def stop(rows, source_root, mode):
        """Stands for a writer that stops after it has removed a day's old files."""
        day = rows.select(F.min("crawl_date")).first()[0]
        lost.append(f"{zone.removeprefix('file:')}/crawl_date={day}")
        shutil.rmtree(lost[0])
        raise KeyboardInterrupt

    erased = inputs.read_tombstones(spark, sf0001)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(raw_zone, "write_by_day", stop)
        redaction.redact_zone(spark, zone, docs.schema, erased, SECRET)
    assert lost and not os.path.exists(lost[0]) and raw_zone.write_by_day is write
    left = redaction.redact_zone(spark, zone, docs.schema, erased, SECRET)
    expected = privacy.without_erased_reviews(docs, erased, SECRET)
    key = lambda frame: sorted(repr(tuple(r)) for r in frame.select(docs.columns).collect())
    assert key(left) == key(expected)


def test_new_secret_renames_every_known_key(spark, odd):
    texts = {(e["author_name"], e["text"]) for e in review_elements(odd, SECRET, named=False)}
    texts |= {(r.author, r.text) for r in read(odd, "erase_requests").itertuples(index=False)}
    renamed = {review_key_text(SECRET, *t): review_key_text(NEW_SECRET, *t) for t in texts}
    expected = {k: ("tombstones", renamed.get(k)) for k in read(odd, "tombstones")["key"].dropna()}
    expected |= {r.author: ("reviews", renamed[r.author]) for r in loading.load_reviews(spark, odd).collect()}
    rows = redaction.rotate_key_secret(spark, odd, new_secret=NEW_SECRET).collect()
    assert {r.old_key: (r.held_in, r.new_key) for r in rows} == expected and len(rows) == len(expected)


def test_loads_under_the_new_secret_store_the_same_reviews(spark, sf0001):
    store = cleanup.loaded_store(spark, sf0001, "test-rotation", secret=SECRET)
    before = {name: store.read(name).collect() for name in ("reviews", "tombstone")}
    docs, requests = inputs.read_documents(spark, sf0001), inputs.read_erase_requests(spark, sf0001)
    # A key erased long ago, whose review is in no document or request yet.
    unknown = review_key_text(SECRET, "Made-up Author", "made-up text")
    store.append("tombstone", spark.createDataFrame([(unknown, dt.datetime(2024, 1, 1))], "key string, created_at timestamp"))
    keys = {r.old_key: r.new_key for r in redaction.rotate_secret(store, docs, requests, SECRET, NEW_SECRET).collect()}
    after = {r.id_review: r for r in store.read("reviews").collect()}
    assert len(after) == len(before["reviews"])
    for row in before["reviews"]:
        assert after[row.id_review].asDict() == row.asDict() | {"author": keys[row.author]}
    times = {r.key: r.created_at for r in store.read("tombstone").collect()}
    assert keys[unknown] is None and unknown in times
    assert all(times[keys[r.key] or r.key] == r.created_at for r in before["tombstone"])

    # A later crawl finds that review again.
    path = scratch_path(spark, "test-returned")
    review = {"originalText": {"text": "MADE-UP  text"}, "authorAttribution": {"displayName": "made-up author"}}
    line = {"file_id": "x", "crawl_date": "2025-01-01", "landed_at": "2025-01-01T00:00:00", "name": "places/new", "reviews": [review]}
    spark.createDataFrame([(json.dumps(line),)], "line string").write.text(path)
    returned = docs.unionByName(spark.read.schema(docs.schema).json(path))
    report = loading.run_load(store, returned, inputs.read_listings(spark, sf0001), NEW_SECRET, former_secrets=(SECRET,))
    assert report["places_inserted"] == 1 and report["reviews_inserted"] == 0


DOCUMENT = "file_id string, crawl_date date, landed_at timestamp_ntz, name string, nationalPhoneNumber string, rating double, userRatingCount long, businessStatus string, priceRange struct<startPrice: struct<currencyCode: string, units: string>>, displayName struct<text: string, languageCode: string>, reviews array<struct<rating: double>>, types array<string>, menu struct<dishes: array<struct<name: string, prices: array<double>>>>"


def test_landing_keeps_undeclared_fields_and_the_latest_record(spark):
    day, zone = dt.date(2025, 3, 1), scratch_path(spark, "test-documents")

    def land(*rows):
        """Rows of (file key, microseconds after midnight, name, rating, types, menu), made up for the test."""
        full = [(f, day, dt.datetime(2025, 3, 1) + dt.timedelta(microseconds=t), n, None, r, None, None, None, None, [], ts, m) for f, t, n, r, ts, m in rows]
        return {r.file_id: (r.name, r.rating, r.types, r.menu) for r in raw.land_documents(spark.createDataFrame(full, DOCUMENT), zone).collect()}

    menu = {"dishes": [{"name": "Soupe\n du \"jour\"", "prices": [4.5, float("inf")]}, {"name": None, "prices": []}]}
    nan = float("nan")
    first = land(("a", 2, "n1", 1.0, [], menu), ("a", 1, "n9", nan, None, None), ("b", 5, None, None, None, None), ("c", 1, "n", 4.0, ["x"], None), ("c", 1, "n", nan, None, None))
    assert first["a"][:3] == ("n1", 1.0, []) and json.dumps(first["a"][3].asDict(True)) == json.dumps(menu)
    assert first["b"] == (None, None, None, None)
    assert repr(first["c"]) == repr(("n", nan, None, None))
    # An older run's record gives way only to a later one, or at the same time to a greater one.
    second = land(("a", 1, "z", 5.0, ["z"], None), ("b", 5, "n0", None, None, None), ("c", 2, None, None, None, None))
    assert second["a"] == first["a"] and second["b"][0] == "n0" and second["c"] == (None, None, None, None)
    files = len(glob.glob(f"{zone.removeprefix('file:')}/crawl_date=*/*.json"))
    assert land(("a", 1, "z", 5.0, ["z"], None)) == second
    assert len(glob.glob(f"{zone.removeprefix('file:')}/crawl_date=*/*.json")) == files
