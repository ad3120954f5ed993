"""Review loading and erasure, checked against a row-by-row Python version."""

import datetime as dt

import pytest
from brute import read, review_elements, stored_reviews
from helpers import SECRET

from placeyard.operators import privacy
from placeyard.plans import erasure, loading, reads
from placeyard.functions.text import review_key_text


def test_keys_need_a_secret(spark, odd, monkeypatch):
    monkeypatch.delenv("PLACEYARD_REVIEW_KEY_SECRET")
    with pytest.raises(ValueError, match="secret"):
        erasure.review_keys(spark, odd)


def test_load_reviews_matches_brute_force(spark, odd):
    expected = stored_reviews(odd, SECRET)
    got = loading.load_reviews(spark, odd).collect()
    assert len(got) == len(expected)
    assert len({r["id_review"] for r in got}) == len(got)
    for r in got:
        e = expected[(r["google_place_id"], r["author"], r["publishTime"])]
        assert (r["original_text"], r["original_languageCode"], r["relativePublishTimeDescription"]) == (
            e["text"],
            e["lang"],
            e["rel"],
        )


def test_review_keys_cover_every_pair(spark, odd):
    got = {(r["author"], r["text"]): r["key"] for r in erasure.review_keys(spark, odd).collect()}
    pairs = {(e["author_name"], e["text"]) for e in review_elements(odd, SECRET, named=False)}
    assert set(got) == pairs
    assert all(got[p] == review_key_text(SECRET, *p) for p in pairs)


def test_erasure_outcomes_and_deletion_match_brute_force(spark, odd):
    stored = stored_reviews(odd, SECRET)
    requests = read(odd, "erase_requests")
    holders = {}
    for (place, key, _), _row in stored.items():
        holders.setdefault(key, set()).add(place)
    expected = set()
    for req in requests.itertuples(index=False):
        key = review_key_text(SECRET, req.author, req.text)
        places = holders.get(key)
        if places:
            expected |= {(req.request_id, "done", p) for p in places}
        else:
            expected.add((req.request_id, "queued", None))
    got = {tuple(r) for r in erasure.erasure_outcomes(spark, odd).collect()}
    assert got == expected
    processed = {tuple(r) for r in erasure.process_erasures(spark, odd).collect()}
    assert processed == expected

    erased = {review_key_text(SECRET, r.author, r.text) for r in requests.itertuples(index=False)}
    kept = {(r["google_place_id"], r["author"], r["publishTime"]) for r in erasure.erase_reviews(spark, odd).collect()}
    assert kept == {k for k in stored if k[1] not in erased}


def test_upsert_tombstones_keeps_first_time(spark, odd):
    stored = {r.key: r.created_at for r in read(odd, "tombstones").itertuples(index=False)}
    requested = {}
    for r in read(odd, "erase_requests").itertuples(index=False):
        key = review_key_text(SECRET, r.author, r.text)
        requested[key] = min(requested.get(key, r.requested_at), r.requested_at)
    expected = dict(requested)
    expected.update(stored)
    got = {r["key"]: r["created_at"] for r in erasure.upsert_tombstones(spark, odd).collect()}
    assert got == expected


def test_erasure_cases_on_built_rows(spark):
    # Made-up reviews and requests for the test.
    reviews = spark.createDataFrame(
        [
            (1, "p1", review_key_text("s", "Élodie Martin", "Très bon dîner"), "2025-01-01T00:00:00Z"),
            (2, "p2", review_key_text("s", "Élodie Martin", "Très bon dîner"), "2025-02-01T00:00:00Z"),
            (3, "p2", review_key_text("s", "Paul", "Bof"), "2025-03-01T00:00:00Z"),
        ],
        "id_review long, google_place_id string, author string, publishTime string",
    )
    t0, t1 = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)
    requests = spark.createDataFrame(
        [(10, "  ELODIE  martin", "tres bon diner", t0), (11, "Nobody", "x", t0), (12, "Nobody", "x", t1)],
        "request_id long, author string, text string, requested_at timestamp_ntz",
    )
    keyed = privacy.request_keys(requests, "s")
    outcomes = sorted(tuple(r) for r in privacy.erasure_outcomes(keyed, reviews).collect())
    assert outcomes == [(10, "done", "p1"), (10, "done", "p2"), (11, "queued", None), (12, "queued", None)]
    left = [r["id_review"] for r in privacy.erase_reviews(reviews, keyed).collect()]
    assert left == [3]
    empty = spark.createDataFrame([], "key string, created_at timestamp_ntz")
    tomb = {r["key"]: r["created_at"] for r in privacy.upsert_tombstones(empty, keyed).collect()}
    assert tomb[review_key_text("s", "Nobody", "x")] == t0 and len(tomb) == 2


def test_erased_reviews_never_return(spark, sf0001):
    from placeyard.plans.cleanup import loaded_store
    from placeyard.sources import inputs

    store = loaded_store(spark, sf0001, "test-erase", secret=SECRET)
    one = store.read("reviews").limit(1).collect()[0]
    docs = read(sf0001, "place_docs")
    author = text = None
    for doc in docs.itertuples(index=False):
        for r in doc.reviews if doc.reviews is not None else []:
            a, t = (r.get("authorAttribution") or {}).get("displayName"), (r.get("originalText") or {}).get("text")
            if review_key_text(SECRET, a, t) == one["author"]:
                author, text = a, t
    # A made-up request naming that stored review with other case and spacing.
    request = spark.createDataFrame(
        [(1, (author or "").upper() + "  ", text or "", dt.datetime(2026, 1, 1))],
        "request_id long, author string, text string, requested_at timestamp_ntz",
    )
    outcome = erasure.run_erasures(store, request, SECRET).collect()
    assert outcome[0]["status"] == "done"
    assert store.read("reviews").where(f"author = '{one['author']}'").count() == 0
    report = loading.run_load(store, inputs.read_documents(spark, sf0001), inputs.read_listings(spark, sf0001), SECRET)
    assert report["reviews_inserted"] == 0
    assert store.read("reviews").where(f"author = '{one['author']}'").count() == 0


def test_review_stats_and_language_mix(spark, odd):
    stored = stored_reviews(odd, SECRET)
    stats = {r["google_place_id"]: r for r in reads.place_review_stats(spark, odd).collect()}
    per_place = {}
    for (place, _, _), e in stored.items():
        per_place.setdefault(place, []).append(e)
    names = set(read(odd, "place_docs")["name"].dropna())
    assert set(stats) == names
    for place in names:
        rows = per_place.get(place, [])
        assert stats[place]["n_reviews"] == len(rows)
        with_text = sum(1 for e in rows if e["text"] is not None and e["text"].strip())
        assert stats[place]["with_text"] == (with_text if rows else None)
    mix = {r["original_languageCode"]: r["n_reviews"] for r in reads.review_language_mix(spark, odd).collect()}
    counts = {}
    for e in stored.values():
        counts[e["lang"]] = counts.get(e["lang"], 0) + 1
    assert mix == counts
