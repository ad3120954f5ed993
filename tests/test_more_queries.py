"""Brute-force checks of the remaining queries without reference SQL."""

from brute import page_cards, page_count, read, review_elements, stored_reviews
from helpers import SECRET

from placeyard.functions.text import canon_text, review_key_text
from placeyard.plans import acquisition, erasure, loading, reads
from placeyard.schemas import FLAG_COLUMNS, PERIOD_TIME_COLUMNS


def test_crawl_coverage(spark, odd):
    pages = read(odd, "result_pages")
    latest = pages.sort_values("fetched_at").groupby(["area", "activity", "page"]).tail(1)
    cards, counts = {}, {}
    for p in latest.itertuples(index=False):
        cards[(p.area, p.activity)] = cards.get((p.area, p.activity), 0) + len(page_cards(p.html))
        if p.page == 1:
            counts[(p.area, p.activity)] = page_count(p.html)
    scope = read(odd, "crawl_scope")
    expected = set()
    for a, act in {(s.area, s.activity) for s in scope.itertuples(index=False)}:
        mine = pages[(pages.area == a) & (pages.activity == act)]
        saved = set(mine.page)
        n = counts.get((a, act))
        complete = n is not None and all(i in saved for i in range(1, n + 1))
        expected.add((a, act, len(mine), len(saved), cards.get((a, act), 0), complete))
    assert {tuple(r) for r in acquisition.crawl_coverage(spark, odd).collect()} == expected


def test_place_detail_and_reviews_by_id(spark, odd):
    places = {r.google_place_id: r for r in loading.load_places(spark, odd).collect()}
    options = {r.google_place_id: r for r in loading.load_options(spark, odd).collect()}
    periods = {}
    for r in loading.load_periods(spark, odd).collect():
        periods.setdefault(r.google_place_id, set()).add(tuple(r[c] for c in PERIOD_TIME_COLUMNS))
    detail = {r.google_place_id: r for r in reads.place_detail(spark, odd).collect()}
    assert 0 < len(periods) < len(places)
    assert set(detail) == set(places)
    for gid, row in detail.items():
        assert row.id_etab == places[gid].id_etab
        nulls_first = sorted(periods.get(gid, ()), key=lambda period: [(v is not None, v or 0) for v in period])
        assert [tuple(p) for p in row.opening_periods] == nulls_first
        if gid in options:
            assert [row.options[f] for f in FLAG_COLUMNS] == [options[gid][f] for f in FLAG_COLUMNS]
        else:
            assert row.options is None
    ids = spark.createDataFrame([(places[g].id_etab,) for g in list(places)[:5]] + [(10**9,)], "id_etab long")
    got = reads.place_reviews(spark, odd, ids).collect()
    wanted = {places[g].id_etab: g for g in list(places)[:5]}
    expected = {(wanted_id, k[1], k[2]) for k in stored_reviews(odd, SECRET) for wanted_id, g in wanted.items() if k[0] == g}
    assert {(r.id_etab, r.author, r.publishTime) for r in got} == expected


def test_nested_places_show_every_review_once(spark, odd):
    expected = {}
    for place, author, published in stored_reviews(odd, SECRET):
        expected.setdefault(place, []).append((author, published))
    places, pages = {r.google_place_id for r in loading.load_places(spark, odd).collect()}, {}
    for row in reads.nest_places(spark, odd, size=4).collect():
        assert row.page not in pages.setdefault(row.google_place_id, {})
        pages[row.google_place_id][row.page] = [(r.author, r.publishTime) for r in row.reviews]
        assert row.n_reviews == len(expected.get(row.google_place_id, []))
    assert set(pages) == places and max(map(len, pages.values())) > 1
    for place, found in pages.items():
        reviews = expected.get(place, [])
        assert sorted(found) == list(range(1, max(1, -(-len(reviews) // 4)) + 1))
        assert [len(found[page]) for page in sorted(found)][:-1] == [4] * (len(found) - 1)
        listed = [review for page in sorted(found) for review in found[page]]
        assert sorted(listed, key=repr) == sorted(reviews, key=repr)
        assert [p for _, p in listed] == sorted((p for _, p in listed), key=lambda p: p or "", reverse=True)


def test_raw_erasure_exposure(spark, odd):
    erased = set(read(odd, "tombstones")["key"])
    expected = {}
    for e in review_elements(odd, SECRET):
        if e["author"] in erased:
            k = (e["author"], e["google_place_id"])
            n, lo, hi = expected.get(k, (0, e["crawl_date"], e["crawl_date"]))
            expected[k] = (n + 1, min(lo, e["crawl_date"]), max(hi, e["crawl_date"]))
    got = {(r.key, r.name): (r.occurrences, r.first_crawl, r.last_crawl) for r in erasure.raw_erasure_exposure(spark, odd).collect()}
    assert got == expected


def test_canonicalize_text_query(spark, odd):
    landed = review_elements(odd, SECRET, named=False)
    values = {e["author_name"] for e in landed} | {e["text"] for e in landed}
    requests = read(odd, "erase_requests")
    values |= set(requests["author"]) | set(requests["text"])
    got = {r.value: r.canon for r in erasure.canonicalize_text(spark, odd).collect()}
    assert set(got) == values
    assert all(got[v] == canon_text(v) for v in values)
    assert review_key_text(SECRET, None, None) == review_key_text(SECRET, "", "")


def test_incremental_load_report_counts(spark, odd):
    report = {r.metric: r.n for r in loading.incremental_load(spark, odd).collect()}
    docs = read(odd, "place_docs")
    assert report["documents_read"] == len(docs)
    assert report["rejected"] == int(docs["name"].isna().sum())
    assert report["places_inserted"] == report["places_stored"] == docs["name"].nunique()
    assert report["options_inserted"] == loading.load_options(spark, odd).count()
    assert report["reviews_inserted"] == len(stored_reviews(odd, SECRET))
    assert report["periods_inserted"] == loading.load_periods(spark, odd).count()
    assert report["tombstones"] == read(odd, "tombstones")["key"].nunique()
