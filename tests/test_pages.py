"""Result-page extraction, crawl planning and landing keys."""

import datetime as dt
import re
import time

from brute import page_cards, page_count, read, slug
from pyspark.sql import functions as F

from placeyard.plans import acquisition

# A made-up result page with the markup cases of a real one.
PAGE = """<span id="SEL-compteur">40 r&eacute;sultats
Page 1 / 3</span>
<section id="listResults"><ul>
  <li class="bi featured"><h3> Café <b>Bleu</b> </h3>
    <a class="bi-address">1 rue Haute <span>Voir le plan</span></a>
    <div class="number-contact"><span>01 99 00 12 34</span><span> </span></div>
    <p class="bi-description">Thé &amp; tartes</p></li>
  <li class="bi"><h3>Chez Léa</h3><a class="bi-address">2 rue Basse</a></li>
  <li class="bi"><h3>No address</h3></li>
</ul></section>
<li class="bi"><h3>Outside</h3><a class="bi-address">3 rue Loin</a></li>"""


def test_sample_page_cards_and_count(spark):
    assert page_count(PAGE) == 3
    assert page_count("<html>blocked</html>") == 1
    assert page_count('<span id="SEL-compteur">12 résultats\nPage</span>') == 1
    assert page_cards(PAGE) == [
        (1, "Café Bleu", "1 rue Haute", ["01 99 00 12 34"], "Thé & tartes"),
        (2, "Chez Léa", "2 rue Basse", None, None),
    ]
    assert page_cards("<html><li class='bi'><h3>x</h3><a class='bi-address'>y</a></li></html>") == []
    # Made-up pages: a malformed one and one whose counter is no integer of 32 bits.
    saved = [(1, PAGE), (2, "<![foo bar"), (3, '<span id="SEL-compteur">99999999999</span>')]
    pages = spark.createDataFrame(
        [(75 + i, "restaurant", 1, dt.datetime(2025, 1, 1), page) for i, page in saved],
        "area int, activity string, page int, fetched_at timestamp_ntz, html string",
    )
    assert {(r.area, r.n_pages) for r in acquisition.page_counts(pages).collect()} == {(76, 3), (77, 1), (78, 1)}
    rows = [tuple(r) for r in acquisition.listing_cards(pages).orderBy("position").collect()]
    assert rows == [
        (76, "restaurant", 1, 1, "Café Bleu", "1 rue Haute", ["01 99 00 12 34"], "Thé & tartes"),
        (76, "restaurant", 1, 2, "Chez Léa", "2 rue Basse", None, None),
    ]


def test_unclosed_tags_take_time_in_proportion():
    # A made-up page whose paragraphs and bold texts are never closed.
    page = f"<section id='listResults'><li class='bi'><h3>Bar</h3>{'<p>text</i>' * 60_000}<a class='bi-address'>1 rue</a>"
    started = time.process_time()
    assert page_cards(page) == [(1, "Bar", "1 rue", None, None)]
    assert time.process_time() - started < 5


def _latest_pages(root):
    pages = read(root, "result_pages").sort_values("fetched_at")
    return pages.groupby(["area", "activity", "page"]).tail(1)


def test_extract_listings_over_latest_pages(spark, odd):
    expected = set()
    for p in _latest_pages(odd).itertuples(index=False):
        for pos, nom, adresse, tel, desc in page_cards(p.html):
            expected.add((p.area, p.activity, p.page, pos, nom, adresse, tuple(tel) if tel else None, desc))
    got = {
        (r.area, r.activity, r.page, r.position, r.nom, r.adresse, tuple(r.tel) if r.tel else None, r.description)
        for r in acquisition.extract_listings(spark, odd).collect()
    }
    assert got == expected


def test_page_plan_and_pending_pages(spark, odd):
    latest = _latest_pages(odd)
    counts = {(p.area, p.activity): page_count(p.html) for p in latest[latest.page == 1].itertuples(index=False)}
    got_counts = {(r.area, r.activity): r.n_pages for r in acquisition.extract_page_counts(spark, odd).collect()}
    assert got_counts == counts
    scope = read(odd, "crawl_scope")
    enabled = {(s.area, s.activity) for s in scope.itertuples(index=False) if s.enabled}
    plan = {
        (a, act, p, f"quoiqui={act}&ou={a}" + (f"&page={p}" if p > 1 else ""))
        for (a, act), n in counts.items()
        if (a, act) in enabled
        for p in range(1, n + 1)
    }
    assert {tuple(r) for r in acquisition.expand_page_plan(spark, odd).collect()} == plan
    saved = {(p.area, p.activity, p.page) for p in read(odd, "result_pages").itertuples(index=False)}
    pending = {(a, act, p) for a, act, p, _ in plan if (a, act, p) not in saved}
    pending |= {(a, act, 1) for a, act in enabled if (a, act, 1) not in saved}
    assert {tuple(r) for r in acquisition.pending_pages(spark, odd).collect()} == pending


def test_file_ids_and_duplicates(spark, odd):
    rows = acquisition.build_file_ids(spark, odd).collect()
    cards = {(r.area, r.activity, r.page, r.position): r for r in acquisition.extract_listings(spark, odd).collect()}
    by_key = {}
    for r in rows:
        c = cards[(r.area, r.activity, r.page, r.position)]
        assert r.file_id == f"{slug(c.nom)}_-_{slug(c.adresse)}-_-{c.activity}"
        assert re.fullmatch(r"raw/page_jaune/\d{4}-\d{2}-\d{2}/.+\.json", r.path)
        by_key.setdefault(r.file_id, []).append((r.area, r.page, r.position))
    dupes = {k: (len(v), max(v)) for k, v in by_key.items() if len(v) > 1}
    got = {r.file_id: (r.n_cards, (r.win_area, r.win_page, r.win_position)) for r in acquisition.duplicate_listing_cards(spark, odd).collect()}
    assert got == dupes


def test_clean_listing_fields(spark, odd):
    def strip(v):
        return None if v is None else v.strip()

    expected = []
    for r in read(odd, "dir_listings").itertuples(index=False):
        phones = None if r.tel is None else [p.strip() for p in r.tel if p is not None and p.strip()]
        adresse = None if r.adresse is None else r.adresse.split("Voir le plan")[0].strip()
        expected.append((r.file_id, r.crawl_date, strip(r.nom), adresse, tuple(phones) if phones else None, strip(r.description)))
    got = [
        (r.file_id, r.crawl_date, r.nom, r.adresse, tuple(r.tel) if r.tel else None, r.description)
        for r in acquisition.clean_listing_fields(spark, odd).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_acquire_and_match_lands_every_listing(spark, odd):
    import datetime as dt

    from placeyard.session import scratch_path
    from placeyard.sources import inputs, raw_zone
    from placeyard import schemas

    raw_root = scratch_path(spark, "test-acquire")
    day = dt.date(2026, 1, 5)
    args = (inputs.read_result_pages(spark, odd), inputs.read_search_hits(spark, odd), inputs.read_documents(spark, odd))
    result = acquisition.acquire(*args, raw_root, day).collect()
    keys = [r.file_id for r in result]
    assert len(keys) == len(set(keys))
    assert all((r.place_id is None) == (r.matched_by is None) for r in result)
    again = acquisition.acquire(*args, raw_root, day).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, result))
    landed = raw_zone.scan_landed_listings(spark, f"{raw_root}/{schemas.SOURCE_LISTINGS}")
    assert landed.count() == len(result)
    assert landed.where(F.col("crawl_date") != F.lit(day)).count() == 0
    docs = raw_zone.scan_landed_documents(spark, f"{raw_root}/{schemas.SOURCE_DOCUMENTS}")
    assert docs.count() == sum(1 for r in result if r.place_id is not None)
