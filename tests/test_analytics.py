"""Sketch accuracy, identity clusters, change history and audits."""

from brute import read, review_elements
from helpers import SECRET, duck

from placeyard.operators.graph import components
from placeyard.plans import analytics, cleanup


def test_distinct_place_estimates_within_five_percent(spark, sf001):
    _, exact = duck("SELECT crawl_date, count(DISTINCT name) FROM place_docs GROUP BY 1", sf001)
    got = {r.crawl_date: r.est for r in analytics.approx_distinct_places_per_day(spark, sf001).collect()}
    for day, n in exact:
        assert abs(got[day] - n) <= max(1, 0.05 * n)


def test_distinct_review_estimates_within_five_percent(spark, odd):
    exact = {}
    for e in review_elements(odd, SECRET):
        exact.setdefault(e["google_place_id"], set()).add((e["author"], e["publishTime"]))
    got = {r.name: r.est for r in analytics.approx_distinct_reviews_per_place(spark, odd).collect()}
    assert set(got) == set(exact)
    for name, keys in exact.items():
        assert abs(got[name] - len(keys)) <= max(1, 0.05 * len(keys))


def _area(address):
    import re

    m = re.search(r"(?<![0-9])([0-9]{5})(?![0-9])", address or "")
    if not m:
        return None
    code = m.group(1)
    return code[:3] if code[:2] in ("97", "98") else code[:2]


def test_rating_quartiles_rank_error(spark, sf001):
    from brute import stored_reviews

    docs = read(sf001, "place_docs")
    docs = docs[docs.name.notna()].sort_values(["crawl_date", "file_id", "landed_at"])
    area_of = {r.name: _area(r.formattedAddress) for r in docs.groupby("name").tail(1).itertuples(index=False)}
    ratings = {}
    for (place, _, _), e in stored_reviews(sf001, SECRET).items():
        if e["rating"] is not None:
            ratings.setdefault(area_of[place], []).append(e["rating"])
    got = {r.area: r for r in analytics.approx_rating_quantiles_by_area(spark, sf001).collect()}
    assert set(got) == set(ratings)
    for area, values in ratings.items():
        values.sort()
        n = len(values)
        for q, value in [(0.25, got[area].q1), (0.5, got[area].q2), (0.75, got[area].q3)]:
            below = sum(1 for v in values if v < value)
            at_most = sum(1 for v in values if v <= value)
            target = q * n
            assert below - 0.01 * n <= target + 1 and at_most + 0.01 * n >= target, (area, q, value)


def test_components_match_union_find(spark):
    # A made-up graph: a chain, a star, a pair and an isolated edge loop.
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("x", "h"), ("y", "h"), ("z", "h"), ("p", "q"), ("m", "m")]
    parent = {}

    def find(n):
        parent.setdefault(n, n)
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in parent}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in components(df).collect()}
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).selectExpr("(id * 7919) % 1009 as src", "((id + 1) * 7919) % 1009 as dst")
    labels = components(chain).collect()
    assert len(labels) == 1001 and len({r.label for r in labels}) == 1


def test_identity_clusters_on_odd_rows(spark, odd):
    docs = read(odd, "place_docs")
    docs = docs[docs.name.notna()]
    names_by_file = docs.groupby("file_id")["name"].apply(lambda s: sorted(set(s)))
    parent = {}

    def find(n):
        parent.setdefault(n, n)
        while parent[n] != n:
            n = parent[n]
        return n

    for names in names_by_file:
        for other in names[1:]:
            ra, rb = find(names[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {(n, root, len(g)) for root, g in groups.items() if len(g) >= 2 for n in g}
    got = {tuple(r) for r in analytics.place_identity_clusters(spark, odd).collect()}
    assert got == expected


def test_constraints_hold_after_load_and_cascade(spark, odd):
    audit = {(r.table_name, r.rule): r.violations for r in cleanup.check_constraints(spark, odd).collect()}
    assert len(audit) == 17
    assert all(v == 0 for (t, rule), v in audit.items() if not rule.startswith("len_"))
    cascade = {r.table_name: (r.rows_left, r.rows_deleted) for r in cleanup.cascade_delete_places(spark, odd).collect()}
    assert set(cascade) == {"etab", "options", "reviews", "opening_period"}
    closed = duck(
        """SELECT count(*) FROM (SELECT name, businessStatus, row_number() OVER (PARTITION BY name
           ORDER BY crawl_date DESC, file_id DESC, landed_at DESC) rn FROM place_docs WHERE name IS NOT NULL)
           WHERE rn = 1 AND businessStatus = 'CLOSED_PERMANENTLY'""",
        odd,
    )[1][0][0]
    assert cascade["etab"][1] == closed


def test_cascade_leaves_no_orphans(spark, sf0001):
    from placeyard.operators import quality
    from placeyard.plans.cleanup import loaded_store, run_cascade_delete

    store = loaded_store(spark, sf0001, "test-cascade")
    victims = store.read("etab").orderBy("id_etab").limit(5).select("google_place_id")
    run_cascade_delete(store, victims)
    tables = {name: store.read(name) for name in ["etab", "options", "reviews", "opening_period", "tombstone"]}
    audit = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(tables).collect()}
    assert all(v == 0 for (t, rule), v in audit.items() if rule == "fk")
    assert store.read("etab").join(victims, "google_place_id", "left_semi").count() == 0


def test_change_history_skips_first_crawl(spark, odd):
    rows = analytics.place_change_history(spark, odd).collect()
    assert all(r.prev_crawl_date < r.crawl_date and r.changed for r in rows)
    assert all(set(r.changed.split(",")) <= {"address", "name", "phone", "rating"} for r in rows)


def test_daily_loads_equal_one_pass(spark, sf0001):
    from placeyard.plans import loading
    from placeyard.sources import inputs

    docs, listings = inputs.read_documents(spark, sf0001), inputs.read_listings(spark, sf0001)
    days = [r[0] for r in docs.select("crawl_date").distinct().orderBy("crawl_date").limit(12).collect()]
    subset = docs.where(docs.crawl_date.isin(days))
    store = loading.new_store(spark, "test-daily")
    empty = spark.createDataFrame([], "key string, created_at timestamp_ntz")
    analytics.run_daily_loads(store, subset, listings, "k", empty)
    looped = {
        (r.google_place_id, r.nom, r.description, r.id_etab)
        for r in store.read("etab").collect()
    }
    places = analytics.first_day_places(subset, listings)
    numbered, _ = loading.assign_ids(places, "id_etab", 0, ["crawl_date", "google_place_id"])
    one_pass = {(r.google_place_id, r.nom, r.description, r.id_etab) for r in numbered.collect()}
    assert looped == one_pass
