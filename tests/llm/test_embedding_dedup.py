"""Near-duplicate embeddings against all pairs compared in memory."""

import numpy as np
import pytest

from placeyard.llm import embedding_dedup

# An extra column that clashes with a name used inside.
SCHEMA = "vec_id long, embedding array<double>, node string"


def links(rows, cosine=0.95):
    """(vec_id, number of links, component) of each row, by comparing all pairs."""
    def usable(row):
        return row[0] is not None and row[1] and all(v is not None and np.isfinite(v) for v in row[1]) and any(row[1])

    width = max(len(row[1] or []) for row in rows)
    good = [i for i, row in enumerate(rows) if usable(row)]
    vectors = np.array([rows[i][1] + [0.0] * (width - len(rows[i][1])) for i in good])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    label = np.array([rows[i][0] for i in good])
    while True:
        least = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            break
        label = least
    found = {i: (int(n), int(c)) for i, n, c in zip(good, near.sum(axis=1), label)}
    return sorted(((row[0], *found.get(i, (0, row[0]))) for i, row in enumerate(rows)), key=repr)


def test_links_equal_all_pairs_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] * (1 + i % 3) + rng.normal(size=24) * 0.15).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, rows[7][1], None) for i in range(50)]  # exact copies
    rows += [rows[3], (2000, None, None), (2001, [], None), (2002, [0.0] * 24, None), (2003, [1.0, None], None)]
    rows += [(2004, [float("nan")] * 24, None), (None, rows[7][1], None), (2005, [1e-200, 1e-200], None), (2006, [1e200, 1e200], None)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=repr) == links(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_large_buckets_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 20)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    rows = [(i, (centre + rng.normal(size=16) * 0.12).tolist(), None) for i in range(300)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = links(rows)
    found, true = sum(r.n_links for r in got), sum(n for _, n, _ in expected)
    assert 0.97 * true <= found <= true
    assert {r.component_id for r in got} == {c for _, _, c in expected}


def test_pairs_at_the_threshold_are_found_as_promised(spark):
    """Pairs whose cosine lies barely above the threshold are the hardest to find."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(1500):
        one, other = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        near = 0.951 * one + np.sqrt(1 - 0.951**2) * other
        rows += [(2 * i, one.tolist(), None), (2 * i + 1, near.tolist(), None)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert got.where("n_links > 0").count() >= 0.9 * len(rows)


@pytest.mark.parametrize("kind", ["array<double>", "array<float>"])
def test_no_vectors(spark, kind):
    empty = spark.createDataFrame([], f"vec_id long, embedding {kind}")
    assert embedding_dedup.near_duplicates(empty).collect() == []
