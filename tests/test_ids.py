import pytest

from placeyard.operators.ids import assign_ids


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ids_follow_key_order_at_any_partitioning(spark, partitions):
    keys = [f"places/{i:05d}" for i in range(2000)][::-1]
    df = spark.createDataFrame([(k,) for k in keys], "google_place_id string").repartition(partitions)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered, count = assign_ids(df, "id_etab", 41, ["google_place_id"])
        rows = sorted((r.google_place_id, r.id_etab) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert count == 2000
    assert [i for _, i in rows] == list(range(42, 2042))
