"""Results do not depend on partitioning or on how a stream is cut into batches."""

import os
import shutil
import tempfile

import pytest
from helpers import rows_of

from placeyard.plans import budget, loading
from placeyard.session import scratch_path
from placeyard.streaming import jobs as streaming
from placeyard.streaming.common import FILES_PER_BATCH_CONF


def test_load_results_do_not_depend_on_partitioning(spark, odd):
    before = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]}
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for n in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of(loading.load_places(spark, odd)), rows_of(loading.load_periods(spark, odd))))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]


def _split_copy(src_root: str, table: str, order: str, parts: int, direction: str = "ascending") -> str:
    """A copy of ``src_root`` where ``table`` is a folder of ``parts`` files in ``order``."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="run-split-", dir="/tmp")
    for name in ["dir_listings", "tombstones", "erase_requests", "api_requests", "place_docs"]:
        data = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
        if name == table:
            os.makedirs(os.path.join(root, f"{name}.parquet"))
            data = data.take(pc.sort_indices(data, sort_keys=[(order, direction)]))
            size = -(-data.num_rows // parts)
            for i in range(parts):
                path = os.path.join(root, f"{name}.parquet", f"part-{i:03d}.parquet")
                pq.write_table(data.slice(i * size, size), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        else:
            pq.write_table(data, os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize(("order", "direction"), [("landed_at", "ascending"), ("landed_at", "descending"), ("file_id", "ascending")])
def test_stream_load_is_independent_of_batches(spark, odd, order, direction):
    split = _split_copy(odd, "place_docs", order, 4, direction)
    assert rows_of(streaming.stream_load_places(spark, split)) == rows_of(streaming.stream_load_places(spark, odd))


def test_stream_budget_equals_batch_with_late_lines(spark, odd):
    # Cutting the log by request id leaves late lines in later files than requests they precede.
    split = _split_copy(odd, "api_requests", "request_id", 5)
    streamed = rows_of(streaming.stream_admit_requests(spark, split))
    assert streamed == rows_of(budget.admit_requests(spark, odd))


def test_stream_counts_repeats_once_however_files_are_batched(spark, odd):
    # Every request is logged again in another file, made up for the test.
    split = _split_copy(odd, "api_requests", "request_id", 3)
    log = os.path.join(split, "api_requests.parquet")
    for name in os.listdir(log):
        shutil.copy(os.path.join(log, name), os.path.join(log, f"again-{name}"))
    expected = rows_of(streaming.stream_request_counts(spark, odd))
    assert rows_of(streaming.stream_request_counts(spark, split)) == expected
    spark.conf.unset(FILES_PER_BATCH_CONF)
    try:
        sink = scratch_path(spark, "test-batches")
        assert rows_of(streaming.stream_request_counts(spark, split, sink)) == expected
        # Small files share a batch.
        assert spark.read.parquet(f"{sink}/sent").select("batch_id").distinct().count() == 1
    finally:
        spark.conf.set(FILES_PER_BATCH_CONF, "1")


def test_stream_budget_takes_repeats_of_other_files_without_keeping_ids(spark, odd):
    # The log's first file is logged again at its end, made up for the test.
    split = _split_copy(odd, "api_requests", "request_id", 3)
    log, sink = os.path.join(split, "api_requests.parquet"), tempfile.mkdtemp(prefix="run-sink-", dir="/tmp")
    shutil.copy(os.path.join(log, "part-000.parquet"), os.path.join(log, "part-003.parquet"))
    expected = rows_of(budget.admit_requests(spark, odd))
    assert rows_of(streaming.stream_admit_requests(spark, split, sink)) == expected
    assert rows_of(streaming.stream_admit_requests(spark, split, sink)) == expected
    assert "state" not in [name for _, folders, _ in os.walk(sink) for name in folders]
