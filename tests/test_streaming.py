"""Streaming jobs survive restarts and replays and end with the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from bizlink.plans import crawl_jobs as C
from bizlink.plans import stream_jobs as J
from bizlink.streaming.crawl_stream import run_first_pages
from bizlink.streaming.registry_stream import RESULT_COLUMNS, run_registry_stream
from tests.compare import assert_same

RUN_TS = dt.datetime(2025, 10, 1)


def _split(table, column, out_dir, prefix, groups):
    """Write one file per group of ``column`` values, in order."""
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i, values in enumerate(groups):
        part = table.filter(pc.is_in(table[column], value_set=values))
        path = os.path.join(out_dir, f"{prefix}-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_registry_stream_restart_and_replay(spark, data_dir, tmp_path):
    import pyarrow as pa
    root = f"{data_dir}/odd"
    entries = pq.read_table(f"{root}/abr_entries.parquet")
    dates = sorted(d for d in set(entries["run_date"].to_pylist()) if d is not None)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    store = spark.read.parquet(f"{root}/abr_store.parquet")
    half = len(dates) // 2
    _split(entries, "run_date", src, "abr_entries-a", [pa.array([d]) for d in dates[:half]])
    run_registry_stream(spark, src, store, out, ckpt, pattern="abr_entries*.parquet", run_ts=RUN_TS)
    # Second run after a stop: the rest of the snapshots plus a replay of the first one.
    _split(entries, "run_date", src, "abr_entries-b", [pa.array([d]) for d in dates[half:]])
    _split(entries, "run_date", src, "abr_entries-c", [pa.array([dates[0]])])
    final = run_registry_stream(spark, src, store, out, ckpt, pattern="abr_entries*.parquet",
                                run_ts=RUN_TS)
    assert_same(final.select(*RESULT_COLUMNS), J.REGISTRY_STREAM_UPSERT_SQL, root)
    stamped = final.where("created_at > updated_at").count()
    assert stamped == 0


def test_crawl_stream_restart_with_late_captures(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    index = pq.read_table(f"{root}/cc_index.parquet").sort_by("fetch_time")
    n = index.num_rows
    # Newer captures arrive first; the oldest (late-listed) captures arrive after a restart.
    parts = [index.slice(n // 3, n // 3), index.slice(2 * (n // 3)), index.slice(0, n // 3)]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(src)
    manifest = spark.read.parquet(f"{root}/cc_manifest.parquet")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(src, f"cc_index-{i:03d}.parquet"))
        if i == 0:
            run_first_pages(spark, src, manifest, out, ckpt, pattern="cc_index*.parquet")
    final = run_first_pages(spark, src, manifest, out, ckpt, pattern="cc_index*.parquet")
    assert_same(final, C.CRAWL_EXTRACT_SQL, root)


def test_deltas_skip_uncommitted_and_replaced_attempts(spark, tmp_path):
    from bizlink.streaming import versioned
    root = str(tmp_path / "deltas")
    assert versioned.read_deltas(spark, root) is None

    def rows(*r):
        return spark.createDataFrame(list(r), "k string, v int")

    versioned.append_delta(rows(("a", 3), ("b", 5)), root, 0)
    versioned.append_delta(rows(("a", 9)), root, 1)
    # A replay of batch 1 after a restart: its newest attempt replaces the first.
    versioned.append_delta(rows(("a", 2)), root, 1)
    # An attempt that died before its commit leaves files but no commit row.
    rows(("z", 0)).write.parquet(f"{root}/batch=2/attempt=adead")
    got = sorted((r.batch, r.k, r.v) for r in versioned.read_deltas(spark, root).collect())
    assert got == [(0, "a", 3), (0, "b", 5), (1, "a", 2)]


def test_crawl_stream_compaction_keeps_the_table(spark, data_dir, tmp_path):
    from bizlink.streaming.crawl_stream import compact_first_pages, read_first_pages
    root = f"{data_dir}/odd"
    index = pq.read_table(f"{root}/cc_index.parquet").sort_by("fetch_time")
    n = index.num_rows
    parts = [index.slice(n // 2), index.slice(0, n // 4), index.slice(n // 4, n // 2 - n // 4)]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(src)
    manifest = spark.read.parquet(f"{root}/cc_manifest.parquet")
    assert compact_first_pages(spark, out) is None
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(src, f"cc_index-{i:03d}.parquet"))
        run_first_pages(spark, src, manifest, out, ckpt, pattern="cc_index*.parquet")
        if i < 2:
            # Fold what is committed so far; later batches land as deltas on top.
            assert compact_first_pages(spark, out) is not None
    assert_same(read_first_pages(spark, out), C.CRAWL_EXTRACT_SQL, root)
    compact_first_pages(spark, out)
    assert_same(read_first_pages(spark, out), C.CRAWL_EXTRACT_SQL, root)


def test_small_register_files_share_one_merge(spark, data_dir, tmp_path):
    from bizlink.streaming import versioned
    root, src, out = f"{data_dir}/sf0.001", str(tmp_path / "src"), str(tmp_path / "out")
    spark.read.parquet(f"{root}/abr_entries.parquet").repartition(4).write.parquet(src)
    store = spark.read.parquet(f"{root}/abr_store.parquet")
    final = run_registry_stream(spark, src, store, out, str(tmp_path / "ckpt"), run_ts=RUN_TS)
    assert_same(final.select(*RESULT_COLUMNS), J.REGISTRY_STREAM_UPSERT_SQL, root)
    assert versioned.latest_version(spark, out) == 0


def test_small_crawl_files_share_one_batch(spark, data_dir, tmp_path):
    from bizlink.streaming import versioned
    root, src, out = f"{data_dir}/sf0.001", str(tmp_path / "src"), str(tmp_path / "out")
    spark.read.parquet(f"{root}/cc_index.parquet").repartition(4).write.parquet(src)
    manifest = spark.read.parquet(f"{root}/cc_manifest.parquet")
    assert_same(run_first_pages(spark, src, manifest, out, str(tmp_path / "ckpt")), C.CRAWL_EXTRACT_SQL, root)
    assert versioned.last_delta_batch(spark, out) == 0
