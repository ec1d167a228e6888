"""Streaming pick-up: results must not depend on micro-batching or restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from beatline.plans.refresh import winning_records
from beatline.streaming.pickup import read_counts, read_latest, stream_latest, stream_pickup
from tests.helpers import rows_of


def _land(source, landing, parts):
    """Land the pages as several single files in landing order, two swapped."""
    table = pq.read_table(source).sort_by([("fetched_at", "ascending"), ("page_id", "ascending")])
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    chunks[0], chunks[1] = chunks[1], chunks[0]
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{landing}/feed_pages_{i:03d}.parquet")


def _land_where(source, path, keep):
    table = pq.read_table(source)
    pq.write_table(table.filter(pc.equal(pc.bit_wise_and(table["page_id"], 1), keep)), path)


def test_latest_and_counts_independent_of_batching(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(f"{small_dir}/feed_pages.parquet", landing, 4)
    table, ckpt = f"{scratch}/latest", f"{scratch}/ckpt"
    stream_latest(spark, landing, table, ckpt, max_files_per_trigger=1, compact_every=2)
    stream_latest(spark, landing, table, ckpt, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(f"{table}/snapshots/latest/upto=1")
    latest = read_latest(spark, table)
    expected = winning_records(pages).select(*latest.columns)
    assert rows_of(latest.collect()) == rows_of(expected.collect())
    from beatline.functions.classify import classify

    brute = latest.groupBy("report_month", classify().alias("violent_or_property_category")).agg(
        F.count(F.lit(1)).alias("offense_count")
    )
    assert rows_of(read_counts(spark, table).collect()) == rows_of(brute.collect())


def test_pickup_resumes_without_repeats(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    source = f"{small_dir}/feed_pages.parquet"
    _land_where(source, f"{landing}/feed_pages_a.parquet", 0)
    args = (spark, landing, f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/q", "2026-10-15")
    stream_pickup(*args, max_files_per_trigger=1)
    _land_where(source, f"{landing}/feed_pages_b.parquet", 1)
    stream_pickup(*args, max_files_per_trigger=1)
    out = stream_pickup(*args)

    one_shot = f"{scratch}/oneshot"
    os.makedirs(one_shot)
    pq.write_table(pq.read_table(source), f"{one_shot}/feed_pages.parquet")
    expected = stream_pickup(spark, one_shot, f"{scratch}/out2", f"{scratch}/ckpt2", f"{scratch}/q2", "2026-10-15")
    assert out.count() == expected.count()
    assert rows_of(out.collect()) == rows_of(expected.collect())
    assert out.where(F.col("report_datetime") >= F.lit("2026-10-01").cast("timestamp_ntz")).count() == 0


def test_folder_table_gives_the_rows_of_a_single_file(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    pages.repartition(3).write.parquet(f"{scratch}/folder.parquet")
    found = []
    for i, landing in enumerate((f"{small_dir}/feed_pages.parquet", f"{scratch}/folder.parquet")):
        run = f"{scratch}/run{i}"
        picked = stream_pickup(spark, landing, f"{run}/out", f"{run}/ckpt", f"{run}/bad", "2026-10-15")
        stream_latest(spark, landing, f"{run}/latest", f"{run}/ckpt2")
        found.append([rows_of(d.collect()) for d in (picked, read_latest(spark, f"{run}/latest"), read_counts(spark, f"{run}/latest"))])
    assert found[0] == found[1] and all(found[0])


def test_stream_survives_empty_and_bad_first_batches(spark, small_dir, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    os.makedirs(landing)
    args = (spark, landing, f"{run}/latest", f"{run}/ckpt")
    stream_latest(*args)
    assert read_latest(spark, f"{run}/latest").isEmpty() and read_counts(spark, f"{run}/latest").isEmpty()
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    pages.where("http_status != 200").write.parquet(f"{landing}/first")
    stream_latest(*args)
    assert read_latest(spark, f"{run}/latest").isEmpty()
    pages.where("http_status = 200").write.parquet(f"{landing}/second")
    stream_latest(*args)
    expected = winning_records(pages)
    assert read_latest(spark, f"{run}/latest").count() == expected.count() > 0
