"""Positions, the id self-join and projections checked against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from beatline.operators.transforms import category_self_join, fact_projection, label_rows, max_before, monthly_row_cap, positions, with_labels_of_id


def test_self_join_fanout_matches_original_join(spark):
    rows = [("1", "ROBBERY"), ("2", "ROBBERY"), ("2", "ARSON"), (None, "ARSON")]
    df = spark.createDataFrame(rows, "offense_id string, offense_parent_group string")
    for c in ["report_number", "crime_against_category", "offense", "mcpp"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("report_datetime", F.lit(None).cast("timestamp_ntz"))
    df = df.withColumn("longitude", F.lit(None).cast("double")).withColumn("latitude", F.lit(None).cast("double"))
    labeled = label_rows(df)
    got = sorted((r.offense_id, r.offense_parent_group, r.violent_or_property_category) for r in category_self_join(labeled).collect())
    assert got == [
        ("1", "ROBBERY", "violent"),
        ("2", "ARSON", "property"),
        ("2", "ARSON", "violent"),
        ("2", "ROBBERY", "property"),
        ("2", "ROBBERY", "violent"),
    ]
    assert fact_projection(labeled).count() == 4


def test_positions_match_brute_force_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # one month holds most rows; repeated timestamps and ids force ties
        month = dt.date(2024, 1, 1) if i % 10 else dt.date(2024, 1 + i % 5, 1)
        ts = dt.datetime(month.year, month.month, 1 + rnd.randrange(3), rnd.randrange(2))
        oid = None if i % 97 == 0 else str(rnd.randrange(50))
        rows.append((month, ts, oid, f"r{rnd.randrange(4)}"))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "report_month date, report_datetime timestamp_ntz, offense_id string, report_number string")
    got = positions(df, "report_month", ["report_datetime", "offense_id"], partitions=7, total="group_rows").collect()
    sizes = {}
    for r in rows:
        sizes[r[0]] = sizes.get(r[0], 0) + 1
    assert all(r.group_rows == sizes[r.report_month] for r in got)

    def key(r):
        return (r[1], r[2] is None, r[2] or "", r[3])

    expected = {}
    for month in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == month), key=key)
        for pos, r in enumerate(ordered, 1):
            expected.setdefault(r, []).append(pos)
    actual = {}
    for r in got:
        actual.setdefault((r.report_month, r.report_datetime, r.offense_id, r.report_number), []).append(r.position)
    assert {k: sorted(v) for k, v in actual.items()} == {k: sorted(v) for k, v in expected.items()}


def test_max_before_matches_brute_force_with_hot_group(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(2500):
        # most rows in one group; a NULL group; repeated starts and NULL values
        g = "hot" if i % 8 else (None if i % 16 == 0 else f"g{i % 3}")
        start = rnd.randrange(200)
        value = None if i % 53 == 0 else start + rnd.randrange(40)
        rows.append((g, start, value))
    rows += rows[:25]
    df = spark.createDataFrame(rows, "g string, start int, value int")
    got = max_before(df, "g", ["start", "value"], "value", partitions=6).collect()

    def key(r):
        return (r[1], r[2] is None, r[2] or 0)

    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=key)
        best = None
        for r in ordered:
            expected.setdefault(r, []).append(best)
            if r[2] is not None:
                best = r[2] if best is None else max(best, r[2])
    actual = {}
    for r in got:
        actual.setdefault((r.g, r.start, r.value), []).append(r.max_before)
    norm = {k: sorted(v, key=lambda x: (x is not None, x or 0)) for k, v in expected.items()}
    assert {k: sorted(v, key=lambda x: (x is not None, x or 0)) for k, v in actual.items()} == norm


def test_self_join_of_a_hot_id(spark):
    from beatline.schema import LABEL, OFFENSE_COLUMNS, OFFENSE_SCHEMA

    rows = spark.range(2_500).select(*[F.lit("nan" if c == "offense_id" else None).cast(OFFENSE_SCHEMA[c].dataType).alias(c) for c in OFFENSE_COLUMNS], F.lit("other").alias(LABEL))
    assert category_self_join(rows).count() == 2_500**2


def test_row_cap_keeps_the_earliest_rows_of_each_month(spark):
    rnd = random.Random(3)
    rows = [
        (dt.date(2024, m, 1), dt.datetime(2024, m, 1 + rnd.randrange(2), rnd.randrange(3), rnd.randrange(2)), str(i))
        for m, n in ((1, 400), (2, 30), (3, 31)) for i in range(n)
    ]
    df = spark.createDataFrame([*rows, (None, None, "x")], "report_month date, report_datetime timestamp_ntz, offense_id string")
    got = sorted((r.report_month, r.position, r.report_datetime, r.offense_id) for r in monthly_row_cap(df, 30).collect())
    wanted = []
    for month in sorted({r[0] for r in rows}):
        first = sorted(r[1:] for r in rows if r[0] == month)[:30]
        wanted += [(month, i, *r) for i, r in enumerate(first, 1)]
    assert got == wanted


def test_rows_of_a_hot_id_are_joined_in_many_tasks(spark):
    rows = spark.range(0, 6_000, 1, 6).select(F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("hot").alias("offense_id"), "id")
    labels = spark.createDataFrame([("hot", "violent"), ("hot", "other"), ("3", "other")], "offense_id string, label string")
    found = with_labels_of_id(rows, labels.hint("merge")).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = {r["task"]: r["count"] for r in found.where("offense_id = 'hot'").groupBy("task").count().collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task.values()) == 8_000 and len(per_task) >= 4 and max(per_task.values()) < 4_000
    assert found.where("offense_id <> 'hot'").select("id", "label").collect() == [(3, "other")]


def test_positions_from_sorted_files(spark, tmp_path):
    from beatline.plans.tables import LAKE_SCHEMA, STAGED_CLUSTER_KEYS, stored_positions
    from beatline.operators.transforms import cluster_sort

    rnd = random.Random(13)
    columns = {"mcpp": F.col("area"), "offense_parent_group": F.col("kind"), "report_month": F.col("month"), "offense_id": F.col("id")}
    made = [(rnd.choice([None, dt.date(2024, 1, 1), dt.date(2024, 2, 1)]), rnd.choice([None, "a", "B", "b "]), rnd.choice([None, "x", "y"]), str(i)) for i in range(2_000)]
    rows = spark.createDataFrame(made, "month date, area string, kind string, id string")
    rows = rows.select(*(columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LAKE_SCHEMA))
    cluster_sort(rows, STAGED_CLUSTER_KEYS, 7).write.partitionBy("report_month").parquet(f"{tmp_path}/sorted")
    found = stored_positions(spark, f"{tmp_path}/sorted").collect()
    assert sorted(r.offense_id for r in found) == sorted(m[3] for m in made)
    for month in {m[0] for m in made}:
        order = sorted((r for r in found if r.report_month == month), key=lambda r: r.position)
        assert [r.position for r in order] == list(range(1, len(order) + 1))
        keys = [[(k is not None, k or "") for k in (r.mcpp, r.offense_parent_group)] for r in order]
        assert keys == sorted(keys)
