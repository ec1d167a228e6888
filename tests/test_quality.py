"""Checks of the lake's rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from beatline.operators.quality import duplicate_offense_audit, report_consistency, short_digest
from beatline.schema import OFFENSE_COLUMNS, OFFENSE_SCHEMA


def _lake(spark, rows):
    data = [{**dict.fromkeys(OFFENSE_COLUMNS), **row} for row, _ in rows]
    files = F.element_at(F.array(*[F.lit(f) for _, f in rows]), F.col("report_number").cast("int"))
    return spark.createDataFrame(data, OFFENSE_SCHEMA).withColumn("lake_file", files).withColumn("report_number", F.lit("r"))


def test_versions_of_repeated_offenses(spark, capsys):
    rows = [
        ({"offense_id": "a", "report_number": "1", "longitude": 0.0}, "x"),
        ({"offense_id": "a", "report_number": "2", "longitude": -0.0}, "y"),
        ({"offense_id": "b", "report_number": "3", "mcpp": "p"}, "x"),
        ({"offense_id": "b", "report_number": "4", "offense": "p"}, "x"),
        ({"offense_id": "b", "report_number": "5", "offense": "null"}, "x"),
        ({"offense_id": "c", "report_number": "6"}, "x"),
        ({"report_number": "7"}, "x"),
        ({"report_number": "8"}, "x"),
    ]
    found = duplicate_offense_audit(_lake(spark, rows))
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1, 2), ("b", 3, 3, 1)}
    capsys.readouterr()
    # whole rows are not shuffled
    duplicate_offense_audit(_lake(spark, rows)).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    moved = [n for n in nodes if ") Exchange\n" in n]
    assert moved and not any("_100_block_address" in n for n in moved)


def test_reports_that_disagree(spark, capsys):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        ("same", early, "a"), ("same", early, "a"), ("same", None, None),
        ("time", early, "a"), ("time", late, None), ("time", late, "a"),
        ("area", None, "a"), ("area", None, "b"),
        ("none", None, None), (None, early, "a"), (None, late, "b"),
    ]
    found = report_consistency(spark.createDataFrame(rows, "report_number string, report_datetime timestamp_ntz, mcpp string"))
    assert {tuple(r) for r in found.collect()} == {("time", 3, 2, 1), ("area", 2, 0, 2)}
    capsys.readouterr()
    # rows are copied for the distinct counts only after the join has left few of them
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert 0 < plan.index("Expand") < plan.find("Join")


def test_short_digests_tell_rows_apart(spark):
    rows = [{"offense_id": "1"}, {"offense_id": "1"}, {"offense": "1"}, {"offense_id": "1", "longitude": 0.0}, {"offense_id": "1", "longitude": -0.0}, {}]
    data = [{**dict.fromkeys(OFFENSE_COLUMNS), **row} for row in rows]
    digests = [bytes(r[0]) for r in spark.createDataFrame(data, OFFENSE_SCHEMA).select(short_digest()).collect()]
    assert {*map(len, digests)} == {16}
    assert [digests.index(d) for d in digests] == [0, 0, 2, 3, 3, 5]
