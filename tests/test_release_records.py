"""Set-aside records are released once, and a well-formed record replaces them later."""

import datetime as dt
import json

from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.plans.release_records import held_records, release_records
from beatline.schema import FEED_PAGE_SCHEMA, OFFENSE_SCHEMA

AT = dt.datetime(2026, 4, 2)


def _page(spark, number, records):
    """A landed page of made-up records."""
    values = dict(
        page_id=number, requested_from="2026-03", requested_to="2026-04", row_limit=100,
        fetched_at=AT + dt.timedelta(days=number), http_status=200, body=json.dumps(records),
    )
    return spark.createDataFrame([tuple(values.get(f) for f in FEED_PAGE_SCHEMA.names)], FEED_PAGE_SCHEMA)


def _record(offense, **values):
    return {"offense_id": offense, "report_datetime": "2026-03-05T10:00:00.000", "latitude": "47.6", **values}


def test_release_once_then_replace(spark, scratch):
    lake, ledger, wh = f"{scratch}/lake", f"{scratch}/ledger", TB.Warehouse(f"{scratch}/wh", suffix="_release")
    pages = _page(spark, 1, [
        _record("good"),
        _record("good", latitude="north"),  # a well-formed record has this offense
        _record("bad", latitude="north", mcpp="older"),
        _record("bad", latitude="", mcpp="newer"),
        _record("replaced", latitude="x"),  # the lake held it once
        _record("open", latitude="x", report_datetime="2026-04-01T00:00:00"),
        _record("undated", report_datetime="soon"),
        _record(None, latitude="x"),
    ])
    known = spark.createDataFrame([("replaced",), (None,)], "offense_id string")
    R.historical_backfill(pages, lake, ledger, "2026-04-01", "2026-03", AT)
    fact = lambda p: R.corrected_refresh(p, wh, lake, ledger, "2026-04-01", "2026-03", AT)
    R.write_quarantine(pages, R.typed_records(pages), wh.path("quarantine"))
    assert [r.offense_id for r in fact(pages).collect()] == ["good"]
    held = held_records(spark, wh).select("page_id", "record_index").distinct().count()

    release = lambda: release_records(pages, known, wh, lake, ledger, AT + dt.timedelta(days=1)).collect()
    released = release()
    assert [(r.offense_id, r.mcpp, r.latitude, r.failed_columns) for r in released] == [("bad", "newer", None, ["latitude"])]
    assert sorted(r.offense_id for r in fact(pages).collect()) == ["bad", "good"]
    assert L.ledger_current_state(L.read_ledger(spark, ledger)).first().row_count == 2
    assert held_records(spark, wh).select("page_id", "record_index").distinct().count() == held - 1
    assert release() == [] and TB.read_month_partitions(spark, lake).count() == 2

    later = pages.unionByName(_page(spark, 2, [_record("bad", latitude="47.5")]))
    assert sorted((r.offense_id, r.latitude) for r in fact(later).collect()) == [("bad", 47.5), ("good", 47.6)]


def test_release_without_candidates(spark, scratch):
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_none")
    pages = _page(spark, 1, [_record("good")])
    R.historical_backfill(pages, f"{scratch}/lake", f"{scratch}/ledger", "2026-04-01", "2026-03", AT)
    empty = spark.createDataFrame([], OFFENSE_SCHEMA)
    assert release_records(pages, empty, wh, f"{scratch}/lake", f"{scratch}/ledger", AT).isEmpty()
