"""Feed pages: verdicts, decoding, typing and the quarantine on invented pages.

The page bodies below are made up for the tests, including the malformed ones.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from beatline.schema import OFFENSE_COLUMNS
from beatline.sources.feed import decode_records, feed_records, latest_versions, quarantined, type_records, typed_good, with_verdict
from beatline.operators.quality import payload_validation


def _page(pid, body, status=200, limit=3, fetched=dt.datetime(2026, 1, 1)):
    return (pid, "2026-01", "2026-02", limit, fetched, status, body)


PAGE_SCHEMA = "page_id bigint, requested_from string, requested_to string, row_limit int, fetched_at timestamp_ntz, http_status int, body string"

GOOD = json.dumps(
    [
        {"report_number": "2026-1", "offense_id": "1", "report_datetime": "2026-01-02T03:04:05.123",
         "offense_parent_group": "ROBBERY", "mcpp": "A \"quoted\" area", "longitude": "-121.6", "latitude": "45.5",
         "case_status": "closed"},
        {"offense_id": "2", "report_datetime": "unknown", "latitude": "N/A"},
        {"offense_id": "3", "report_datetime": "2026-02-30T00:00:00", "longitude": ""},
    ]
)


def test_verdicts(spark):
    pages = spark.createDataFrame(
        [
            _page(1, GOOD),
            _page(2, "[]"),
            _page(3, '{"error": true, "message": "timeout"}'),
            _page(4, ""),
            _page(5, "<html>busy</html>", status=503),
            _page(6, '{"rows": 1}'),
            _page(7, "[1, 2"),
            _page(8, "[{}] trailing"),
            _page(9, '"text"'),
        ],
        PAGE_SCHEMA,
    )
    got = {r.page_id: (r.verdict, r.record_count, r.maybe_truncated) for r in payload_validation(with_verdict(pages)).collect()}
    assert got == {
        1: ("ok", 3, True),
        2: ("empty", 0, False),
        3: ("error_object", None, None),
        4: ("not_json", None, None),
        5: ("bad_status", None, None),
        6: ("not_array", None, None),
        7: ("not_json", None, None),
        8: ("not_json", None, None),
        9: ("not_array", None, None),
    }


def test_decode_type_and_quarantine(spark):
    pages = spark.createDataFrame([_page(1, GOOD), _page(3, '{"error": true}')], PAGE_SCHEMA)
    decoded = decode_records(pages)
    assert decoded.count() == 3
    first = decoded.where("record_index = 0").first()
    assert first.mcpp == 'A "quoted" area' and first.offense_end_datetime is None
    assert set(OFFENSE_COLUMNS) <= set(decoded.columns) and "case_status" not in decoded.columns
    typed = type_records(decoded)
    good = typed_good(typed).collect()
    assert [r.offense_id for r in good] == ["1"]
    assert good[0].report_datetime == dt.datetime(2026, 1, 2, 3, 4, 5, 123000) and good[0].longitude == -121.6
    bad = {r.record_index: r.failed_columns for r in quarantined(typed).collect()}
    assert bad == {1: ["report_datetime", "latitude"], 2: ["report_datetime", "longitude"]}


def test_latest_version_wins_by_fetch_then_page(spark):
    def body(area):
        return json.dumps([{"offense_id": "9", "report_datetime": "2026-01-05T00:00:00", "mcpp": area}])

    pages = spark.createDataFrame(
        [
            _page(10, body("old"), fetched=dt.datetime(2026, 1, 1)),
            _page(12, body("newest"), fetched=dt.datetime(2026, 2, 1)),
            _page(11, body("tie-lower-page"), fetched=dt.datetime(2026, 2, 1)),
        ],
        PAGE_SCHEMA,
    )
    winners = latest_versions(feed_records(pages)).collect()
    assert [(r.offense_id, r.mcpp, r.page_id) for r in winners] == [("9", "newest", 12)]


def test_feed_month_coverage_matches_brute_force(spark):
    from beatline.functions.months import month_calendar
    from beatline.operators.quality import feed_month_coverage

    # invented request ranges: full month, two halves with a gap, an overlap, a bad page
    rows = [
        (1, "2026-01", "2026-02", 200, "[]"),
        (2, "2026-02-01T00:00:00", "2026-02-10T00:00:00", 200, "[]"),
        (3, "2026-02-12T00:00:00", "2026-03-01T00:00:00", 200, "[]"),
        (4, "2026-03-01T00:00:00", "2026-03-20T00:00:00", 200, "[]"),
        (5, "2026-03-10T00:00:00", "2026-04-02T00:00:00", 200, "[]"),
        (6, "2026-05", "2026-06", 500, ""),
    ]
    pages = spark.createDataFrame(
        [(p, f, t, 10, dt.datetime(2026, 7, 1), s, b) for p, f, t, s, b in rows], PAGE_SCHEMA
    )
    months = month_calendar(spark, dt.date(2026, 1, 1), dt.date(2026, 6, 1))
    want = {
        dt.date(2026, 1, 1): (1, True, None),
        dt.date(2026, 2, 1): (2, False, dt.datetime(2026, 2, 10)),
        dt.date(2026, 3, 1): (2, True, None),
        dt.date(2026, 4, 1): (1, False, dt.datetime(2026, 4, 2)),
        dt.date(2026, 5, 1): (0, False, dt.datetime(2026, 5, 1)),
    }
    # one range partition and several: the carry between partitions is exact
    for partitions in (1, 4):
        out = feed_month_coverage(with_verdict(pages), months, partitions=partitions)
        assert {r.report_month: (r.good_pages, r.covered, r.uncovered_from) for r in out.collect()} == want


def test_feed_month_coverage_many_pages_matches_sweep(spark):
    import random

    from beatline.functions.months import month_calendar
    from beatline.operators.quality import feed_month_coverage

    rnd = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = []
    # invented request ranges, most of them in one month: short hour ranges,
    # a few that cross a month boundary, repeated pages and bad pages
    for p in range(600):
        lo = base + dt.timedelta(hours=rnd.randrange(24 * 31) if p % 9 else rnd.randrange(24 * 90))
        hi = lo + dt.timedelta(hours=rnd.randrange(1, 30))
        status, body = (500, "") if p % 41 == 0 else (200, "[]")
        rows.append((p, lo.isoformat(), hi.isoformat(), status, body))
    rows.append((1000, "2026-01-01T00:00:00", "2026-01-01T05:00:00", 200, "[]"))
    rows += rows[:10]
    pages = spark.createDataFrame(
        [(p, f, t, 10, dt.datetime(2026, 7, 1), s, b) for p, f, t, s, b in rows], PAGE_SCHEMA
    )
    months = month_calendar(spark, dt.date(2026, 1, 1), dt.date(2026, 5, 1))

    want = {}
    for m in [dt.datetime(2026, k, 1) for k in range(1, 5)]:
        m_hi = dt.datetime(m.year, m.month + 1, 1)
        spans = sorted(
            (max(dt.datetime.fromisoformat(f), m), min(dt.datetime.fromisoformat(t), m_hi), p)
            for p, f, t, s, _ in rows
            if s == 200 and dt.datetime.fromisoformat(f) < m_hi and dt.datetime.fromisoformat(t) > m
        )
        reach, gap = m, None
        for a, b, _ in spans:
            if a > reach:
                gap = reach
                break
            reach = max(reach, b)
        if gap is None and reach < m_hi:
            gap = reach
        want[m.date()] = (len({p for _, _, p in spans}), gap is None, gap)

    got = feed_month_coverage(with_verdict(pages), months, partitions=7).collect()
    assert {r.report_month: (r.good_pages, r.covered, r.uncovered_from) for r in got} == want


from beatline.sources import feed


def test_only_whole_bodies_and_values_count(spark):
    # bodies and values damaged on purpose for the test
    good = '[{"offense_id":"1","report_datetime":"2026-01-02T03:04:05"}]'
    bodies = [good, good + " \n", good + " junk ]", good + good, good + "," + good, "[1]] [[2]", "[]"]
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "page_id long, http_status int, body string")
    verdicts = {r.page_id: r.verdict for r in feed.with_verdict(pages).collect()}
    assert verdicts == {0: "ok", 1: "ok", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "empty"}
    assert sorted(r.page_id for r in feed.decode_records(pages).collect()) == [0, 1]
    bad = good.replace("04:05", "04:05\\n").replace('"1"', '"1","latitude":"45.5\\n"')
    records = feed.decode_records(pages.limit(1).select("page_id", "http_status", F.lit(bad).alias("body")))
    assert feed.type_records(records, keep=("page_id",)).first().failed_columns == ["report_datetime", "latitude"]


def test_elements_that_are_no_objects_cost_no_record(spark):
    bodies = {
        1: '[{"offense_id":"1","mcpp":"\\u00e9 \\"x\\""},5,{"offense_id":"3"}]',
        2: '[{"offense_id":"4","offense_id":"5"},null,true]',
        3: '["{\\"offense_id\\":\\"no record\\"}",[{"offense_id":"6"}],{"_100_block_address":"7"}]',
        4: '[5]',
    }
    pages = spark.createDataFrame([_page(i, body) for i, body in bodies.items()], PAGE_SCHEMA)
    found = {(r.page_id, r.record_index): {k: v for k, v in r.asDict().items() if k in OFFENSE_COLUMNS and v is not None}
             for r in decode_records(pages).collect()}
    assert found == {
        (1, 0): {"offense_id": "1", "mcpp": 'é "x"'}, (1, 1): {}, (1, 2): {"offense_id": "3"},
        (2, 0): {"offense_id": "5"}, (2, 1): {}, (2, 2): {},
        (3, 0): {}, (3, 1): {}, (3, 2): {"_100_block_address": "7"},
        (4, 0): {},
    }
    counts = {r.page_id: r.record_count for r in with_verdict(pages).collect()}
    assert counts == {1: 3, 2: 3, 3: 3, 4: 1}
