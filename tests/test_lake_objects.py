"""Reading the lake from a folder of month objects."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from beatline.schema import OFFENSE_COLUMNS, TIMESTAMP_COLUMNS, DOUBLE_COLUMNS
from beatline.sources.lake import read_lake_objects, regular_rows


def _table(ids, month):
    cols = {}
    for c in OFFENSE_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            cols[c] = pa.array([dt.datetime(2024, month, 2)] * len(ids), pa.timestamp("us"))
        elif c in DOUBLE_COLUMNS:
            cols[c] = pa.array([45.5] * len(ids), pa.float64())
        elif c == "offense_id":
            cols[c] = pa.array(ids, pa.string())
        else:
            cols[c] = pa.array(["x"] * len(ids), pa.string())
    return pa.table(cols)


def test_objects_named_and_filtered(spark, scratch):
    # invented lake objects, including a backup, a scratch copy and a fix file
    names = {
        "offense_data/offenses_2024-01.parquet": ["1", "2"],
        "offense_data/offenses_2024-01.parquet.bak": ["1"],
        "offense_data/_tmp/offenses_2024-02.parquet": ["3"],
        "offense_data/manual_fix_2024-02.parquet": ["4"],
        "offense_data/offenses_2024-3.parquet": ["5", "5"],
    }
    for name, ids in names.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        pq.write_table(_table(ids, 1), f"{scratch}/{name}")
    everything = read_lake_objects(spark, scratch)
    got = sorted((r.lake_file, r.offense_id) for r in everything.collect())
    # the scratch folder is hidden from the file index
    assert got == sorted((n, i) for n, ids in names.items() for i in ids if "/_tmp/" not in n)
    regular = read_lake_objects(spark, scratch, regular_only=True)
    expected = sorted((r.lake_file, r.offense_id) for r in regular_rows(everything).collect())
    assert sorted((r.lake_file, r.offense_id) for r in regular.collect()) == expected
    assert {r[0] for r in expected} == {"offense_data/offenses_2024-01.parquet", "offense_data/offenses_2024-3.parquet"}


def test_lake_table_reads_the_files_where_they_lie(spark, small_dir, scratch):
    import hashlib
    import shutil
    from pathlib import Path

    from beatline.plans.tables import Warehouse, register_lake_files
    from beatline.sources.lake import staged_rows

    path = Path(scratch) / "offense_lake.parquet"
    shutil.copy(f"{small_dir}/offense_lake.parquet", path)
    before = hashlib.sha256(path.read_bytes()).hexdigest()
    warehouse = Warehouse(f"{scratch}/wh", suffix="_files")
    warehouse.create(spark)
    expected = staged_rows(spark.read.parquet(str(path)))
    for _ in range(2):
        found = register_lake_files(spark, warehouse.source("lake_offenses"), str(path))
        assert found.columns == expected.columns
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert hashlib.sha256(path.read_bytes()).hexdigest() == before
    assert sorted(p.name for p in Path(scratch).iterdir() if p.name != "wh") == ["offense_lake.parquet"]
