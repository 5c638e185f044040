"""The CSV feed against Python's own CSV reader. The records are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest

from hotgrid.plans import incidents, reports
from hotgrid.sources.csv_feed import FEED_COLUMNS, read_csv_feed


def write(folder, files, end="\n"):
    os.makedirs(folder)
    for name, (header, rows) in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            csv.writer(out, lineterminator=end).writerows([header, *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_are_whole_and_numbered_without_gaps(spark, scratch, end):
    rng = random.Random(1)
    field = lambda: rng.choice(["plain", " blank ", "007", 'say "so"', "a,b", "two\nlines", "\n", '"', 'x"\n\n"y', "é日", "", "1\n2\n3" * 20])
    columns = ["Dr No", "AREA NAME", "lat"]
    files = {}
    for name, size in {"a.csv": 700, "b.csv": 3, "c.csv": 0, "d.csv": 90}.items():
        order = rng.sample(columns, 3)
        files[name] = ([*order, "other"], [[field() for _ in range(4)] for _ in range(size)])
    write(f"{scratch}/feed", files, end)
    expected = [tuple(row[header.index(c)] or None for c in columns) for header, rows in files.values() for row in rows]
    for size in (700, 134_217_728):  # many small pieces, and one for each file
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = read_csv_feed(spark, f"{scratch}/feed", ["dr_no", "area_name", "lat"]).orderBy("record_id").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [r.record_id for r in got] == list(range(len(expected)))
        assert [tuple(r)[1:] for r in got] == expected


def test_missing_column_is_named(spark, scratch):
    write(f"{scratch}/feed", {"a.csv": (["x"], [["1"]])})
    with pytest.raises(ValueError, match="lat"):
        read_csv_feed(spark, f"{scratch}/feed", ["x", "lat"])


def test_loaded_feed_serves_the_other_jobs(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/incident_reports.parquet").orderBy("record_id")
    rows = [[r[c] for c in FEED_COLUMNS] for r in raw.collect()]
    write(f"{scratch}/feed", {"1.csv": (FEED_COLUMNS, rows[:100]), "2.csv": (FEED_COLUMNS, rows[100:])})
    loaded = incidents.load_csv_feed_job(spark, f"{scratch}/feed", f"{scratch}/out")
    assert [list(r)[1:] for r in loaded.orderBy("record_id").collect()] == [[v or None for v in row] for row in rows]
    (run,) = os.listdir(f"{scratch}/out")
    for job in (incidents.clean_incidents_job, reports.first_per_cell_week):
        again, before = (job(spark, folder).drop("record_id") for folder in (f"{scratch}/out/{run}", odd_dir))
        assert again.exceptAll(before).count() == 0 and before.exceptAll(again).count() == 0
