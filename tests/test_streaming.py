"""The streaming cell-week counter on files that land out of order. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from hotgrid.operators import hotspots
from hotgrid.streaming import alerts

SCHEMA = ("record_id bigint, date_occ string, time_occ string, area string, area_name string, crm_cd string, "
          "crm_cd_desc string, premis_desc string, lat string, lon string, ingested_at timestamp")


def _line(record_id, ingested_at, date_occ="01/02/2024 12:00:00 AM"):
    return (record_id, date_occ, "1200", "1", "A", "510", "X", "P", "34.105", "-118.205",
            datetime.datetime.fromisoformat(ingested_at + "+00:00"))


def test_an_alert_names_the_line_that_reaches_the_threshold(spark, scratch):
    # two days behind the newest file is still in time; the line of 2024-01-22 is late for its week
    files = [[_line(4, "2024-01-03T00:00:00"), _line(9, "2024-01-04T00:00:00")],
             [_line(2, "2024-01-06T00:00:00"), _line(1, "2024-01-05T00:00:00"), _line(3, "2024-01-05T00:00:00")],
             [_line(5, "2024-01-04T12:00:00"), _line(6, "2024-01-22T00:00:00", "01/01/2024 12:00:00 AM"), _line(7, "2024-02-20T00:00:00", "02/19/2024 12:00:00 AM")]]
    seen = []
    for rows in files:
        frame = spark.createDataFrame(rows, SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        alerts.start_hotspot_alerts(spark, f"{scratch}/landing", frame.schema, 3.5, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
        seen.append([(r.week_start.isoformat(), r.record_id) for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()])
    assert seen == [[], [("2024-01-01", 3)], [("2024-01-01", 3)]]


def test_a_repeated_batch_raises_its_alerts_once(spark, scratch):
    frame = spark.createDataFrame([_line(1, "2024-01-03T00:00:00"), _line(2, "2024-01-04T00:00:00")], SCHEMA)
    frame.coalesce(1).write.parquet(f"{scratch}/landing")
    # an attempt at the first batch that failed after its alerts were written
    spark.createDataFrame([(datetime.date(2024, 1, 1), 34.1, -118.21, 9, datetime.datetime(2024, 1, 3), 0, "a")],
                          alerts.ALERTS).write.parquet(f"{scratch}/alerts/alerts")
    alerts.start_hotspot_alerts(spark, f"{scratch}/landing", frame.schema, 2, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    assert [r.record_id for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()] == [2]
