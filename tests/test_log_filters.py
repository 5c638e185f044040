"""filter_log with parameters agrees with a brute-force filter of the same rows."""

from __future__ import annotations

import datetime
import re

import pytest

from hotgrid.plans import scoring, stages

VALID = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _valid_time(text):
    if text is None or not VALID.match(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _brute(rows, label, area, lo, hi, dates):
    times = [_valid_time(r.logged_at) for r in rows]
    valid = [t for t in times if t is not None]
    first, last = (min(valid).date(), max(valid).date()) if valid else (None, None)
    d1, d2 = dates if dates else (first, last)
    kept = []
    for r, t in zip(rows, times):
        if label is not None and r.prediction_label != label:
            continue
        if area is not None and (r.area_name or "") != area:
            continue
        if r.probability is None or not (lo <= r.probability <= hi):
            continue
        if first is not None and (t is None or not (d1 <= t.date() <= d2)):
            continue
        kept.append(r.entry_id)
    return sorted(kept)


@pytest.mark.parametrize("label,area,prob,dates", [
    (None, None, (0.0, 1.0), None),
    ("HOTSPOT", None, (0.5, 1.0), None),
    (None, "", (0.0, 1.0), None),
    ("NOT A HOTSPOT", "Bayview", (0.1, 0.4), (datetime.date(2025, 3, 1), datetime.date(2025, 6, 30))),
])
def test_filter_log_matches_brute_force(spark, odd_dir, label, area, prob, dates):
    rows = stages.prediction_log(spark, odd_dir).collect()
    got = scoring.filter_log(spark, odd_dir, label, area, prob, dates)
    assert sorted(r.entry_id for r in got.collect()) == _brute(rows, label, area, prob[0], prob[1], dates)
    times = [_valid_time(r.logged_at) for r in got.collect()]
    present = [t for t in times if t is not None]
    assert present == sorted(present, reverse=True)
    assert all(t is not None for t in times[:len(present)])
