"""Hour labels, times of day and time bounds do not depend on the session time zone."""

from __future__ import annotations

import pytest

from bookdepth import jobs
from helpers import assert_frames_equal

QUERIES = {
    "late_event_report": ["symbol", "hour"],
    "history_stats": ["symbol", "hour"],
    "history_folder_mismatch": ["symbol", "window_start", "dt_hour"],
    "gauge": ["symbol", "window_start"],
    "viewer_load": ["symbol", "hour"],
    "sample_latest": ["client_id", "tick"],
    "approx_distinct_levels": ["symbol", "hour"],
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_another_session_time_zone(spark, data_root, name):
    root = f"{data_root}/sf0.01"
    utc = getattr(jobs, name)(spark, root).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = getattr(jobs, name)(spark, root).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if "tick" in other.columns:
        other["tick"] = other["tick"].dt.tz_localize("America/New_York").dt.tz_convert("UTC").dt.tz_localize(None) \
            if other["tick"].dt.tz is None else other["tick"]
    assert_frames_equal(other, utc, QUERIES[name])
