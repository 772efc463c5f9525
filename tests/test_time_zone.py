"""Results do not depend on the session time zone: start times are zone-less."""

import pytest

from tunedeck import jobs

ZONE_SENSITIVE = [
    "build_songplay",
    "build_time",
    "daily_active_users",
    "weekly_active_users",
    "plays_by_hour_of_day",
    "trending_songs_week_over_week",
    "retention_cohorts",
    "late_event_report",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_zone(spark, small, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, small).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = getattr(jobs, name)(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(map(str, utc)) == sorted(map(str, la))
