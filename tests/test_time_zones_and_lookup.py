"""Hours, dates and lookups do not depend on the session's time zone."""

from ridematch.operators import dimensions, matching


def test_lookup_uses_each_parameter_and_utc_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("ride:1", 1777852800), ("ride:1", 1777939200), ("ride:2", 1777852800)]  # 2026-05-04, -05, -04, 00:00 UTC
        matches = spark.createDataFrame(rows, "trip_id string, s long").selectExpr("trip_id", "timestamp_seconds(s) ts", "s")
        found = lambda **k: [(r.trip_id, r.s) for r in matching.lookup_by_id_and_date(matches, **k).collect()]
        assert found(trip_id="ride:1") == [rows[1]]
        assert found(date="2026-05-05") == [rows[1]]
        assert found() == [rows[2]]
        assert found(trip_id="ride:1", date="2026-05-04") == [rows[0]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_renames_lose_all_outer_white_space(spark):
    zones = spark.createDataFrame([(1, "b", "old", "s", 0.0, 0.0)], "zone_id int, borough string, zone_name string, service_zone string, center_lon double, center_lat double")
    renames = spark.createDataFrame([(1, "\t New name\n ")], "zone_id int, new_name string")
    assert dimensions.rename_areas(zones, renames).first().zone_name == "New name"
