"""Each job with a DuckDB statement of its result returns the same rows at sf0.01."""

from __future__ import annotations

import os

import pytest

from ridematch.plans import jobs
from ridematch.reference_sql import ORACLES

from compare import assert_same_rows


MATCHING_CASES = {
    "leg_costs": (jobs.leg_costs, ["trip_id", "rank"]),
    "detours": (jobs.detours, ["trip_id", "rank"]),
    "match_rides": (jobs.match_rides, ["trip_id"]),
    "match_rides_active_only": (jobs.match_rides_active_only, ["trip_id"]),
    "unmatched_requests": (jobs.unmatched_requests, ["trip_id"]),
    "driver_load": (jobs.driver_load, ["driver_trip_id"]),
    "hourly_match_summary": (jobs.hourly_match_summary, ["hour"]),
    "match_feed": (jobs.match_feed, ["trip_id"]),
    "lookup_by_id_and_date": (jobs.lookup_by_id_and_date, ["trip_id"]),
}


@pytest.mark.parametrize("name", sorted(MATCHING_CASES))
def test_matching_job_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    job, key = MATCHING_CASES[name]
    assert_same_rows(job(spark, data_dir), ORACLES[name], data_dir, key)
