"""Driver state transitions on hand-made event sequences."""

from __future__ import annotations

import datetime as dt

import pytest

from ridematch.operators import driver_state
from ridematch.schemas import DRIVER_EVENTS

T0 = dt.datetime(2026, 5, 4, 8, 0, 0)


def _events(spark, trips: dict[str, list[tuple[str, float]]]):
    rows = []
    offset = 0
    for trip, seq in trips.items():
        for i, (status, x) in enumerate(seq):
            rows.append((0, offset, T0 + dt.timedelta(seconds=i), trip, 1.0, 1.0, x, x, 9.0, 9.0, status))
            offset += 1
    return spark.createDataFrame(rows, DRIVER_EVENTS)


CASES = {
    "a": ([("New", 1.0)], (1.0, "New")),
    "b": ([("New", 1.0), ("In Progress", 2.0), ("Closed", 3.0)], (3.0, "Closed")),
    "c": ([("New", 1.0), ("In Progress", 2.0), ("Done", 3.0)], (2.0, "Done")),
    "d": ([("New", 1.0), ("Done", 2.0), ("In Progress", 3.0)], (3.0, "In Progress")),
    "e": ([("In Progress", 1.0)], None),
    "f": ([("In Progress", 1.0), ("New", 2.0)], (2.0, "New")),
    "g": ([("New", 1.0), ("In Progress", 2.0), ("New", 3.0)], (2.0, "In Progress")),
    "h": ([("New", 1.0), ("in progress", 4.0)], (4.0, "in progress")),
}


@pytest.fixture(scope="module")
def state(spark):
    ev = _events(spark, {k: v[0] for k, v in CASES.items()})
    return {r.trip_id: r for r in driver_state.rebuild_driver_state(ev).collect()}


@pytest.mark.parametrize("trip", sorted(CASES))
def test_final_state(state, trip):
    want = CASES[trip][1]
    if want is None:
        assert trip not in state
    else:
        assert (state[trip].cur_lon, state[trip].status) == want


def test_late_event_takes_its_place_by_time(spark):
    rows = [
        (0, 0, T0, "x", 1.0, 1.0, 1.0, 1.0, 9.0, 9.0, "New"),
        (0, 1, T0 + dt.timedelta(seconds=5), "x", 1.0, 1.0, 5.0, 5.0, 9.0, 9.0, "In Progress"),
        (0, 2, T0 + dt.timedelta(seconds=3), "x", 1.0, 1.0, 3.0, 3.0, 9.0, 9.0, "In Progress"),
    ]
    st = driver_state.rebuild_driver_state(spark.createDataFrame(rows, DRIVER_EVENTS)).collect()
    assert st[0].cur_lon == 5.0


def test_as_of_after_everything_equals_current(spark):
    ev = _events(spark, {k: v[0] for k, v in CASES.items()})
    later = driver_state.driver_state_as_of(ev, dt.datetime(2030, 1, 1))
    now = driver_state.rebuild_driver_state(ev)
    assert sorted(later.collect()) == sorted(now.collect())


def test_trajectory_is_opening_then_moves(spark):
    ev = _events(spark, {"d": CASES["d"][0]})
    (row,) = driver_state.driver_trajectories(ev).collect()
    assert [p.lon for p in row.points] == [1.0, 3.0]
    assert row.n_points == 2
