"""DuckDB statements of what some jobs return, keyed by job name.

Each statement reads the input tables as views named after them (driver_messages,
rider_messages, trip_lines, ways, ...) and returns the job's columns, so a job can be checked
against an independent engine. The statements live beside the operators they describe.
"""

from __future__ import annotations

from ridematch.operators import dimensions, driver_state, maps, matching, messages, routing, spatial
from ridematch.plans.jobs import ZONE_TRAVEL_TIMES_SQL

_EVENTS = messages.DECODED_DRIVER_EVENTS_SQL
_STATE = driver_state.driver_state_sql(_EVENTS)
_REQUESTS = messages.DECODED_REQUESTS_SQL
_ACTIVE = f"SELECT * FROM ({_STATE}) WHERE status NOT IN ('Closed', 'Done')"


def _matching(select: str, state: str = _STATE) -> str:
    return matching.matching_sql(_REQUESTS, state, select)


ORACLES: dict[str, str] = {
    "decode_driver_events": _EVENTS,
    "decode_requests": _REQUESTS,
    "message_rejects": messages.MESSAGE_REJECTS_SQL,
    "late_arrivals": messages.LATE_ARRIVALS_SQL,
    "open_trips": driver_state.open_trips_sql(_EVENTS),
    "close_trips": driver_state.close_trips_sql(_EVENTS),
    "track_positions": driver_state.track_positions_sql(_EVENTS),
    "driver_trajectories": driver_state.trajectories_sql(_EVENTS),
    "rebuild_driver_state": _STATE,
    "driver_state_as_of": driver_state.driver_state_sql(
        f"SELECT * FROM ({_EVENTS}) WHERE ts <= TIMESTAMPTZ '2026-05-04 18:00:00+00'"
    ),
    "directed_arcs": routing.DIRECTED_ARCS_SQL,
    "shortlist": spatial.shortlist_sql(_REQUESTS, _STATE),
    "snap_to_road": spatial.snap_sql(spatial.TRIP_ENDPOINTS_SQL, f"state AS ({_STATE}), requests AS ({_REQUESTS}),"),
    "leg_costs": _matching(matching.LEG_COSTS_SELECT),
    "detours": _matching(matching.DETOURS_SELECT),
    "match_rides": _matching(matching.MATCHES_SELECT),
    "match_rides_active_only": _matching(matching.MATCHES_SELECT, _ACTIVE),
    "unmatched_requests": _matching(matching.UNMATCHED_SELECT),
    "driver_load": _matching(matching.DRIVER_LOAD_SELECT),
    "hourly_match_summary": _matching(matching.HOURLY_SUMMARY_SELECT),
    "match_feed": _matching(matching.MATCH_FEED_SELECT),
    "lookup_by_id_and_date": _matching(matching.LOOKUP_NEWEST_SELECT),
    "zone_travel_times": ZONE_TRAVEL_TIMES_SQL,
    "rename_areas": dimensions.RENAMED_ZONES_SQL,
    "merge_extract_nodes": maps.MERGED_NODES_SQL,
    "merge_extract_ways": maps.MERGED_WAYS_SQL,
    "clip_map_nodes": maps.CLIPPED_NODES_SQL,
    "clip_map_ways": maps.CLIPPED_WAYS_SQL,
    "split_map_tiles": maps.MAP_TILES_SQL,
    "dangling_way_refs": maps.DANGLING_WAY_REFS_SQL,
}
