"""Decoding and encoding of the ';'-separated driver and request topic messages.

A message is identified by (topic, partition, offset); a topic dump may hold the same message
twice, which counts once. Malformed messages are never dropped silently: they go to a rejects
output with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.functions.parsing import (
    field,
    first_problem,
    nonzero,
    number_text,
    parse_finite,
    split_fields,
    value_problem,
)

MESSAGE_KEY = ["topic", "partition", "offset"]

DRIVER_FIELDS = 8
REQUEST_FIELDS = 6

EVENT_COLUMNS = [
    "partition", "offset", "ts", "trip_id",
    "start_lon", "start_lat", "cur_lon", "cur_lat", "end_lon", "end_lat", "status",
]
EVENT_ORDER = ["ts", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); twice-dumped copies are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def _once_per_message(classified: DataFrame) -> DataFrame:
    """Collapse twice-dumped copies after decoding.

    Filters on ``reason`` placed above this aggregation stay there, so the optimiser does not
    inline the number parsing into a pushed-down predicate.
    """
    return classified.dropDuplicates(MESSAGE_KEY)


def _reason(n_fields: int, needed_problems: F.Column) -> F.Column:
    """First failing test: field count, empty trip id, then the numbers the message needs."""
    return (
        F.when(F.col("n") != n_fields, F.lit("field_count"))
        .when(F.col("trip_id") == "", F.lit("empty_id"))
        .otherwise(needed_problems)
    )


def classify_driver_messages(messages: DataFrame) -> DataFrame:
    """Distinct driver messages with their decoded fields and a ``reason`` (NULL when valid)."""
    return _once_per_message(classify_driver_messages_stream(messages))


def classify_driver_messages_stream(messages: DataFrame) -> DataFrame:
    """Driver messages with decoded fields and a ``reason``, row by row (no deduplication).

    Usable on a stream: consumers that fold events by order key are unaffected by copies.
    """
    fields = split_fields(F.col("value"), ";")
    df = messages.select(*MESSAGE_KEY, "value", F.col("timestamp").alias("ts"), fields.alias("f"))
    f = F.col("f")
    # Parse each number once; the checks below refer to the parsed columns.
    parsed = df.select(
        *MESSAGE_KEY, "value", "ts", F.size(f).alias("n"), field(f, 0).alias("trip_id"),
        *[parse_finite(field(f, i)).alias(f"v{i}") for i in range(1, 7)],
        field(f, 7).alias("status"),
    )
    v = [None] + [F.col(f"v{i}") for i in range(1, 7)]
    status = F.col("status")
    all_six = first_problem([value_problem(v[i]) for i in range(1, 7)])
    position = first_problem([value_problem(v[i]) for i in (3, 4)])
    needed = F.when(status == "New", all_six).when(status == "Done", F.lit(None)).otherwise(position)
    names = [None, "start_lon", "start_lat", "cur_lon", "cur_lat", "end_lon", "end_lat"]
    return parsed.select(
        *MESSAGE_KEY, "value", "ts", "trip_id",
        *[nonzero(v[i]).alias(names[i]) for i in range(1, 7)],
        "status",
        _reason(DRIVER_FIELDS, needed).alias("reason"),
    )


def decode_driver_events(messages: DataFrame) -> DataFrame:
    """Typed driver events, one per valid distinct message (retried sends keep their own offset)."""
    return classify_driver_messages(messages).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def classify_request_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Request messages with decoded fields and a ``reason`` (NULL when valid)."""
    fields = split_fields(F.col("value"), ";")
    df = messages.select(*MESSAGE_KEY, "value", F.col("timestamp").alias("ts"), fields.alias("f"))
    f = F.col("f")
    parsed = df.select(
        *MESSAGE_KEY, "value", "ts", F.size(f).alias("n"), field(f, 0).alias("trip_id"),
        *[parse_finite(field(f, i)).alias(f"v{i}") for i in range(1, 5)],
    )
    v = [None] + [F.col(f"v{i}") for i in range(1, 5)]
    needed = first_problem([value_problem(v[i]) for i in range(1, 5)])
    names = [None, "start_lon", "start_lat", "end_lon", "end_lat"]
    out = parsed.select(
        *MESSAGE_KEY, "value", "ts", "trip_id",
        *[nonzero(v[i]).alias(names[i]) for i in range(1, 5)],
        _reason(REQUEST_FIELDS, needed).alias("reason"),
    )
    return _once_per_message(out) if dedupe else out


def decode_requests(messages: DataFrame) -> DataFrame:
    """One ride request per trip id: the earliest valid message by (timestamp, partition, offset).

    Retried sends and twice-dumped rows collapse in one partial aggregation on trip id, so a
    hot id is combined map-side before the shuffle.
    """
    decoded = classify_request_messages(messages, dedupe=False)
    order = F.when(F.col("reason").isNull(), F.struct("ts", "partition", "offset"))
    payload = F.struct("ts", "start_lon", "start_lat", "end_lon", "end_lat")
    first = decoded.groupBy("trip_id").agg(F.min_by(payload, order).alias("r")).filter(F.col("r").isNotNull())
    return first.select("trip_id", "r.ts", "r.start_lon", "r.start_lat", "r.end_lon", "r.end_lat")


def message_rejects(driver_messages: DataFrame, rider_messages: DataFrame) -> DataFrame:
    """Every malformed message of both topics, once, with the first test it fails."""
    cols = ["topic", "partition", "offset", "value", "reason"]
    drivers = classify_driver_messages(driver_messages).filter(F.col("reason").isNotNull()).select(*cols)
    riders = classify_request_messages(rider_messages).filter(F.col("reason").isNotNull()).select(*cols)
    return drivers.unionByName(riders)


def driver_message_value() -> F.Column:
    """The 8-field ';' driver message of an event row; NULL numbers become empty fields."""
    return F.concat_ws(
        ";",
        F.coalesce(F.col("trip_id"), F.lit("")),
        *[number_text(F.col(c)) for c in ("start_lon", "start_lat", "cur_lon", "cur_lat", "end_lon", "end_lat")],
        F.coalesce(F.col("status"), F.lit("")),
    )


def request_message_value(status: str = "In Progress") -> F.Column:
    """The 6-field ';' request message of a request row."""
    return F.concat_ws(
        ";",
        F.col("trip_id"),
        *[number_text(F.col(c)) for c in ("start_lon", "start_lat", "end_lon", "end_lat")],
        F.lit(status),
    )


def encode_driver_events(events: DataFrame) -> DataFrame:
    """Decoded driver events back to keyed 8-field messages, keyed by partition and offset."""
    return events.select("partition", "offset", F.col("trip_id").alias("key"), driver_message_value().alias("value"))


def encode_requests(requests: DataFrame, status: str = "In Progress") -> DataFrame:
    """Ride requests to keyed 6-field messages."""
    return requests.select(F.col("trip_id").alias("key"), request_message_value(status).alias("value"))


def late_arrivals(*topics: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Messages whose partition already held a later-stamped message at a smaller offset.

    prior_max is a running maximum over offsets. Instead of one ordered window per topic
    partition (a single task per partition), offsets are cut into blocks: a window inside each
    block plus a small prefix maximum over the per-block maxima, so the work spreads over
    many tasks however large a partition grows.
    """
    msgs = None
    for t in topics:
        part = t.select(*MESSAGE_KEY, F.col("timestamp").alias("ts"))
        msgs = part if msgs is None else msgs.unionByName(part)
    msgs = msgs.groupBy(*MESSAGE_KEY).agg(F.max("ts").alias("ts"))
    msgs = msgs.withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))

    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    msgs = msgs.withColumn("block_prior", F.max("ts").over(in_block))

    blocks = msgs.groupBy("topic", "partition", "block").agg(F.max("ts").alias("block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before_block", F.max("block_max").over(earlier)).drop("block_max")

    joined = msgs.join(blocks, ["topic", "partition", "block"], "left")
    prior = F.greatest(F.col("block_prior"), F.col("before_block"))
    return (
        joined.withColumn("prior_max", prior)
        .filter(F.col("ts") < F.col("prior_max"))
        .select(
            *MESSAGE_KEY,
            "ts",
            "prior_max",
            (F.unix_micros("prior_max") - F.unix_micros("ts")).alias("lag_us"),
        )
    )


# --- DuckDB statements of the same results, for testing against an independent engine -----

# A field that is a finite decimal number (spaces around allowed), else NULL; {f} is the field.
_SQL_NUMBER = (
    "CASE WHEN regexp_full_match({f}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND isfinite(TRY_CAST(trim({f}) AS DOUBLE)) THEN TRY_CAST(trim({f}) AS DOUBLE) END"
)


def _sql_numbers(count: int) -> str:
    return ",\n    ".join(_SQL_NUMBER.format(f=f"f[{i + 1}]") + f" AS v{i}" for i in range(1, count + 1))


DRIVER_MESSAGES_CLASSIFIED_SQL = f"""
SELECT topic, "partition", "offset", value, ts, n, f[1] AS trip_id, f[8] AS status,
    v1, v2, v3, v4, v5, v6,
    CASE
      WHEN n <> 8 THEN 'field_count'
      WHEN f[1] = '' THEN 'empty_id'
      WHEN f[8] = 'Done' THEN NULL
      WHEN f[8] = 'New' AND (v1 IS NULL OR v2 IS NULL OR v3 IS NULL OR v4 IS NULL OR v5 IS NULL OR v6 IS NULL)
        THEN 'bad_number'
      WHEN f[8] = 'New' AND (v1 = 0 OR v2 = 0 OR v3 = 0 OR v4 = 0 OR v5 = 0 OR v6 = 0) THEN 'zero_number'
      WHEN f[8] <> 'New' AND (v3 IS NULL OR v4 IS NULL) THEN 'bad_number'
      WHEN f[8] <> 'New' AND (v3 = 0 OR v4 = 0) THEN 'zero_number'
    END AS reason
FROM (
  SELECT topic, "partition", "offset", value, ts, f, len(f) AS n,
    {_sql_numbers(6)}
  FROM (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
      "timestamp" AS ts, string_split(value, ';') AS f
    FROM driver_messages
  )
)
"""

DECODED_DRIVER_EVENTS_SQL = f"""
SELECT "partition", "offset", ts, trip_id,
  nullif(v1, 0) AS start_lon, nullif(v2, 0) AS start_lat, nullif(v3, 0) AS cur_lon,
  nullif(v4, 0) AS cur_lat, nullif(v5, 0) AS end_lon, nullif(v6, 0) AS end_lat, status
FROM ({DRIVER_MESSAGES_CLASSIFIED_SQL}) WHERE reason IS NULL
"""

REQUEST_MESSAGES_CLASSIFIED_SQL = f"""
SELECT topic, "partition", "offset", value, ts, n, f[1] AS trip_id, v1, v2, v3, v4,
    CASE
      WHEN n <> 6 THEN 'field_count'
      WHEN f[1] = '' THEN 'empty_id'
      WHEN v1 IS NULL OR v2 IS NULL OR v3 IS NULL OR v4 IS NULL THEN 'bad_number'
      WHEN v1 = 0 OR v2 = 0 OR v3 = 0 OR v4 = 0 THEN 'zero_number'
    END AS reason
FROM (
  SELECT topic, "partition", "offset", value, ts, f, len(f) AS n,
    {_sql_numbers(4)}
  FROM (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
      "timestamp" AS ts, string_split(value, ';') AS f
    FROM rider_messages
  )
)
"""

DECODED_REQUESTS_SQL = f"""
SELECT trip_id, ts, v1 AS start_lon, v2 AS start_lat, v3 AS end_lon, v4 AS end_lat
FROM ({REQUEST_MESSAGES_CLASSIFIED_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts, "partition", "offset") = 1
"""

MESSAGE_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", value, reason FROM ({DRIVER_MESSAGES_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", value, reason FROM ({REQUEST_MESSAGES_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_SQL = """
SELECT topic, "partition", "offset", ts, prior_max, (epoch_us(prior_max) - epoch_us(ts)) AS lag_us
FROM (
  SELECT topic, "partition", "offset", ts,
    max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS ts
    FROM (SELECT * FROM driver_messages UNION ALL SELECT * FROM rider_messages)
  )
)
WHERE ts < prior_max
"""
