"""Messages written to a folder give the state stream each trip's final state."""

from __future__ import annotations

import glob
import os
import tempfile

from ridematch.operators.messages import decode_driver_events
from ridematch.plans import jobs


def test_published_events_lie_in_sending_order(spark, data_root):
    messages = jobs.publish_driver_events(spark, os.path.join(data_root, "sf0.001"))
    folder = max(glob.glob(os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "topics", "driver-locations-*")), key=os.path.getmtime)
    sent = {}
    for r in spark.read.parquet(folder).orderBy("partition", "offset").collect():
        sent.setdefault(r.key, []).append(r.value)
    want = {}
    for r in messages.orderBy("key", "seq").collect():
        want.setdefault(r.key, []).append(r.value)
    assert sent == want
