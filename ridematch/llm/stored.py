"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ridematch.session import checkpoint_dir, shuffles_freed


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet beside the session's checkpoints and read it back, which cuts its lineage."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
