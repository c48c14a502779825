"""Exact medians of groups of any size, without gathering a group in one task.

The range that holds a group's middle value is cut into bins, the values in each bin are counted,
and the bin with the middle becomes the new range. Once few values are left in it, they are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridematch.session import stored_table

BINS = 1024
SORTED = 100_000


def exact_medians(rows: DataFrame, keys: list[str], value: str, most: int = SORTED) -> DataFrame:
    """``keys``, count and median of the finite numbers in ``value``; for an even count the mean of the middle two.

    ``rows`` is read several times and should be stored. No task sorts more than ``most`` values of
    a group. Keys are not null.
    """
    values = rows.select(*keys, F.col(value).cast("double").alias("v")).filter("abs(v) < double('infinity')")
    sizes = values.groupBy(*keys).agg(F.count("*").alias("count"), F.min("v").alias("low"), F.max("v").alias("high"))
    # One row for each of the middle two, which are the same value in an odd group.
    middle = F.posexplode(F.array(F.expr("(count + 1) div 2"), F.expr("count div 2 + 1"))).alias("side", "place")
    wanted = stored_table(sizes.select("*", F.col("count").alias("left"), middle))
    group = [*keys, "side"]
    while not wanted.filter((F.col("left") > most) & (F.col("low") < F.col("high"))).isEmpty():
        near = values.join(wanted, keys).filter("v between low and high")
        share = F.when(F.col("high") > F.col("low"), (F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)).otherwise(0)
        bins = near.groupBy(*group, "count", "place", F.floor(share * BINS).alias("bin")).agg(F.count("*").alias("left"), F.min("v").alias("low"), F.max("v").alias("high"))
        up_to = F.sum("left").over(Window.partitionBy(*group).orderBy("bin"))
        holds = (F.col("before") < F.col("place")) & (F.col("place") <= F.col("before") + F.col("left"))
        wanted = stored_table(bins.withColumn("before", up_to - F.col("left")).filter(holds).withColumn(
            "place", F.col("place") - F.col("before")).select(*keys, "count", "low", "high", "place", "left", "side"))
    equal = wanted.filter("low = high").select(*group, "count", F.col("low").alias("v"))
    near = values.join(wanted.filter("low < high"), keys).filter("v between low and high")
    in_order = near.withColumn("at", F.row_number().over(Window.partitionBy(*group).orderBy("v"))).filter("at = place").select(*group, "count", "v")
    return equal.unionByName(in_order).groupBy(*keys, "count").agg(F.sum(F.col("v") / 2).alias("median"))
