"""Ride matching on Spark: trip cleaning, driver state, road routing and rider-driver matching.

Every job is a plain function from DataFrames to a DataFrame, so the same code serves batch
runs over landed tables and Structured Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
