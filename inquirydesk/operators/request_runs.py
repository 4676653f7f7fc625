"""Runs of requests that follow each other closely, for keys that may have very many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def request_runs(requests: DataFrame, days: int) -> DataFrame:
    """One row per run of requests for a brand's territory with at most ``days`` x 24 hours between two.

    ``requests`` has brand_name, territory_key, received_utc and broker_brand.  Requests within a stretch of that
    length can't be in different runs, so each stretch is summed up first, before any shuffle; runs are then
    found among the few stretches of a key, not among its requests.
    """
    key, gap = ["brand_name", "territory_key"], days * 24 * 3600
    at = F.unix_timestamp("received_utc")
    stretch = F.floor(at / (gap + 1)).alias("stretch")
    sums = requests.groupBy(*key, stretch, "broker_brand").agg(F.count("*").alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))

    stretches = sums.groupBy(*key, "stretch").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    order = Window.partitionBy(*key).orderBy("stretch")
    begins = F.when(F.col("from") - F.lag("to").over(order) <= gap, 0).otherwise(1)
    numbered = stretches.withColumn("begins", begins).select(*key, "stretch", F.sum("begins").over(order).alias("run"))

    runs = sums.join(numbered, [*key, "stretch"]).groupBy(*key, "run").agg(
        F.timestamp_seconds(F.min("first")).alias("first_utc"), F.timestamp_seconds(F.max("last")).alias("last_utc"), F.sum("n").alias("requests"),
        F.count_distinct("broker_brand").alias("brokers"), F.min(F.struct("first", "broker_brand"))["broker_brand"].alias("first_broker"))
    return runs.select(*key, "first_utc", "last_utc", "requests", "brokers", "first_broker", (F.col("brokers") > 1).alias("contested"))
