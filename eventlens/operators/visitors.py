"""Active visitors from stored hourly summaries.

A summary holds, for one tenant and hour, the number of events and a HyperLogLog sketch of its
visitors. Sketches of several hours merge into one of all their visitors, each counted once, so
any range of days is answered without reading events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 registers: a standard error of 0.8% and at most 16 KB a sketch
SUMMARY = "batch string, tenant_id string, hour timestamp, events bigint, visitors binary, day date"


def add_visitor_hours(accepted: DataFrame, store: str, batch: str) -> None:
    """Append the summaries of a batch of accepted events to the store.

    Late events of an earlier hour only add a further summary for it. A batch that is added
    again under its name, as after a stop, counts once.
    """
    hours = accepted.groupBy("tenant_id", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("anonymous_id", PRECISION).alias("visitors"))
    hours = hours.select(F.lit(batch).alias("batch"), "tenant_id", "hour", "events", "visitors", F.to_date("hour").alias("day"))
    hours.write.mode("append").partitionBy("day").parquet(store)


def active_visitors(spark: SparkSession, store: str) -> DataFrame:
    """Per tenant and day with events: their number, and about how many visitors came on that day and in the 7 and 28 days up to it.

    Estimates have a standard error of 0.8%. Visitors without an id are not counted.
    """
    summaries = spark.read.schema(SUMMARY).parquet(store).dropDuplicates(["batch", "tenant_id", "hour"])
    days = summaries.groupBy("tenant_id", "day").agg(F.sum("events").alias("events"), F.hll_union_agg("visitors").alias("visitors"))
    by_day = Window.partitionBy("tenant_id").orderBy(F.unix_date("day"))
    upto = lambda n: F.hll_sketch_estimate(F.hll_union_agg("visitors").over(by_day.rangeBetween(1 - n, 0)))
    return days.select("tenant_id", "day", "events", F.hll_sketch_estimate("visitors").alias("visitors_1d"), upto(7).alias("visitors_7d"), upto(28).alias("visitors_28d"))
