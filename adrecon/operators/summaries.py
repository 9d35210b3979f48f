"""Distinct placements of any date range from small daily summaries.

A day's summary of a site holds its number of delivery rows and a HyperLogLog
sketch of its placements.  Sketches of several days merge without counting a
placement twice, so a range is answered from its days' summaries alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

# 2**12 registers: a standard error of about 1.6 percent.
SKETCH_BITS = 12

SUMMARIES = StructType(
    [
        StructField("date", DateType()),
        StructField("site", StringType()),
        StructField("rows", LongType()),
        StructField("placements", BinaryType()),
    ]
)


def summarise_days(delivery: DataFrame) -> DataFrame:
    """One summary per day and site."""
    return delivery.groupBy("date", "site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("placement_id", F.lit(SKETCH_BITS)).alias("placements"),
    )


def distinct_placements(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows and estimated distinct placements per site for each distinct range
    of ``ranges`` (from_date, to_date; both inclusive).  Ranges are spelled out
    by day, so they meet the summaries in an equi-join."""
    days = ranges.select("from_date", "to_date").distinct().filter(F.col("from_date") <= F.col("to_date"))
    days = days.withColumn("date", F.explode(F.sequence("from_date", "to_date")))
    merged = summaries.join(days, "date").groupBy("from_date", "to_date", "site").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("placements").alias("placements")
    )
    return merged.withColumn("placements_est", F.hll_sketch_estimate("placements")).drop("placements")
