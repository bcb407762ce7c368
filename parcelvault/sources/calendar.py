"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.functions.dates import calendar_columns, day_literal
from parcelvault.model.star import CALENDAR_END, CALENDAR_START


def calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, one row per day from ``start_date`` to ``end_date`` inclusive."""
    date_col = F.date_add(day_literal(start_date), F.col("id").cast("int"))
    # A single partition is enough, even for 10,000 years of dates.
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.withColumns(calendar_columns(date_col)).drop("id")
