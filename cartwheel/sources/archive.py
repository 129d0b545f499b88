"""The JSON event archive and its compaction into the Parquet lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.time import utc_date
from cartwheel.schemas import INTERACTIONS
from cartwheel.sources.lake import overwrite_partitions, read_back
from cartwheel.streaming.topics import JSON_TIMESTAMP_FORMAT

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_date", T.DateType()),
])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive as written by the archiving jobs, committed files only."""
    return read_back(spark, archive, fmt="json", schema=ARCHIVE_SCHEMA, timestampFormat=JSON_TIMESTAMP_FORMAT)


def compact_archive(spark: SparkSession, archives: list[str], lake: str, dates: list | None = None) -> None:
    """Turn the JSON event archives into the date-partitioned Parquet lake.

    ``event_date`` is the UTC date of the event timestamp (NULL timestamps go
    to the NULL-date partition). Only the dates present in the compacted rows
    are replaced, so compacting a date again after new files arrived, or all
    dates twice, leaves every other date as it was. ``dates`` limits the run
    to some event dates.
    """
    events = None
    for path in archives:
        part = read_archive(spark, path)
        events = part if events is None else events.unionByName(part)
    rows = events.select(utc_date(F.col("timestamp")).alias("event_date"), *INTERACTIONS.fieldNames())
    if dates is not None:
        rows = rows.where(F.col("event_date").isin(list(dates)))
    overwrite_partitions(rows, lake, ["event_date"])
