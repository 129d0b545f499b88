"""The optional user list, read from a relational database in parallel ranges of user_id.

Spark splits ``[lower, upper]`` into ``partitions`` ranges and reads each in
its own task; the first and last ranges are open-ended, so rows outside the
bounds are still read once and none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import USERS


def scan_users(spark: SparkSession, url: str, table: str, lower: int, upper: int, partitions: int,
               properties: dict | None = None) -> DataFrame:
    users = spark.read.jdbc(url, table, column="user_id", lowerBound=lower, upperBound=upper,
                            numPartitions=partitions, properties=properties or {})
    return users.select(*[users[f.name].cast(f.dataType).alias(f.name) for f in USERS.fields])


def user_id_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """The smallest and largest user_id, from one pushed-down aggregate query."""
    query = f"(SELECT MIN(user_id) AS lo, MAX(user_id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
