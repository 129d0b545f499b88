"""Writing and reading back lake tables.

Writes replace what they own and nothing else: a whole table for
``overwrite_table``, or only the partitions present in the frame for
``overwrite_partitions`` (dynamic partition overwrite), so reruns and retries
of a daily load never double rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import run_folder

#: Whether Spark removes the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How much shuffled data adaptive execution gives to one task, and how much when a table is written.
TASK_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_SIZE = "16m"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables written inside are made by tasks of up to ``TASK_SIZE``, unless the session sets a size.

    Grouped rows take over ten times their shuffled size in memory, and with
    Spark's own size a task's memory would grow with the tables for longer.
    """
    unset = spark.conf.get(TASK_SIZE_CONF, None) is None
    if unset:
        spark.conf.set(TASK_SIZE_CONF, TASK_SIZE)
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(TASK_SIZE_CONF)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Tables written inside leave no shuffle files behind.

    Otherwise these stay on disk until the driver collects garbage, which may be
    after the last step of a long job.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    **options) -> None:
    """Replace the whole table at ``path``."""
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession), small_tasks(df.sparkSession):
        writer.save(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a folder of its own and read back, for steps that use it more than once."""
    path = run_folder(df.sparkSession, job)
    with shuffles_removed(df.sparkSession), small_tasks(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions that ``df`` has rows for; others are untouched."""
    (df.write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read a written table; with a schema, a table written from no rows reads as empty."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            return spark.createDataFrame([], schema)
    return reader.load(path)

