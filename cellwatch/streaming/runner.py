"""Stream sources, triggers and idempotent per-batch tables shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwatch.sources.tables import SCHEMAS

# Partition column naming the micro-batch that wrote a row of a per-batch table.
BATCH_COL = "batch"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one raw input table (Parquet files under ``path``, or one file) with its declared schema.

    New files dropped under ``path`` are picked up by later micro-batches; the
    order in which files arrive is free.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A stream watches a folder: a single file is streamed as the only match in its folder.
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def start(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; the default trigger drains what is there and stops."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_until_drained(writer, trigger: dict | None = None) -> None:
    """Start the stream and block until it stops, re-raising its failure if any."""
    query = start(writer, trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to their own folder, replacing it.

    A micro-batch that runs again after a failure writes the same folder again,
    so a replay never duplicates rows.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def table_exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_batches(spark: SparkSession, root: str, schema_ddl: str | None = None) -> DataFrame | None:
    """All batch folders under ``root`` as one table with a ``batch`` column, or None if none exist."""
    if not table_exists(spark, root):
        return None
    reader = spark.read
    if schema_ddl:
        reader = reader.schema(schema_ddl)
    return reader.parquet(root)
