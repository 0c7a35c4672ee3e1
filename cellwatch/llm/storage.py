"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage beyond the stored files, so a lost executor never
    sends the job back to the start, several readers don't repeat the work, and
    the optimiser knows the table's real size.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables that a job needs only until its result is stored."""

    def __init__(self) -> None:
        self.made: list[tuple[SparkSession, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        spark, path = df.sparkSession, run_folder(df.sparkSession, name)
        self.made.append((spark, path))
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the tables stored through this object."""
        for spark, path in self.made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.made.clear()


def sent_if_small(df: DataFrame, rows: int = 4_000_000) -> DataFrame:
    """A stored table of a few numbers per row, marked to be sent to all executors if it has few enough rows.

    A larger one is left to Spark, which then shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= rows else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
