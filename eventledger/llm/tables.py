"""Reading the corpus tables, and cutting long jobs at tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventledger.session import scratch_path, ship_package


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``{folder}/{name}.parquet``; Python workers of the session can import this package afterwards."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder that executors and the driver share."""
    return scratch_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back, so that lost executors never repeat earlier steps."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
