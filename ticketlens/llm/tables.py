"""Reading the text tables, and parking intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.session import run_dir

#: Bytes that part words; `bytes.split()` parts at exactly these.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def parked(df: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and read back from the shared folder: a lost executor then costs a
    reread, and the planner knows the table's true size."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
