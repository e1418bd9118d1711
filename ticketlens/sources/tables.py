"""Report sinks: Parquet tables and the one-document JSON summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.model import (
    ENRICHED_COLUMNS,
    ENRICHED_TABLE,
    SUMMARY_DOCUMENT,
    TEAM_STATS_TABLE,
    TYPE_STATS_TABLE,
    WORD_TABLE,
)


def table_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}.parquet"


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "overwrite") -> str:
    path = table_path(out_dir, name)
    df.write.mode(mode).parquet(path)
    return path


def write_enriched(enriched: DataFrame, out_dir: str) -> str:
    """Replace ``tickets_enriched`` with the nine enriched columns, unpartitioned."""
    return write_table(enriched.select(*ENRICHED_COLUMNS), out_dir, ENRICHED_TABLE)


def write_type_stats(type_stats: DataFrame, out_dir: str) -> str:
    return write_table(type_stats, out_dir, TYPE_STATS_TABLE)


def write_top_words(top: DataFrame, out_dir: str) -> str:
    return write_table(top, out_dir, WORD_TABLE)


def write_team_stats(team_stats: DataFrame, out_dir: str) -> str:
    return write_table(team_stats, out_dir, TEAM_STATS_TABLE)


def summary_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/{SUMMARY_DOCUMENT}.json"


def write_summary(summary: DataFrame, out_dir: str) -> str:
    """Replace ``insights_summary.json``: a JSON dataset holding the one summary document,
    keys in order, null fields kept, accented text unescaped (UTF-8)."""
    path = summary_path(out_dir)
    summary.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").option(
        "encoding", "UTF-8"
    ).json(path)
    return path


def read_summary(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(summary_path(out_dir))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and its files. Callers pass only folders that they wrote themselves."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
