"""Builders for small message tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketlens.model import MESSAGE_SCHEMA

T0 = datetime(2026, 3, 2, 9, 0, 0)


def ticket(**fields) -> bytes:
    """A JSON ticket payload holding exactly the given members."""
    return json.dumps(fields, ensure_ascii=False).encode("utf-8")


def messages(spark: SparkSession, payloads: list, keys: list | None = None, partitions: list | None = None) -> DataFrame:
    """A message table: payload i at offset 100 + i, one second apart, partition 0 unless given."""
    rows = []
    for i, value in enumerate(payloads):
        key = keys[i] if keys else None
        part = partitions[i] if partitions else 0
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((key, value, "client_tickets", part, 100 + i, T0 + timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def rows_by(df: DataFrame, *keys: str) -> dict:
    """Collected rows as dicts keyed by the given columns."""
    out = {}
    for r in df.collect():
        d = r.asDict(recursive=True)
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
