"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import new_run_folder


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Writes `df` as a Parquet table of this run and reads it again, so that later steps do not compute it anew."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
