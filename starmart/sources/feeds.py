"""Reading source feeds and copying them into typed staging tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import STAGING_SCHEMAS

ALL_FEEDS = tuple(STAGING_SCHEMAS) + ("holiday_list", "detail_extract")


class SchemaMismatch(ValueError):
    """A feed does not have the number of columns its staging table expects."""


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read every row and column of one source feed (one Parquet table)."""
    return spark.read.parquet(feed_path(source_dir, name))


def scan_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The same from a table of a source database."""
    return spark.table(f"{database}.{name}")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if the path does not exist. Any other trouble with it is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_feeds(
    spark: SparkSession, source_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several feeds by name; the default is the nine staged feeds."""
    wanted = tuple(names) if names is not None else tuple(STAGING_SCHEMAS)
    return {n: scan_source(spark, source_dir, n) for n in wanted}


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by position to ``schema`` and cast each to its declared type.

    A different column count is an error, as a positional insert would be.
    Casts are ANSI casts, so a value that does not fit fails the job rather than
    being silently truncated.
    """
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}"
        )
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def stage_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    """Write one feed to its staging location with the fixed staging schema.

    No filter, deduplication or trimming happens: rows are copied unchanged.
    ``mode='overwrite'`` replaces the previous contents, ``'append'`` adds rows.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    conform_types(df, STAGING_SCHEMAS[name]).write.mode(mode).parquet(path)


def read_staged(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a staging table back with its fixed schema."""
    return spark.read.schema(STAGING_SCHEMAS[name]).parquet(path)


def scan_text_source(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", header: bool = True
) -> DataFrame:
    """Read delimited text files with a fixed schema, failing on malformed rows.

    For extracts that must be judged line by line, use
    :func:`starmart.sources.extract.parse_extract_lines` instead.
    """
    return spark.read.schema(schema).csv(path, sep=sep, header=header, mode="FAILFAST")
