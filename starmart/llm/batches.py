"""Running a function over the Arrow batches of a table while keeping its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.textbytes import Slice, slices


def add_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list],
                drop: tuple[str, ...] = ()) -> DataFrame:
    """`df` with the columns of `schema`, as `compute` returns them for each batch.

    Columns of `df` that have one of the new names are replaced; those in `drop`
    are left out of the result.
    """
    added = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added} | {name.lower() for name in drop}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *compute(batch)],
                                                 names=[*names, *added.names])

    return df.mapInArrow(run, T.StructType([*kept, *added]))


def by_slice(column: pa.Array, measure: Callable[[Slice], list[list]], types: list[pa.DataType]) -> list[pa.Array]:
    """Joins what `measure` returns for each slice of a text column: one value per text and column."""
    parts = [measure(part) for part in slices(column)]
    return [pa.concat_arrays([pa.array(p[i], t) for p in parts]) for i, t in enumerate(types)]


def keep_where(docs: DataFrame, text: str, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of `docs` that meet a condition on columns which `judge` adds; their own columns stay as they are."""
    others = [name for name in docs.columns if name != text]
    judged = judge(docs.select(text, F.struct(F.lit(0).alias("_"), *(F.col(f"`{n}`") for n in others)).alias("_others")))
    return judged.where(condition).select(
        *(F.col(text) if name == text else F.col("_others")[name].alias(name) for name in docs.columns))
