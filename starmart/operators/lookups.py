"""Key lookups against dimensions. Spark chooses each join from the sizes it measures at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_key(
    rows: DataFrame,
    dimension: DataFrame,
    row_column: str,
    natural_key: str,
    surrogate_key: str,
    required: bool,
) -> DataFrame:
    """Attach ``surrogate_key`` by matching ``row_column`` to the dimension's natural key.

    ``required=True`` is an inner join: a miss drops the row. Otherwise a miss
    gives a NULL key. Several dimension rows with one natural key multiply the row.
    NULL never matches.
    """
    side = dimension.select(
        F.col(natural_key).alias(f"_lk_{row_column}"), F.col(surrogate_key)
    ).filter(F.col(f"_lk_{row_column}").isNotNull())
    joined = rows.join(
        side, rows[row_column] == side[f"_lk_{row_column}"], "inner" if required else "left"
    )
    return joined.drop(f"_lk_{row_column}")


def new_rows_only(batch: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not yet in ``target``.

    Reads only the key column of the target, and of that only the range of the batch's
    keys: a small load of recent lines skips most of what is stored. A NULL key is never
    found, so such rows always count as new.
    """
    if target is None:
        return batch
    least, greatest = batch.agg(F.min(key), F.max(key)).first()
    if least is None:
        return batch
    return batch.join(target.select(key).filter(F.col(key).between(least, greatest)), key, "left_anti")
