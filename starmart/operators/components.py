"""Connected components of ids, linked to each other or through shared values.

The links are tables in the shared folder, written anew in each round, which keeps
the plans short and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_folder


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_folder(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_least_neighbour(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each id's neighbours to the least id among them and itself.

    With larger_only, neighbours on both sides count and the larger ones are linked
    anew; without it, only smaller neighbours and the id itself are.
    """
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every linked id points at one other id only, which itself points nowhere."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("end"))
    counts = ends.groupBy("end.id").agg(F.sum("end.out").alias("out"), F.max("end.in").alias("in"))
    return counts.where(F.col("out") + F.col("in") > 1).where("out > 0").isEmpty()


def linked_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in `links` (a, b); a component is named by its least id.

    Links are moved to ever smaller neighbours until every id points straight at the
    least one. Chains halve in each round, so the rounds grow with the logarithm of the
    longest. Links with a null end or of an id to itself add nothing but the id.
    """
    known = links.where("a is not null and b is not null")
    state = _stored(known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).where("id is not null").distinct()
    while not _settled(state):
        state = _stored(_to_least_neighbour(_to_least_neighbour(state, True), False))
    return ends.join(state, F.col("id") == F.col("a"), "left").select("id", F.coalesce("b", "id").alias("component"))


def connected_components(edges: DataFrame, id_col: str = "id", value_col: str = "value") -> DataFrame:
    """(id, component) of every id that has at least one value, in rows of (id, value).

    Each id is linked to the least id with the same value, never to all of them. Null
    values link nothing.
    """
    known = edges.select(F.col(id_col).alias("id"), F.col(value_col).alias("value")) \
        .where("id is not null and value is not null")
    least = known.groupBy("value").agg(F.min("id").alias("b"))
    return linked_components(known.join(least, "value").select(F.col("id").alias("a"), "b").distinct())
