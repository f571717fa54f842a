"""Operators: ordered keys, ranks, running sums, upserts and connected components."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.checks import profile_columns
from starmart.operators.components import connected_components
from starmart.operators.ordering import add_rank, add_row_number, add_running_sum, assign_surrogate_keys
from starmart.operators.upsert import UpsertConflict, upsert_changes, upsert_scd1

SCHEMA = "id bigint, name string, score int"


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@settings(max_examples=5, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(-50, 50)),
                  st.one_of(st.none(), st.sampled_from(["a", "b", "é", "Z", ""])),
                  st.integers(0, 3)),
        min_size=0, max_size=40,
    ),
    parts=st.integers(1, 7),
)
def test_row_number_equals_sorted_position(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    keyed = assign_surrogate_keys(df, "k", "id", start=10).collect()
    expected = sorted(rows, key=_sort_key)
    assert sorted(r.k for r in keyed) == list(range(11, 11 + len(rows)))
    by_key = [(r.id, r.name, r.score) for r in sorted(keyed, key=lambda r: r.k)]
    assert [_sort_key(t) for t in by_key] == [_sort_key(t) for t in expected]


def test_keys_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 10_000), f"n{rng.randint(0, 9)}", rng.randint(0, 5)) for _ in range(2000)]
    rows += [(None, "x", 1), (None, None, None), (rows[0][0], rows[0][1], rows[0][2])]
    outs = []
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        keyed = assign_surrogate_keys(df, "k", "id").collect()
        outs.append([(r.id, r.name, r.score) for r in sorted(keyed, key=lambda r: r.k)])
    assert outs[0] == outs[1] == outs[2]


def test_rank_and_running_sum_match_brute_force(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 30) for _ in range(300)] + [None]
    df = spark.createDataFrame(list(enumerate(values)), "pid bigint, v int").repartition(4)
    ranked = {r.pid: r.rank for r in add_rank(df, "v", "rank", descending=True).collect()}
    for pid, v in enumerate(values):
        if v is not None:
            assert ranked[pid] == 1 + sum(1 for w in values if w is not None and w > v)
    running = add_running_sum(
        df.filter("v is not null"), [F.col("v").desc(), F.col("pid").asc()], "v", "run",
        bucket_on=-F.col("v"),
    ).collect()
    order = sorted(((v, pid) for pid, v in enumerate(values) if v is not None),
                   key=lambda t: (-t[0], t[1]))
    total, expected = 0, {}
    for v, pid in order:
        total += v
        expected[pid] = total
    assert {r.pid: r.run for r in running} == expected


def test_row_number_requires_bucket_for_expressions(spark):
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError):
        add_row_number(df, [F.col("v").desc()], "k")


# ---------------------------------------------------------------- upsert contract

TERRITORY = "territory_id bigint, territory_name string"


def _dim(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_sequence(spark):
    first = upsert_scd1(None, spark.createDataFrame([(10, "A"), (20, "B")], TERRITORY),
                        "territory_id", "territory_key")
    assert _dim(first) == [(1, 10, "A"), (2, 20, "B")]
    second = upsert_scd1(first, spark.createDataFrame([(20, None), (5, "C")], TERRITORY),
                         "territory_id", "territory_key")
    assert _dim(second) == [(1, 10, "A"), (2, 20, None), (3, 5, "C")]


def test_upsert_fails_on_several_matches(spark):
    target = upsert_scd1(None, spark.createDataFrame([(10, "A")], TERRITORY),
                         "territory_id", "territory_key")
    source = spark.createDataFrame([(10, "X"), (10, "X")], TERRITORY)
    with pytest.raises(UpsertConflict):
        upsert_scd1(target, source, "territory_id", "territory_key")


def test_upsert_inserts_repeated_new_keys_and_null_keys(spark):
    target = upsert_scd1(None, spark.createDataFrame([(10, "A")], TERRITORY),
                         "territory_id", "territory_key")
    source = spark.createDataFrame([(30, "N"), (30, "N"), (None, "Z")], TERRITORY)
    out = _dim(upsert_scd1(target, source, "territory_id", "territory_key"))
    assert out == [(1, 10, "A"), (2, 30, "N"), (3, 30, "N"), (4, None, "Z")]
    again = _dim(upsert_scd1(
        upsert_scd1(target, source.filter("territory_id is null"), "territory_id",
                    "territory_key"),
        source.filter("territory_id is null"), "territory_id", "territory_key"))
    assert again == [(1, 10, "A"), (2, None, "Z"), (3, None, "Z")]


def test_upsert_changes_counts(spark):
    target = upsert_scd1(None, spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], TERRITORY),
                         "territory_id", "territory_key")
    source = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d"), (4, "d")], TERRITORY)
    row = upsert_changes(target, source, "territory_id", ["territory_name"]).first()
    assert tuple(row) == (2, 1, 2, 0)


# ---------------------------------------------------------------- components

def test_components_against_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(0, 60), f"v{rng.randint(0, 45)}") for _ in range(80)]
    edges += [(100 + i, "chain" + str(i // 2)) for i in range(12)]  # a long path
    edges += [(200, None)]
    got = {r.id: r.component for r in
           connected_components(spark.createDataFrame(edges, "id bigint, value string")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, v in edges:
        if v is None:
            continue
        a, b = find(("id", i)), find(("v", v))
        if a != b:
            parent[a] = b
    groups = {}
    for i, v in edges:
        if v is not None:
            groups.setdefault(find(("id", i)), set()).add(i)
    for members in groups.values():
        for i in members:
            assert got[i] == min(members)
    assert 200 not in got


def test_columns_are_profiled_one_at_a_time(spark, capsys):
    rows = [(1, " a"), (1, "a"), (None, "  "), (2, None), (2, "a")]
    profile = profile_columns(spark.createDataFrame(rows, "id long, name string"), "things")
    assert [tuple(r) for r in profile.orderBy("column_name").collect()] == [
        ("things", "id", 5, 1, 2, None, None, None, None), ("things", "name", 5, 1, 3, 1, 1, 2, 2)]
    empty = profile_columns(spark.createDataFrame([], "name string"), "nothing")
    assert [tuple(r) for r in empty.collect()] == [("nothing", "name", 0, 0, 0, 0, None, None, 0)]
    capsys.readouterr()
    profile.explain()
    assert "Expand" not in capsys.readouterr().out  # which would copy each row for each column
