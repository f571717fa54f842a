"""Streams (including a restart), approximate figures, identity clusters and the
category model, each against an exact or brute-force version."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

from pyspark.sql import functions as F

from starmart import runs
from starmart.plans import approximate as AP
from starmart.plans import models as MO
from starmart.sources.feeds import read_feeds, scan_source


def test_stream_daily_revenue_matches_batch(spark, sf_dir):
    streamed = {r.order_day: (r.lines, r.revenue)
                for r in runs.stream_daily_line_revenue(spark, sf_dir).collect()}
    f = read_feeds(spark, sf_dir, ["order_detail", "order_header"])
    orders = f["order_header"].select("sales_order_id", F.to_date("order_date").alias("d")).distinct()
    batch = f["order_detail"].join(orders, "sales_order_id").groupBy("d").agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(((F.col("unit_price") - F.col("unit_price_discount"))
                          * F.col("order_qty")).cast("decimal(18,2)")), F.lit(0)).alias("r"))
    assert streamed == {r.d: (r.n, r.r) for r in batch.collect()}


def test_stream_fact_load_matches_batch_load(spark, sf_dir, tmp_path):
    for feed in Path(sf_dir).iterdir():
        if feed.name != "order_detail.parquet":
            (tmp_path / feed.name).symlink_to(feed)
    # Made up for the test: each line comes again under its id with an unknown product, which is rejected.
    lines = scan_source(spark, sf_dir, "order_detail")
    lines.withColumn("product_id", F.lit(-1).cast("long")).filter("sales_order_detail_id is not null") \
        .unionByName(lines).coalesce(1).write.parquet(str(tmp_path / "order_detail.parquet"))
    streamed = runs.stream_fact_load(spark, str(tmp_path))
    batch = runs.load_fact_sales(spark, sf_dir)
    def per_id(df):
        return {r[0]: r[1] for r in df.filter("sales_order_detail_id is not null")
                .groupBy("sales_order_detail_id").count().collect()}

    # The stream loads one source row per id (joins may still multiply it, as in
    # the batch load); the batch load also loads every repeat of an id.
    s, b = per_id(streamed), per_id(batch)
    assert set(s) == set(b)
    assert all(s[k] <= b[k] for k in s)
    assert streamed.filter("sales_order_detail_id is null").count() == \
        batch.filter("sales_order_detail_id is null").count()


def test_approx_distinct_customers_within_bounds(spark, sf01_dir):
    headers = scan_source(spark, sf01_dir, "order_header")
    got = {(r.year, r.month): r.customers for r in
           AP.approx_distinct_customers_monthly(headers).collect()}
    exact = headers.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m")) \
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    for r in exact:
        if r.n < 1000:
            assert got[(r.y, r.m)] == r.n
        else:
            assert abs(got[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(spark, sf01_dir):
    headers = scan_source(spark, sf01_dir, "order_header")
    got = AP.approx_order_value_quantiles(headers).collect()
    values = {}
    for r in headers.dropDuplicates(["sales_order_id"]).select(
            F.year("order_date").alias("y"), "sub_total").collect():
        values.setdefault(r.y, []).append(r.sub_total)
    for r in got:
        v = sorted(values[r.year])
        n = len(v)
        target = math.ceil(r.q * n)
        lo = v[max(0, math.floor(target - 0.01 * n) - 1)]
        hi = v[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
        assert lo <= r.value_q <= hi


def test_heavy_hitters_exact(spark, sf01_dir):
    details = scan_source(spark, sf01_dir, "order_detail")
    n = details.count()
    got = {r.product_id: r.lines for r in AP.heavy_hitter_products(details).collect()}
    exact = {r.product_id: r["count"] for r in details.groupBy("product_id").count().collect()}
    assert got == {p: c for p, c in exact.items() if c >= 0.01 * n}


def test_identity_clusters_against_brute_force(spark, sf01_dir):
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in runs.customer_identity_clusters(spark, sf01_dir).collect()}
    rows = scan_source(spark, sf01_dir, "individual_customer").select(
        "customer_id", "email_address", "phone_number").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        find(("id", r.customer_id))
        keys = []
        if r.email_address is not None and r.email_address.strip():
            keys.append(("e", r.email_address.strip().lower()))
        digits = "".join(c for c in (r.phone_number or "") if c in "0123456789")
        if len(digits) >= 7:
            keys.append(("p", digits))
        for k in keys:
            a, b = find(("id", r.customer_id)), find(k)
            if a != b:
                parent[a] = b
    groups = {}
    for r in rows:
        groups.setdefault(find(("id", r.customer_id)), set()).add(r.customer_id)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    assert got == expected


def test_category_model_learns_from_names(spark):
    # Made-up products whose first name word names their subcategory; the given
    # tables' names carry no such signal.
    import random

    rng = random.Random(1)
    kinds = {1: "Helmet", 2: "Tire", 3: "Saddle", 4: "Chain"}
    products = [(i, f"{kinds[s]} {rng.choice(['Pro', 'Sport', 'Urban'])} {rng.randint(30, 60)}",
                 s) for i, s in ((i, rng.randint(1, 4)) for i in range(400))]
    df = spark.createDataFrame(products, "product_id bigint, name string, "
                                         "product_subcategory_id bigint")
    subs = spark.createDataFrame([(k, v + "s") for k, v in kinds.items()],
                                 "product_subcategory_id bigint, name string")
    assert MO.category_inference_holdout_accuracy(df, subs) > 0.95
    missing = spark.createDataFrame([(1000, "Chain Pro 44", None), (1001, "Tire Urban 50", 99)],
                                    "product_id bigint, name string, product_subcategory_id bigint")
    predicted = {r.product_id: r.predicted_subcategory_id for r in
                 MO.product_category_inference(df.unionByName(missing), subs).collect()}
    assert predicted == {1000: 4, 1001: 2}


def test_streams_read_a_feed_of_part_files(spark, sf_dir, tmp_path):
    for feed in ("order_detail", "order_header"):
        scan_source(spark, sf_dir, feed).repartition(3).write.parquet(str(tmp_path / f"{feed}.parquet"))
    one_file, parts = (sorted(map(tuple, runs.stream_daily_line_revenue(spark, d).collect()))
                       for d in (sf_dir, str(tmp_path)))
    assert one_file and parts == one_file
