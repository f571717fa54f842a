"""Tax and freight of orders, spread over their lines so that they can be summed by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHARGES = {"tax_amt": "tax_share", "freight": "freight_share"}


def allocate_order_charges(fact: DataFrame) -> DataFrame:
    """The fact's rows with their shares of the order's charges, which add up to them exactly.

    A row weighs what it sold for, at least 0; if no row of an order weighs anything, all weigh
    the same. Each share is the charge up to this row, cut to four places, less that up to the
    row before. Amounts are whole numbers of cents and of ten-thousandths, so nothing is rounded.
    """
    order = Window.partitionBy("sales_order_id")
    in_order = order.orderBy("fact_sales_order_detail_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = F.greatest(F.coalesce(F.col("line_total"), F.lit(0)), F.lit(0)) * 100
    weighed = fact.withColumn("_cents", cents.cast("decimal(19,0)")).withColumn(
        "_weight", F.when(F.sum("_cents").over(order) > 0, F.col("_cents")).otherwise(1).cast("decimal(19,0)"))
    weighed = weighed.withColumns({
        "_all": F.sum("_weight").over(order).cast("decimal(19,0)"), "_so_far": F.sum("_weight").over(in_order).cast("decimal(19,0)")})

    def up_to(weight: Column, charge: str) -> Column:
        units = (F.col(charge) * 10_000).cast("decimal(19,0)")
        return F.call_function("div", units * weight, F.col("_all"))

    shares = {share: ((up_to(F.col("_so_far"), charge) - up_to(F.col("_so_far") - F.col("_weight"), charge)) / 10_000)
              .cast("decimal(19,4)") for charge, share in CHARGES.items()}
    due = F.col("line_total") + F.col("tax_share") + F.col("freight_share")
    return weighed.withColumns(shares).select(
        "fact_sales_order_detail_key", "sales_order_id", "sales_order_detail_id", "product_key", "line_total", *CHARGES.values(),
        due.cast("decimal(21,4)").alias("line_due"))


def wrong_sums(shares: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose shares do not add up to their charges."""
    sums = shares.groupBy("sales_order_id").agg(*(F.sum(share).alias(share) for share in CHARGES.values()))
    charges = fact.groupBy("sales_order_id").agg(*(F.max(charge).alias(charge) for charge in CHARGES))
    equal = [F.col(charge).eqNullSafe(F.col(share)) for charge, share in CHARGES.items()]
    return sums.join(charges, "sales_order_id").where(~(equal[0] & equal[1]))
