"""Predictive analytics on the sales data with Spark MLlib.

Features are built with DataFrame aggregations; models are MLlib estimators
that train across the cluster. Nothing is collected to the driver except model
coefficients and small lookups (category names).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import line_amount_2dp
from starmart.operators.best_matches import best_matches
from starmart.operators.ordering import add_row_number
from starmart.plans.customers import customer_lines
from starmart.plans.star import Star

SEED = 7


# ------------------------------------------------------------------ segments

def customer_segments_kmeans(star: Star, k: int = 5) -> DataFrame:
    """Behavioural segments from recency, frequency, value and category mix.

    Category shares are pivoted on the category names, a small bounded list.
    """
    lines = customer_lines(star).join(
        star.dim_product.select("product_key", "category_name"), "product_key"
    )
    last_day = lines.agg(F.max("order_day")).scalar()
    base = lines.groupBy("customer_id").agg(
        F.datediff(last_day, F.max("order_day")).cast("double").alias("recency_days"),
        F.count_distinct("sales_order_id").cast("double").alias("frequency"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("double").alias("monetary"),
    )
    categories = sorted(
        r[0] for r in star.dim_product.select("category_name").distinct().collect()
    )
    mix = lines.groupBy("customer_id").pivot("category_name", categories).agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("double")
    ).na.fill(0.0)
    share_cols = [f"_share_{i}" for i in range(len(categories))]
    total = sum((F.col(f"`{c}`") for c in categories), F.lit(0.0))
    mix = mix.select(
        "customer_id",
        *[F.when(total != 0, F.col(f"`{c}`") / total).otherwise(0.0).alias(s)
          for c, s in zip(categories, share_cols)],
    )
    # Iterative training reads its input many times: store it once.
    features = base.join(mix, "customer_id").na.fill(0.0).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "monetary", *share_cols],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=SEED),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int").alias("segment"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").alias("monetary"),
    )


# ------------------------------------------------------------------ demand

def monthly_units(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Units per product and order month, every month from the product's first
    sale to the last month of history filled (0 when nothing sold)."""
    orders = headers.select("sales_order_id", F.trunc("order_date", "month").alias("month")).distinct()
    sold = details.join(orders, "sales_order_id").groupBy("product_id", "month").agg(
        F.coalesce(F.sum("order_qty"), F.lit(0)).cast("double").alias("units")
    )
    last = sold.agg(F.max("month")).scalar()
    spans = sold.groupBy("product_id").agg(F.min("month").alias("_first"))
    grid = spans.select(
        "product_id",
        F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month"),
    )
    return grid.join(sold, ["product_id", "month"], "left").na.fill(0.0, ["units"])


def product_demand_forecast(details: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units per product for the next calendar quarter, from a
    least-squares linear trend over each product's monthly history.

    The fit is closed-form from grouped sums, so each product costs one
    aggregation row; forecasts are floored at zero.
    """
    history = monthly_units(details, headers).join(
        products.select("product_id").distinct(), "product_id", "left_semi"
    )
    origin = history.agg(F.min("month")).scalar()
    last = history.agg(F.max("month")).scalar()
    t = F.months_between("month", origin).cast("double")
    sums = history.groupBy("product_id").agg(
        F.count("*").cast("double").alias("n"),
        F.sum(t).alias("st"), F.sum("units").alias("sy"),
        F.sum(t * F.col("units")).alias("sty"), F.sum(t * t).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom
                   ).otherwise(0.0)
    fitted = sums.select("product_id", slope.alias("slope"),
                         ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"))
    quarter_start = F.trunc(F.add_months(last, 3), "quarter")
    months = F.array(*[F.add_months(quarter_start, i) for i in range(3)])
    out = fitted.select("product_id", "slope", "intercept",
                        F.explode(months).alias("forecast_month"))
    step = F.months_between("forecast_month", origin).cast("double")
    return out.select(
        "product_id", "forecast_month",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * step).alias("forecast_units"),
        F.col("slope").alias("trend_per_month"),
    )


# ------------------------------------------------------------------ recommendations

def _dense_index(ids: DataFrame, column: str, name: str) -> DataFrame:
    """Dense 0-based int index for the distinct values of ``column``."""
    distinct = ids.select(column).filter(F.col(column).isNotNull()).distinct()
    return add_row_number(distinct, [column], name, start=-1).withColumn(
        name, F.col(name).cast("int")
    )


def product_recommendations(
    details: DataFrame, headers: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS on purchase counts.

    With many products, a customer is scored against those near to their taste only, which misses a few of the top ones.
    """
    orders = headers.select("sales_order_id", "customer_id").distinct()
    bought = details.join(orders, "sales_order_id").join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    ).join(products.select("product_id").distinct(), "product_id", "left_semi")
    counts = bought.groupBy("customer_id", "product_id").agg(
        F.count("*").cast("float").alias("purchases")
    )
    users = _dense_index(counts, "customer_id", "_user")
    items = _dense_index(counts, "product_id", "_item")
    ratings = counts.join(users, "customer_id").join(items, "product_id").checkpoint()
    als = ALS(userCol="_user", itemCol="_item", ratingCol="purchases", implicitPrefs=True,
              rank=10, maxIter=10, regParam=0.1, alpha=10.0, seed=SEED,
              coldStartStrategy="drop")
    model = als.fit(ratings)
    recs = best_matches(model.userFactors, model.itemFactors, k).select(
        F.col("id").alias("_user"), F.posexplode("matches").alias("_pos", "_rec")
    )
    return recs.join(users, "_user").join(
        items, recs["_rec.item"] == items["_item"]
    ).select(
        "customer_id", (F.col("_pos") + 1).cast("int").alias("rank"), "product_id",
        F.col("_rec.score").cast("double").alias("score"),
    )


# ------------------------------------------------------------------ churn

CHURN_DAYS = 180


def _customer_features(lines: DataFrame, as_of) -> DataFrame:
    past = lines.filter(F.col("order_day") <= as_of)
    return past.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("order_day")).cast("double").alias("recency_days"),
        F.count_distinct("sales_order_id").cast("double").alias("frequency"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("double").alias("monetary"),
        F.datediff(as_of, F.min("order_day")).cast("double").alias("tenure_days"),
        F.count_distinct(F.when(F.col("order_day") > F.date_sub(F.lit(as_of), 90),
                                F.col("sales_order_id"))).cast("double").alias("recent_orders"),
    )


def customer_churn_prediction(
    details: DataFrame, headers: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Probability that a customer places no order in the next 180 days.

    Trained on history up to 180 days before the last order day (label: no
    order in the following 180 days), then applied to features as of the last day.
    """
    orders = headers.select("sales_order_id", "customer_id",
                            F.to_date("order_date").alias("order_day")).distinct()
    amounts = details.groupBy("sales_order_id").agg(
        F.sum(line_amount_2dp("unit_price", "unit_price_discount", "order_qty")).alias("_amount")
    )
    lines = orders.join(customers.select("customer_id").distinct(), "customer_id", "left_semi") \
        .join(amounts, "sales_order_id", "left")
    has_address = addresses.select("customer_id").distinct().withColumn("has_address", F.lit(1.0))
    last_day = lines.agg(F.max("order_day")).scalar()
    cutoff = F.date_sub(last_day, CHURN_DAYS)
    train = _customer_features(lines, cutoff)
    future = lines.filter((F.col("order_day") > cutoff) & (F.col("order_day") <= last_day)) \
        .select("customer_id").distinct().withColumn("_active", F.lit(1))
    train = train.join(future, "customer_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    )
    score = _customer_features(lines, last_day)
    feature_cols = ["recency_days", "frequency", "monetary", "tenure_days", "recent_orders",
                    "has_address"]
    train = train.join(has_address, "customer_id", "left").na.fill(0.0, ["has_address"]).checkpoint()
    score = score.join(has_address, "customer_id", "left").na.fill(0.0, ["has_address"])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
    )


# ------------------------------------------------------------------ categories

def _name_pipeline(label_col: str) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_name", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 14),
        IDF(inputCol="_tf", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol=label_col, modelType="multinomial",
                   smoothing=1.0),
    ])


def labelled_products(products: DataFrame, subcategories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products with a known subcategory (with a dense label) and the label lookup."""
    known = subcategories.select("product_subcategory_id", F.col("name").alias("_sub_name"))
    labels = _dense_index(known, "product_subcategory_id", "_label").join(
        known, "product_subcategory_id"
    ).withColumn("_label", F.col("_label").cast("double"))
    named = products.select("product_id", "name", "product_subcategory_id").withColumn(
        "_name", F.coalesce(F.col("name"), F.lit(""))
    )
    return named.join(labels, "product_subcategory_id"), labels


def product_category_inference(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Predicted subcategory for products whose subcategory is missing or unknown,
    from a naive Bayes model over the words of the names of the other products."""
    train, labels = labelled_products(products, subcategories)
    train = train.checkpoint()
    unlabelled = products.select("product_id", "name", "product_subcategory_id").join(
        labels.select("product_subcategory_id"), "product_subcategory_id", "left_anti"
    ).withColumn("_name", F.coalesce(F.col("name"), F.lit("")))
    model = _name_pipeline("_label").fit(train)
    predicted = model.transform(unlabelled)
    lookup = F.broadcast(labels.select(
        F.col("_label").alias("prediction"),
        F.col("product_subcategory_id").alias("predicted_subcategory_id"),
        F.col("_sub_name").alias("predicted_subcategory_name"),
    ))
    return predicted.join(lookup, "prediction").select(
        "product_id", F.col("name").alias("product_name"), "predicted_subcategory_id",
        "predicted_subcategory_name",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def category_inference_holdout_accuracy(
    products: DataFrame, subcategories: DataFrame, test_fraction: float = 0.25
) -> float:
    """Share of held-out labelled products whose subcategory the model predicts."""
    labelled, _ = labelled_products(products, subcategories)
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed=SEED)
    model = _name_pipeline("_label").fit(train)
    scored = model.transform(test)
    return scored.agg(F.avg((F.col("prediction") == F.col("_label")).cast("double"))).first()[0]
