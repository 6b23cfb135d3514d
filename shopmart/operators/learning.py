"""Learned views of customers and demand: churn risk, value clusters, forecasts.

Features are aggregates computed by Spark (one partial aggregate per
customer or per category-week), and the models are Spark ML estimators that
train on the executors, so neither customers nor orders pass through the
driver.  Fixed seeds make every run give the same output.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shopmart.session import reliable_checkpoint

SEED = 42
# Training reads the customers in parts of about this many, at least in the
# smallest number of parts.  Neither depends on the session's shuffle
# partitions, so the same customers give the same model.
CUSTOMERS_PER_PART = 250_000
FEWEST_PARTS = 16


def training_parts(stg_customers: DataFrame) -> int:
    return max(FEWEST_PARTS, -(-stg_customers.count() // CUSTOMERS_PER_PART))


# Customer features --------------------------------------------------------------

CHURN_FEATURES = [
    "recency_days",
    "tenure_days",
    "orders",
    "completed_orders",
    "cancelled_orders",
    "returned_orders",
    "orders_last_90",
    "orders_last_180",
    "orders_last_365",
    "active_months",
    "completed_value",
    "avg_order_value",
    "avg_gap_days",
    "signup_age_days",
]


def customer_features(
    stg_customers: DataFrame, enriched: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Per known customer with an order dated before ``cutoff``: behaviour up to the cutoff.

    Only orders dated before the cutoff are read, so no feature sees the
    period a label describes.
    """
    c = F.col
    cut = F.lit(cutoff)
    before = enriched.where(c("customer_id").isNotNull() & (c("order_date") < cut))
    days_before = F.datediff(cut, c("order_date"))
    feats = before.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(c("is_completed")).alias("completed_orders"),
        F.count_if(c("order_status") == "cancelled").alias("cancelled_orders"),
        F.count_if(c("order_status") == "returned").alias("returned_orders"),
        F.count_if(days_before <= 90).alias("orders_last_90"),
        F.count_if(days_before <= 180).alias("orders_last_180"),
        F.count_if(days_before <= 365).alias("orders_last_365"),
        F.count_distinct(F.trunc("order_date", "month")).alias("active_months"),
        F.sum(F.when(c("is_completed"), c("net_total")).otherwise(F.lit(0))).cast("double").alias("completed_value"),
    )
    signup = stg_customers.select("customer_id", "customer_created_at")
    return (
        feats.join(signup, "customer_id")
        .withColumn("recency_days", F.datediff(cut, c("last_order")).cast("double"))
        .withColumn("tenure_days", F.datediff(cut, c("first_order")).cast("double"))
        .withColumn("avg_order_value", c("completed_value") / c("orders"))
        .withColumn(
            "avg_gap_days",
            F.when(c("orders") > 1, c("tenure_days") - c("recency_days")).otherwise(c("tenure_days"))
            / F.greatest(c("orders") - 1, F.lit(1)),
        )
        .withColumn(
            "signup_age_days",
            F.coalesce(F.datediff(cut, c("customer_created_at")).cast("double"), c("tenure_days")),
        )
        .select("customer_id", *[c(f).cast("double").alias(f) for f in CHURN_FEATURES])
    )


def churn_labels(enriched: DataFrame, cutoff: dt.date, horizon_days: int = 180) -> DataFrame:
    """1 for customers with no order in [cutoff, cutoff + horizon), else 0 (buyers only)."""
    c = F.col
    cut = F.lit(cutoff)
    window_end = F.date_add(cut, horizon_days)
    buyers = (
        enriched.where(
            c("customer_id").isNotNull() & (c("order_date") >= cut) & (c("order_date") < window_end)
        )
        .select("customer_id")
        .distinct()
        .withColumn("__bought", F.lit(True))
    )
    return buyers


def customer_churn_model(
    stg_customers: DataFrame,
    enriched: DataFrame,
    cutoff: dt.date,
    horizon_days: int = 180,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Chance that each eligible customer places no order in the horizon after ``cutoff``.

    Eligible customers have an order dated before the cutoff.  Customers
    whose id is divisible by ``holdout_modulus`` form the holdout and are
    never trained on; the model is a gradient-boosted tree ensemble, scored
    for every eligible customer.  Orders of ids missing from the customer
    table make no eligible customer.
    """
    c = F.col
    feats = customer_features(stg_customers, enriched, cutoff)
    bought = churn_labels(enriched, cutoff, horizon_days)
    # Stored once: the model reads the features to train and again to score.
    data = reliable_checkpoint(
        feats.join(bought, "customer_id", "left")
        .withColumn("label", F.when(c("__bought"), F.lit(0)).otherwise(F.lit(1)).cast("int"))
        .withColumn("in_holdout", (c("customer_id") % holdout_modulus) == 0)
        .drop("__bought")
        .repartition(training_parts(stg_customers), "customer_id")
        .sortWithinPartitions("customer_id")
    )
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=40,
        maxDepth=3,
        stepSize=0.1,
        subsamplingRate=1.0,
        seed=SEED,
    )
    train = data.where(~c("in_holdout")).withColumn("label", c("label").cast("double"))
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(data.withColumn("label", c("label").cast("double")))
    return scored.select(
        "customer_id",
        c("label").cast("int").alias("label"),
        "in_holdout",
        vector_to_array(c("probability"))[1].cast("double").alias("churn_probability"),
    )


def area_under_roc(scored: DataFrame, score: str = "churn_probability", label: str = "label") -> DataFrame:
    """One-row area under the ROC curve, from rank sums (ties share ranks).

    Ranks come from one ordered window over the distinct scores, which are
    bounded by the number of scored rows; per-score counts are aggregated
    first.
    """
    c = F.col
    by_score = scored.groupBy(score).agg(
        F.count_if(c(label) == 1).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    ordered = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("below", F.coalesce(F.sum("n").over(ordered), F.lit(0)))
    ranked = ranked.withColumn("avg_rank", c("below") + (c("n") + 1) / 2.0)
    return ranked.agg(
        ((F.sum(c("pos") * c("avg_rank")) - F.sum("pos") * (F.sum("pos") + 1) / 2.0)
         / (F.sum("pos") * (F.sum("n") - F.sum("pos")))).alias("auc")
    )


# Spend forecast -----------------------------------------------------------------

SPEND_WINDOWS = (90, 180, 360, 720)
SPEND_FEATURES = [
    *[f"spent_{days}" for days in SPEND_WINDOWS], "spent_ever", "avg_order", "rate", "usual_180", "usual_360", "recent_rate", "recent_order",
]


def spend_features(stg_customers: DataFrame, enriched: DataFrame, at: dt.date, horizon_days: int) -> DataFrame:
    """Per known customer with an order before ``at``: spend and pace up to then, and ``spent_after`` in the horizon.

    ``usual`` is what the recent orders would bring at the customer's average
    value, which a single large order moves less than it moves the spend.
    """
    c = F.col
    days_before = F.datediff(F.lit(at), c("order_date"))
    past = days_before > 0
    spent = F.when(c("is_completed"), c("net_total")).otherwise(F.lit(0))

    def total(when: Column) -> Column:
        return F.sum(F.when(when, spent).otherwise(F.lit(0)))

    sums = enriched.where(c("customer_id").isNotNull() & (days_before > -horizon_days)).groupBy("customer_id").agg(
        total(~past).cast("decimal(30,2)").alias("spent_after"),
        *[total(past & (days_before <= days)).cast("double").alias(f"spent_{days}") for days in SPEND_WINDOWS],
        total(past).cast("double").alias("spent_ever"),
        *[F.count_if(past & (days_before <= days)).alias(f"orders_{days}") for days in (180, 360)],
        F.count_if(past).alias("orders"),
        F.min(F.when(past, days_before)).alias("since_last"),
        F.max(F.when(past, days_before)).alias("since_first"),
    )
    return (
        sums.where("orders > 0")
        .join(stg_customers.select("customer_id"), "customer_id", "left_semi")
        .withColumn("avg_order", c("spent_ever") / c("orders"))
        .withColumn("rate", c("spent_ever") / F.greatest("since_first", F.lit(horizon_days)) * horizon_days)
        .withColumn("usual_180", c("orders_180") * c("avg_order"))
        .withColumn("usual_360", c("orders_360") * c("avg_order"))
        .withColumn("recent_rate", F.exp(-c("since_last") / 90) * c("rate"))
        .withColumn("recent_order", F.exp(-c("since_last") / 180) * c("avg_order"))
        .select("customer_id", "spent_after", *SPEND_FEATURES)
    )


def customer_spend_forecast(
    stg_customers: DataFrame, enriched: DataFrame, cutoff: dt.date, horizon_days: int = 180
) -> DataFrame:
    """What each customer with an order before ``cutoff`` will spend in the horizon after it, and did spend.

    A ridge regression learns from one horizon earlier: behaviour up to then
    against the spend from then to the cutoff.  Orders dated from the cutoff
    on only fill ``actual_spend``.  If no customer had ordered one horizon
    earlier, the forecast is the spend since then.
    """
    c = F.col
    parts = training_parts(stg_customers)

    def observed(at: dt.date) -> DataFrame:
        found = spend_features(stg_customers, enriched, at, horizon_days)
        return reliable_checkpoint(found.repartition(parts, "customer_id").sortWithinPartitions("customer_id"))

    past, present = observed(cutoff - dt.timedelta(days=horizon_days)), observed(cutoff)
    if past.isEmpty():
        forecast = present.withColumn("prediction", c("spent_ever"))
    else:
        assembler = VectorAssembler(inputCols=SPEND_FEATURES, outputCol="features")
        ridge = LinearRegression(labelCol="spent_after", regParam=10.0, solver="normal")
        forecast = Pipeline(stages=[assembler, ridge]).fit(past).transform(present)
    return forecast.select(
        "customer_id",
        F.greatest(c("prediction"), F.lit(0.0)).alias("forecast_spend"),
        c("spent_after").alias("actual_spend"),
    )


# Value clusters ---------------------------------------------------------------

def rfm(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days since last order), frequency (orders) and spend (completed net) per customer."""
    c = F.col
    return (
        enriched.where(c("customer_id").isNotNull() & c("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
            F.count(F.lit(1)).cast("double").alias("frequency"),
            F.sum(F.when(c("is_completed"), c("net_total")).otherwise(F.lit(0))).cast("double").alias("monetary"),
        )
    )


def customer_value_clusters(enriched: DataFrame, as_of: dt.date, k: int = 4) -> DataFrame:
    """K-means clusters over log-scaled, standardized recency, frequency and spend.

    Clusters are numbered by value: ``value_rank`` 1 is the cluster with the
    highest mean spend.  Customers without dated orders are not clustered.
    """
    c = F.col
    # Stored once: the clustering reads the features to fit and again to assign.
    base = reliable_checkpoint(rfm(enriched, as_of))
    logged = base.select(
        "*",
        F.log1p(F.greatest(c("recency_days"), F.lit(0.0))).alias("l_recency"),
        F.log1p("frequency").alias("l_frequency"),
        F.log1p(F.greatest(c("monetary"), F.lit(0.0))).alias("l_monetary"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["l_recency", "l_frequency", "l_monetary"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50),
        ]
    )
    clustered = pipeline.fit(logged).transform(logged)
    means = clustered.groupBy("cluster").agg(F.avg("monetary").alias("__mean_spend"))
    ranks = means.select(
        "cluster",
        F.row_number().over(Window.orderBy(F.desc("__mean_spend"), "cluster")).cast("int").alias("value_rank"),
    )
    return clustered.join(F.broadcast(ranks), "cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", "value_rank"
    )


# Demand forecast ----------------------------------------------------------------

def weekly_category_units(
    stg_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """Units per product category and order week (Monday), over lines of dated orders.

    Lines meet their orders by order id, which no order can make hot, and are
    summed per product and week before products join, so a best-selling
    product is one row a week by then.  Every order status counts, as in the
    product dimension.
    """
    c = F.col
    lines = stg_order_items.where(c("product_id").isNotNull()).select("order_id", "product_id", "quantity")
    orders = stg_orders.where(c("order_date").isNotNull()).select(
        "order_id", F.date_trunc("week", c("order_date")).cast("date").alias("week_start")
    )
    products = stg_products.select("product_id", "category")
    sold = lines.join(orders, "order_id").groupBy("product_id", "week_start").agg(F.sum("quantity").alias("units"))
    return (
        sold.join(products, "product_id")
        .groupBy("category", "week_start")
        .agg(F.sum("units").cast("double").alias("units"))
    )


# Weeks of data that weigh as much as the assumption of a flat series.
RIDGE_WEEKS = 10.0

_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("forecast_units", T.DoubleType()),
        T.StructField("history_weeks", T.IntegerType()),
    ]
)


def _fit_and_forecast(horizon: int, last_week: dt.date, seasonal_terms: int):
    """Per-category model: trend plus yearly harmonics, held back by a ridge penalty.

    The penalty fades with the length of the series, so a short one stays
    close to its mean and a long one follows trend and season.
    """

    def design(t: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(t), t / 52.0]
        for h in range(1, seasonal_terms + 1):
            cols += [np.sin(2 * np.pi * h * t / 52.18), np.cos(2 * np.pi * h * t / 52.18)]
        return np.column_stack(cols)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        category = pdf["category"].iloc[0]
        pdf = pdf.sort_values("week_start")
        first = pdf["week_start"].iloc[0]
        span = (last_week - first).days // 7 + 1
        series = np.zeros(span)
        idx = ((pd.to_datetime(pdf["week_start"]) - pd.Timestamp(first)).dt.days // 7).to_numpy()
        series[idx] = pdf["units"].to_numpy()
        t = np.arange(span, dtype=float)
        future_t = np.arange(span, span + horizon, dtype=float)
        terms = design(t)
        penalty = RIDGE_WEEKS * np.diag([0.0] + [1.0] * (terms.shape[1] - 1))
        coef = np.linalg.solve(terms.T @ terms + penalty, terms.T @ series)
        forecast = design(future_t) @ coef
        weeks = [last_week + dt.timedelta(weeks=int(i)) for i in range(1, horizon + 1)]
        return pd.DataFrame(
            {
                "category": category,
                "week_start": weeks,
                "forecast_units": np.maximum(forecast, 0.0),
                "history_weeks": span,
            }
        )

    return fit


def category_demand_forecast(
    weekly: DataFrame, last_week: dt.date | None = None, horizon: int = 12, seasonal_terms: int = 2
) -> DataFrame:
    """Forecast units per category for the ``horizon`` weeks after ``last_week``.

    Without ``last_week`` the forecast starts after the last week that any
    category has units in; no week is left out of the history.

    Each category's weekly series (one row per week, a size set by the
    calendar) is fitted in its own group by least squares on a linear trend
    and yearly harmonics; missing weeks count as zero.
    """
    if last_week is None:
        last_week = weekly.agg(F.max("week_start")).first()[0] or dt.date.min
    history = weekly.where(F.col("week_start") <= F.lit(last_week))
    fit = _fit_and_forecast(horizon, last_week, seasonal_terms)
    return history.groupBy("category").applyInPandas(fit, schema=_FORECAST_SCHEMA)
