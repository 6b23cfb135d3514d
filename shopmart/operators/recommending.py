"""Products that customers are likely to buy next, learned from past purchases.

A product's score for a customer is the logarithm of its number of buyers plus
a weighted affinity.  The affinity comes from factors that alternating least
squares learns from who bought what.  How much it should weigh depends on the
shop: several weights are tried on the last weeks before the cutoff, and the
one that would have met most customers' next purchases is taken.

Products stand in blocks by number of buyers.  Every customer meets the block of
the most popular ones first, and a later block only if something in it could
still beat the products found there.  So few pairs are scored, none that counts
is missed, and neither table has to fit into one task.
"""

from __future__ import annotations

import datetime as dt
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.transforms import column_values
from shopmart.session import reliable_checkpoint

# Products in one block, and customers that meet it in one group.
BLOCK = 2048
PART = 32768
# Scored at a time within a group.
CHUNK = 256
FACTORS = 8
# Purchased pairs in one block of the factorisation, which has ten blocks at least.
PAIRS = 2_000_000
WEIGHTS = (0.0, 0.5, 2.0, 8.0)
TRIAL_DAYS = 90
SEED = 42


def _vectors(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["features"]).to_numpy().astype(float).reshape(len(table), -1)


def _best(products: pa.Table, customers: pa.Table, count: int) -> pa.Table:
    """Each customer's best ``count`` products of a block that score above ``floor``, without those already bought."""
    products = products.sort_by("place")
    ids, items, popular = products["product_id"].to_numpy(), _vectors(products), products["popular"].to_numpy()
    users = _vectors(customers) * customers["weight"].to_numpy()[:, None]
    floor = customers["floor"].to_numpy()
    # Places in a block have no gaps.
    owner = pc.list_parent_indices(customers["bought"]).to_numpy()
    bought = pc.list_flatten(customers["bought"]).to_numpy() - products["place"][0].as_py()
    sizes, found, costs = np.zeros(len(users), int), [], []
    for start in range(0, len(users), CHUNK):
        scores = users[start : start + CHUNK] @ items.T + popular
        own = slice(*np.searchsorted(owner, [start, start + CHUNK]))
        scores[owner[own] - start, bought[own]] = -inf
        rows = np.flatnonzero(scores.max(axis=1) > floor[start : start + CHUNK])
        scores, least = scores[rows], floor[start + rows, None]
        if len(ids) > count:
            least = np.where(least < (last := np.partition(scores, -count, axis=1)[:, [-count]]), np.nextafter(last, -inf), least)
        row, column = np.nonzero(scores > least)
        cost = -scores[row, column]
        order = np.lexsort((column, cost, row))
        # Equal scores can give more than asked for.
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < count]
        sizes[start + rows] = np.bincount(row[order], minlength=len(rows))
        found.append(ids[column[order]])
        costs.append(cost[order])
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    lists = {"costs": np.concatenate(costs), "products": np.concatenate(found)}
    return customers.select(["customer_id", "weight"]).append_column(
        "costs", pa.ListArray.from_arrays(ends, pa.array(lists["costs"]))
    ).append_column("products", pa.ListArray.from_arrays(ends, pa.array(lists["products"])))


def _ranked(history: DataFrame, weights: tuple[float, ...], count: int, wanted: DataFrame | None = None) -> DataFrame:
    """(customer_id, weight, position, product_id, score) learned from ``history`` (customer_id, product_id, n).

    Only customers in ``wanted`` get rows, if it is given.
    """
    # The factorisation takes 32-bit ids only, so customers and products are numbered.
    places = reliable_checkpoint(
        column_values(history, "product_id").select("product_id", F.log("n_records").alias("popular"), (F.col("position") - 1).alias("place"))
    )
    numbers = reliable_checkpoint(column_values(history, "customer_id").select("customer_id", F.col("position").alias("number")))
    placed = history.join(places.select("product_id", "place"), "product_id")
    split = max(10, ceil(history.count() / PAIRS))
    als = ALS(
        userCol="number", itemCol="place", ratingCol="n", implicitPrefs=True, rank=FACTORS, seed=SEED,
        numUserBlocks=split, numItemBlocks=split,
    )
    model = als.fit(placed.join(numbers, "customer_id").select("number", "place", "n"))

    block = F.floor(F.col("place") / BLOCK).cast("int").alias("block")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)).alias("length")
    products = reliable_checkpoint(places.join(model.itemFactors.withColumnRenamed("id", "place"), "place").select("*", block, length))
    if wanted is not None:
        numbers = numbers.join(wanted, "customer_id", "left_semi")
    customers = reliable_checkpoint(
        numbers.join(model.userFactors.withColumnRenamed("id", "number"), "number").select("customer_id", "features", length)
    )
    part = F.pmod(F.xxhash64("customer_id"), F.lit(max(1, ceil(customers.count() * len(weights) / PART)))).cast("int")
    customers = customers.withColumn("part", part)
    bought = placed.groupBy("customer_id", block).agg(F.collect_list("place").alias("bought"))

    def best(meetings: DataFrame) -> DataFrame:
        """The best products of each meeting of a customer and a block."""
        # Renamed, since both sides of the cogroup stem from the same tables.
        keys = (F.col(name).alias(name) for name in ("block", "part"))
        sides = products.join(meetings.select("block", "part").distinct(), "block").select(*keys, "place", "product_id", "popular", "features")
        return sides.groupBy("block", "part").cogroup(
            meetings.join(bought, ["customer_id", "block"], "left").groupBy("block", "part")
        ).applyInArrow(
            lambda p, c: _best(p, c, count), "customer_id long, weight double, costs array<double>, products array<long>"
        )

    weight = F.explode(F.array(*map(F.lit, weights))).alias("weight")
    found = best(customers.select("customer_id", "features", "part", weight, F.lit(-inf).alias("floor"), F.lit(0).alias("block")))
    later = products.where(F.col("block") > 0).groupBy("block").agg(F.max("popular").alias("peak"), F.max("length").alias("reach"))
    if not later.isEmpty():
        found = reliable_checkpoint(found)
        floor = F.when(F.size("costs") == count, -F.element_at("costs", -1)).otherwise(-inf).alias("floor")
        # No product of a block scores more than this; the factor covers rounding.
        most = F.col("peak") + F.col("weight") * F.col("length") * F.col("reach") * 1.000001
        meetings = found.select("customer_id", "weight", floor).join(customers, "customer_id").join(F.broadcast(later), most > F.col("floor"))
        more = best(meetings.select("customer_id", "features", "part", "weight", "floor", "block")).where(F.size("costs") > 0)
        found = found.union(more).groupBy("customer_id", "weight").agg(
            F.flatten(F.collect_list("costs")).alias("costs"), F.flatten(F.collect_list("products")).alias("products")
        )
    top = F.slice(F.array_sort(F.arrays_zip("costs", "products")), 1, count)
    return found.select("customer_id", "weight", F.posexplode(top).alias("position", "one")).select(
        "customer_id", "weight", (F.col("position") + 1).alias("position"), F.col("one.products").alias("product_id"), (-F.col("one.costs")).alias("score")
    )


def product_recommendations(purchases: DataFrame, cutoff: dt.date, count: int = 10) -> DataFrame:
    """(customer_id, position, product_id, score): the ``count`` likeliest new products per customer.

    ``purchases`` has (customer_id, product_id, order_date).  Only purchases
    before ``cutoff`` count.  A customer is never offered what they bought
    before, and gets every other product if there are fewer than ``count``.
    """
    early = F.col("order_date") < F.lit(cutoff - dt.timedelta(TRIAL_DAYS))
    past = reliable_checkpoint(
        purchases.where(F.col("order_date") < F.lit(cutoff)).groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(early).alias("early"))
    )
    if past.isEmpty():
        return past.select("customer_id", F.lit(0).alias("position"), "product_id", F.lit(0.0).alias("score"))
    weight, before = WEIGHTS[0], past.where("early > 0").select("customer_id", "product_id", F.col("early").alias("n"))
    if not before.isEmpty():
        bought = past.where("n > early").select("customer_id", "product_id")
        offers = _ranked(before, WEIGHTS, count, bought.select("customer_id").distinct())
        met = offers.join(bought, ["customer_id", "product_id"]).groupBy("weight").agg(F.count_distinct("customer_id").alias("met"))
        best = met.orderBy(F.desc("met"), "weight").first()
        weight = best["weight"] if best else weight
    return _ranked(past.select("customer_id", "product_id", "n"), (weight,), count).select("customer_id", "position", "product_id", "score")
