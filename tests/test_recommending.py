"""Recommendations: what customers get, and whether they buy it."""

from __future__ import annotations

import datetime as dt
import random

from shopmart.operators import recommending
from shopmart.operators.recommending import product_recommendations
from shopmart.plans import jobs
from tests.helpers import duck_rows

PURCHASES_SQL = """
select distinct o.customer_id, i.product_id, o.order_date < date '2024-07-01' as before
from raw_orders o join raw_order_items i using (order_id)
where o.order_date is not null and o.customer_id in (select customer_id from raw_customers)
  and i.product_id in (select product_id from raw_products)
"""


def test_customers_buy_what_they_are_offered(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    past, later = {}, {}
    for customer, product, before in duck_rows(PURCHASES_SQL, data_dir)[1]:
        (past if before else later).setdefault(customer, set()).add(product)
    buyers = {}
    for products in past.values():
        for p in products:
            buyers[p] = buyers.get(p, 0) + 1
    offered = {}
    for r in jobs.product_recommendations(spark, data_dir).orderBy("customer_id", "position").collect():
        offered.setdefault(r.customer_id, []).append((r.product_id, r.score))
        assert r.position == len(offered[r.customer_id])
    assert offered.keys() == past.keys()
    popular, hits, rival = sorted(buyers, key=lambda p: (-buyers[p], p)), 0, 0
    for customer, own in offered.items():
        products = {p for p, _ in own}
        assert len(products) == len(own) == min(10, len(buyers) - len(past[customer])) and not products & past[customer]
        assert [s for _, s in own] == sorted((s for _, s in own), reverse=True)
        new = later.get(customer, set()) - past[customer]
        hits += bool(new & products)
        rival += bool(new & set([p for p in popular if p not in past[customer]][:10]))
    assert rival > 100 and hits >= 0.9 * rival


def test_tastes_are_learned_where_they_matter(spark):
    # Made-up shop with two kinds of customers, who buy different products.
    rng, day = random.Random(3), dt.date(2024, 1, 1)
    rows = [(c, 2 * rng.randrange(20) + c % 2, day + dt.timedelta(rng.randrange(180))) for c in range(300) for _ in range(12)]
    table = spark.createDataFrame(rows, "customer_id long, product_id long, order_date date")
    got = product_recommendations(table, day + dt.timedelta(180), count=5).collect()
    assert len(got) == 1500
    assert sum(r.product_id % 2 == r.customer_id % 2 for r in got) > 0.95 * len(got)
    assert product_recommendations(table, day).count() == 0


def test_long_ids_and_many_blocks_lose_no_recommendation(spark, monkeypatch):
    # Made-up shop with ids beyond 32 bits, where one customer has bought all but three products.
    rng, day, far = random.Random(5), dt.date(2024, 1, 1), 10**10
    rows = [(far + c, far + 2 * min(rng.randrange(20), rng.randrange(20)) + c % 2, day + dt.timedelta(rng.randrange(180))) for c in range(200) for _ in range(9)]
    rows += [(far, far + p, day) for p in range(40)] + [(far + 500, far + p, day) for p in range(37)]
    table = spark.createDataFrame(rows, "customer_id long, product_id long, order_date date")

    def offers():
        return {(r.customer_id, r.position): (r.product_id, r.score) for r in product_recommendations(table, day + dt.timedelta(180), 5).collect()}

    whole = offers()
    assert len(whole) == 199 * 5 + 3 and {whole[far + 500, i][0] for i in (1, 2, 3)} == {far + 37, far + 38, far + 39}
    monkeypatch.setattr(recommending, "BLOCK", 4)
    monkeypatch.setattr(recommending, "PART", 64)
    split = offers()
    assert split.keys() == whole.keys()
    assert all(split[k][0] == whole[k][0] and abs(split[k][1] - whole[k][1]) < 1e-6 for k in whole)
