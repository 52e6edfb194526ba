"""Estimates over a join against exact sums, on small tables made up here."""

import random

from motifwalk.operators.join_walks import revenue_by_nation


def tables(spark, seed):
    """Customers with very different numbers of orders, some repeated rows, null keys and amounts, and a nation without sales."""
    rng = random.Random(seed)
    nations = [(0, "busy"), (1, "quiet"), (2, "refunds"), (3, "unsold"), (4, "empty"), (None, "nowhere")]
    customers = [(c, rng.choice([0, 0, 0, 1, 2, None])) for c in range(300)] + [(900, 3), (5, 0)]
    orders = [(o, None if o % 50 == 0 else int(300 * rng.random() ** 3)) for o in range(2000)] + [(7, 5)]
    lines = [(rng.randrange(2100), rng.choice([10.0, 500.0, 90.0, None]), rng.choice([0.0, 0.1, None, 2.0 if rng.random() < 0.1 else 0.5])) for _ in range(6000)]
    lines += lines[:300] + [(None, 5.0, 0.0)]
    schemas = ("n_nationkey int, n_name string", "c_custkey long, c_nationkey int", "o_orderkey long, o_custkey long", "l_orderkey long, l_extendedprice double, l_discount double")
    sums = {name: [0.0, 0.0] for _, name in nations}
    by_order, by_customer = {}, {}
    for o, price, discount in lines:
        by_order.setdefault(o, []).append(0 if price is None or discount is None else price * (1 - discount))
    for o, c in orders:
        by_customer.setdefault(c, []).extend(by_order.get(o, []))
    for c, n in customers:
        for amount in by_customer.get(c, []) if n is not None else []:
            sums[dict(nations)[n]][0] += amount
            sums[dict(nations)[n]][1] += abs(amount)
    return [spark.createDataFrame(rows, schema) for rows, schema in zip((nations, customers, orders, lines), schemas)], sums


def test_revenue_is_as_close_as_asked(spark):
    inside = []
    for seed in range(3):
        frames, sums = tables(spark, seed)
        rows = revenue_by_nation(*frames, precision=0.05, seed=seed).collect()
        assert {r.nation for r in rows} == {"busy", "quiet", "refunds", "unsold", "empty", "nowhere"}
        for r in rows:
            exact, absolute = sums[r.nation]
            assert r.half_width <= 0.05 * absolute and abs(r.estimate - exact) <= 0.1 * absolute
            inside.append(abs(r.estimate - exact) <= r.half_width)
    assert sum(inside) >= 0.8 * len(inside)


def test_reruns_agree(spark):
    frames, _ = tables(spark, 1)
    again = [frame.repartition(7) for frame in frames]
    rows = [sorted((r.nation, r.n_walks, round(r.estimate, 3)) for r in revenue_by_nation(*f, precision=0.2).collect()) for f in (frames, again)]
    assert rows[0] == rows[1]
