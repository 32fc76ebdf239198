from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from marquee.operators import carts
from tests import seq_model


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_carts_match_sequential_model(spark, request, which):
    source = request.getfixturevalue(which)
    got = {(r.cart_id, r.product_id): r.quantity for r in carts.replay_carts_job(spark, source).collect()}
    assert got == seq_model.carts(source)


def test_one_busy_cart_equals_editing_step_by_step(spark):
    rng = random.Random(5)
    want, rows = Counter(), []
    for seq in sorted(rng.sample(range(1, 1 << 40), 3000) + list(range(1 << 41, (1 << 41) + 3000))):
        product, action = rng.randint(1, 4), rng.choice(["add", "plus", "minus", "minus"])
        delta = None if action == "add" else rng.randint(0, 3) * (1 if action == "plus" else -1)
        rows.append((seq, seq, "cart_event", 1, product, action, delta))
        if action == "add":
            want[product] += product < 4  # the fourth is not on sale
        elif want[product]:
            want[product] = max(0, want[product] + delta)
    log = spark.createDataFrame(rows, "seq long, request_id long, kind string, cart_id long, product_id long, action string, delta int")
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    got = {r.product_id: r.quantity for r in carts.replay_carts(log, products).collect()}
    assert got == {p: n for p, n in want.items() if n}
