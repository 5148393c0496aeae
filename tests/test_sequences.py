"""Purchase sequences against all sequences of a small made-up shop."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

from orderloom.plans.sequences import frequent_sequences, purchases
from shopdata import ShopBuilder


def test_sequences_equal_brute_force(spark, scratch):
    pick, shop, item = random.Random(6), ShopBuilder(), 0
    history = defaultdict(list)
    for order in range(1, 91):
        buyer = pick.choice([*range(1, 12), 1, 1, 0])
        date = dt.datetime(2024, 1, 1) + dt.timedelta(days=pick.randint(0, 40))
        paid = pick.random() < 0.9
        shop.order(order, "wc-completed" if paid else "wc-pending", customer=f" {buyer} ", date=date)
        basket = {pick.choice([7, 7, 8, 9, 10]) for _ in range(pick.randint(1, 2))}
        for product in [*basket, *basket]:  # a product on two lines counts once
            item += 1
            shop.line(item, order, "x", product)
        if buyer and paid:
            history[buyer].append((date, order, basket))
    made = defaultdict(set)
    for buyer, orders in history.items():
        baskets = [b for _, _, b in sorted(orders, key=lambda o: o[:2])]
        for size in range(2, len(baskets) + 1):
            for chosen in itertools.combinations(baskets, size):
                for sequence in itertools.product(*chosen):
                    made[sequence].add(buyer)
    for one_in in (2, 3):
        found = frequent_sequences(purchases(shop.build(spark)), f"{scratch}/{one_in}", one_in).collect()
        expected = {s: len(b) for s, b in made.items() if len(b) * one_in >= len(history)}
        assert {tuple(r.sequence): r.buyers for r in found} == expected and len(found) == len(expected) > 5
        assert all(r.share == r.buyers / len(history) for r in found)


def test_no_purchases(spark, scratch):
    assert frequent_sequences(purchases(ShopBuilder().build(spark)), scratch + "/none").count() == 0
