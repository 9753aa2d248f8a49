"""Association rules and recommendations against plain counting over made-up baskets."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from weft.operators.rules import association_rules, recommend
from weft.operators.train import frequent_itemsets, train_fpgrowth


def test_rules_and_recommendations_equal_plain_counting(spark):
    draw = random.Random(3)
    baskets = [draw.sample(["a", "A", "b ", "b", "é", "", "z"], draw.randint(1, 5)) for _ in range(300)]
    # Ten baskets hold "p" and three of them "q": a rule at exactly 0.3.
    baskets += [["p", "q"]] * 3 + [["p"]] * 7
    holding = lambda items: sum(set(items) <= set(b) for b in baskets)
    items = sorted({i for b in baskets for i in b})
    least = 3
    rules = {}
    for size in range(2, 6):
        for whole in combinations(items, size):
            n = holding(whole)
            for item in whole if n >= least else ():
                rest = tuple(i for i in whole if i != item)
                if 10 * n >= 3 * holding(rest):
                    rules[rest, item] = (n, n / holding(rest), n / holding(rest) / (holding([item]) / len(baskets)))
    df = spark.createDataFrame(list(enumerate(baskets)), "id int, items array<string>")
    found = association_rules(frequent_itemsets(train_fpgrowth(df, least / len(baskets))), len(baskets))
    got = {(tuple(r.antecedent), r.consequent): (r.freq, r.confidence, r.lift) for r in found.collect()}
    assert got.keys() == rules.keys() and (("p",), "q") in got
    assert all(got[k] == pytest.approx(v) for k, v in rules.items())

    want = {}
    for i, basket in enumerate(baskets):
        for (rest, item), (_, confidence, _) in rules.items():
            if set(rest) <= set(basket) and item not in basket:
                best, n = want.get((i, item), (0, 0))
                want[i, item] = max(best, confidence), n + 1
    got = {(r.id, r.item): (r.confidence, r.n_rules) for r in recommend(df, found, "id").collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items()} and want
    assert recommend(df, found.where(F.lit(False)), "id").count() == 0
