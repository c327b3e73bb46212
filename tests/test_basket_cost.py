"""Tests that infrequent pairs are pruned before all of their large orders are looked up."""

import random
from collections import Counter
from itertools import permutations

from orderlake.analytics.baskets import ordered_together
from tests.compare import collect_sorted
from tests.costs import count_shuffled_rows


def test_shuffle_volume_is_bounded_for_infrequent_pairs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    baskets = [rng.sample(range(2_000), rng.randint(30, 50)) for _ in range(600)]
    for basket in baskets[:5]:
        basket += [2_000, 2_001]
    rows = [
        (order, material) for order, basket in enumerate(baskets) for material in basket
    ]
    lines = spark.createDataFrame(rows, "order_number long, material_number long")
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    actual = []
    columns = ("material_number", "companion_material", "shared_orders")
    shuffled_rows = count_shuffled_rows(
        spark, lambda: actual.extend(collect_sorted(ordered_together(lines), *columns))
    )
    assert sorted(actual) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )
    assert shuffled_rows < 1.5 * len(pair_counts)
