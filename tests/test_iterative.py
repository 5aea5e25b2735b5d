"""Tests that compare iterative operators against pure Python reference implementations."""

import random
import statistics

from pyspark.sql.functions import col

from sluicebox.operators.components import connected_components
from sluicebox.operators.outliers import sigma_clip
from sluicebox.session import create_small_df
from tests.compare import rows_of


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((node, node + 1) for node in range(150)),
        *((1000, node) for node in range(1001, 1300)),
        *(tuple(rng.sample(range(-300, -1), 2)) for _ in range(200)),
    ]
    components: dict[int, set[int]] = {}
    for node, peer in edges:
        merged = components.get(node, {node}) | components.get(peer, {peer})
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        create_small_df(spark, edges + edges[:5], "node bigint, peer bigint")
    )
    assert rows_of(result_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_sigma_clip_iterates_until_convergence(any_size):
    rng = random.Random(5)
    groups = {
        "layered": [
            *(rng.gauss(0, 1) for _ in range(300)),
            10.0,
            -100.0,
            1e4,
            1e4,
            1e7,
        ],
        "all equal": [0.1] * 50,
        "single": [4.0],
    }
    expected_outliers = []
    for group, remaining in groups.items():
        for iteration in range(1, 100):
            mean, threshold = (
                statistics.fmean(remaining),
                3 * statistics.pstdev(remaining) + 1e-9,
            )
            expected_outliers += [
                (group, value, iteration)
                for value in remaining
                if abs(value - mean) > threshold
            ]
            remaining = [value for value in remaining if abs(value - mean) <= threshold]
    assert max(iteration for *_, iteration in expected_outliers) >= 4

    rows = [(group, value) for group, values in groups.items() for value in values]
    result_df = sigma_clip(
        create_small_df(any_size, rows, "kind string, value double"),
        "kind",
        col("value"),
    )
    assert rows_of(result_df) == sorted(expected_outliers)
