from collections import defaultdict

import numpy as np
import pytest

from trendspark.llm import postings
from trendspark.llm.arrays import list_lengths, mix64


def group_nodes_by_filter(pairs):
    nodes_by_filter = defaultdict(list)
    for node, filter_id in pairs:
        nodes_by_filter[filter_id].append(node)
    return sorted(sorted(nodes) for nodes in nodes_by_filter.values())


@pytest.mark.parametrize(
    ("count", "buckets"), [(6000, 1), (6000, 7), (600, 3_000_000), (0, 7)]
)
def test_keeps_exactly_the_postings_of_shared_filters(spark, count, buckets):
    def generate_postings(batches):
        return (
            (batch["node"].to_numpy(), mix64(batch["filter"].to_numpy()))
            for batch in batches
        )

    rng = np.random.default_rng(1)
    nodes = rng.integers(0, 200_000, count) + (rng.integers(0, 3, count) << 33)
    pairs = list(
        zip(
            nodes.tolist(),
            (rng.integers(0, 9000, count) * (np.arange(count) % 3 > 0)).tolist(),
        )
    )
    result_df = postings.find_shared_postings(
        spark.createDataFrame(pairs, "node long, filter long"),
        generate_postings,
        buckets,
    )
    assert group_nodes_by_filter(result_df.collect()) == [
        group for group in group_nodes_by_filter(pairs) if len(group) > 1
    ]


def test_hot_key_sends_only_two_postings_per_batch_to_be_sorted():
    target_buckets = set()
    for start in range(0, 20_000, 1000):
        blocks = postings._pack_shuffle_blocks(
            np.arange(start, start + 1000), mix64(np.zeros(1000)), 64
        )
        assert list_lengths(blocks["node_tails"])[~blocks["settled"]].sum() == 2
        target_buckets.update(blocks["bucket"][blocks["settled"]])
    assert len(target_buckets) > 10
