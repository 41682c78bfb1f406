import random

from tests.llm.corpora import to_sorted_tuples
from trendspark.llm.components import connected_components


def test_finds_long_chain_and_star_components_across_partitions(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = connected_components(
        session.createDataFrame(edges * 2, "node long, root long")
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        [*((n, 0) for n in range(1, 300)), *((n, 1000) for n in range(1001, 2000))]
    )
