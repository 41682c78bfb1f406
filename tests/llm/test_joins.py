import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns
from trendspark.llm import joins
from trendspark.llm.joins import BITMAP_WORDS, left_join_sparse
from trendspark.operators.skew import look_up


@pytest.mark.parametrize(
    ("found", "bitmap_words"),
    [(0, BITMAP_WORDS), (40, BITMAP_WORDS), (40, 1), (900, 1)],
)
def test_matches_left_join_regardless_of_bitmap_saturation(spark, found, bitmap_words):
    left_df = with_conflicting_columns(
        spark.range(600).selectExpr(
            "nullif(id % 300, 7) AS name", "id AS word", "-id AS bits"
        )
    )
    right_df = spark.range(found).selectExpr(
        "nullif(id div 2, 3) AS name", "id AS finding"
    )
    joined_df = left_join_sparse(left_df, right_df, "name", bitmap_words)
    assert joined_df.columns == [*left_df.columns, "finding"]
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "name", "left")
    )


def test_unmatched_rows_bypass_join(spark, monkeypatch):
    monkeypatch.setattr(
        joins, "look_up", lambda *args: look_up(*args).withColumn("joined", lit(True))
    )
    result_df = left_join_sparse(
        spark.range(5000), spark.range(0, 5000, 100).withColumn("finding", lit(1)), "id"
    )
    assert to_sorted_tuples(result_df.groupBy("finding", "joined").count()) == [
        (1, True, 50),
        (None, None, 4950),
    ]
