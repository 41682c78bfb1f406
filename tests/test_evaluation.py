import pytest

from tests.building import make_df, records, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.operators import evaluation
from trendspark.plans import evaluation_sql
from trendspark.plans.evaluation import roc_auc_approx
from trendspark.sources.tables import read_tables


def test_metrics_match_hand_computed_values(spark):
    label_score_pairs = [(1, 0.9), (1, 0.65), (0, 0.65), (1, 0.4), (0, 0.4), (0, 0.1)]
    scored_df = make_df(
        spark,
        "model_name string, label int, probability double",
        [("m", *pair) for pair in label_score_pairs],
    )
    assert collect_sorted_tuples(evaluation.model_scorecard(scored_df)) == [
        ("m", 6, 3, 2 / 3, 7 / 9)
    ]
    roc_points = [
        (fpr, tpr)
        for *_, fpr, tpr in collect_sorted_tuples(evaluation.roc_curve(scored_df))
    ]
    assert roc_points == [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (2 / 3, 1), (1, 1)]


@pytest.mark.parametrize(
    ("measure", "sql"),
    [
        (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
        (evaluation.model_scorecard, evaluation_sql.MODEL_SCORECARD),
    ],
    ids=["curve", "scorecard"],
)
def test_partitioned_metrics_match_sql_reference(spark, data_dir, measure, sql):
    scored_df = evaluation.label_predictions(
        *read_tables(spark, data_dir, "prediction_log", "video_stats")
    )
    assert_same_rows(measure(scored_df, slice_rows=4), run_sql_query(data_dir, sql))


def test_binned_auc_approximates_exact_auc(spark, data_dir):
    estimates = {
        row["model_name"]: row for row in records(roc_auc_approx(spark, data_dir))
    }
    for exact in run_sql_query(data_dir, evaluation_sql.MODEL_SCORECARD).to_pylist():
        estimate = estimates.pop(exact["model_name"])
        assert (
            estimate["positives"]
            == exact["positives"]
            == exact["scored_rows"] - estimate["negatives"]
        )
        assert estimate["roc_auc"] == pytest.approx(exact["roc_auc"], abs=0.002)
    assert not estimates
