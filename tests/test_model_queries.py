"""Tests for the named model queries and their hyperparameters. GBTClassifier is mocked to record fits and return stumps."""

import sys
from itertools import product
from subprocess import run
from types import SimpleNamespace

import pytest

from tests.building import records
from trendspark.learning import classifiers
from trendspark.learning.trees import Node, TreeEnsemble
from trendspark.plans import scoring

PREDICTIONS_SCHEMA = "video_id:string,label:int,probability:double,prediction:int"
SETTINGS_SCHEMA = "trees:int,max_depth:int,learning_rate:double"
DEFAULT_FIT_PARAMS = {(350, 6, 0.08)}
SMALL_FIT_PARAMS = {(100, 3, 0.05)}
SERVING_PARAM_GRID = set(product([100], [3, 5], [0.05, 0.1]))
TUNED_PARAM_GRID = set(product([200], [3, 5, 7], [0.01, 0.05, 0.1]))

# Stumps tie in every grid search, so the simplest hyperparameters are selected for the final fit.
QUERY_CASES = {
    scoring.raw_to_scored_requests: (
        SERVING_PARAM_GRID | {(50, 3, 0.05)},
        0,
        "request_id:bigint,title:string,filename:string,error:string,probability_of_trending:double,"
        "confidence_score:string,band:string",
    ),
}

FOREST_SCRIPT = """
import sys
from trendspark.learning.classifiers import TrainingSet, fit_random_forest
from trendspark.session import build_session
settings = {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1", "spark.checkpoint.dir": sys.argv[2]}
rows = build_session("local[1]", settings).read.parquet(sys.argv[1])
print(fit_random_forest(TrainingSet.of(rows, 2), trees=2).importances())
"""


def record_fits(monkeypatch: pytest.MonkeyPatch) -> SimpleNamespace:
    """Patch the MLlib classifiers to record their parameters in the returned ``boosted`` and ``forests`` lists."""
    fits = SimpleNamespace(boosted=[], forests=[])
    forest_cls = classifiers.RandomForestClassifier

    def make_fake_gbt(**params):
        fits.boosted.append(params)
        return SimpleNamespace(
            fit=lambda df: (params["maxIter"], len(df.first().features))
        )

    def make_stump_ensemble(spark, fitted):
        stump = (
            Node(0, 0, 0, 0.0, 1, 2, gain=1.0),
            Node(0, 1, leaf=-0.01),
            Node(0, 2, leaf=0.01),
        )
        return TreeEnsemble(
            tuple(
                node._replace(tree=tree) for tree in range(fitted[0]) for node in stump
            ),
            fitted[1],
        )

    def make_small_forest(**params):
        fits.forests.append(params)
        return forest_cls(**params | {"numTrees": 2})

    monkeypatch.setattr(classifiers, "GBTClassifier", make_fake_gbt)
    monkeypatch.setattr(classifiers, "RandomForestClassifier", make_small_forest)
    monkeypatch.setattr(TreeEnsemble, "from_mllib", make_stump_ensemble)
    return fits


@pytest.mark.parametrize("query", QUERY_CASES)
def test_query_has_expected_mllib_params_and_schema(
    spark, data_dir, monkeypatch, query
):
    (expected_gbt_params, forest_count, fields), fits = QUERY_CASES[query], record_fits(
        monkeypatch
    )
    result_df = query(spark, data_dir)
    assert result_df.schema.simpleString() == f"struct<{fields}>"
    assert {
        (fit.pop("maxIter"), fit.pop("maxDepth"), fit.pop("stepSize"))
        for fit in fits.boosted
    } == expected_gbt_params
    fixed_params = {
        "minInstancesPerNode": 1,
        "seed": 42,
        "weightCol": "weight",
        "checkpointInterval": 4,
    }
    assert all(fit == fixed_params for fit in fits.boosted)
    forest_params = {
        "numTrees": 100,
        "maxDepth": 30,
        "cacheNodeIds": True,
        "seed": 42,
        "weightCol": "weight",
    }
    assert fits.forests == [forest_params] * forest_count
    first_row = records(result_df)[0]
    assert (
        1 <= first_row.get("trees_kept", 1) <= first_row.get("trees", 1)
        and first_row.get("feature_count", 2) >= 2
    )


def make_random_df(spark, count):
    columns = (
        "string(id) AS video_id",
        "int(hash(id) > 0) AS label",
        "array(hash(id, 1), hash(id, 2)) AS features",
    )
    return spark.range(count).selectExpr(*columns)


def test_forest_is_fitted_on_at_most_max_rows(spark):
    training_set = classifiers.TrainingSet.of(make_random_df(spark, 2000), 2)
    assert (
        classifiers.fit_random_forest(
            training_set, trees=1, max_rows=50
        ).model.summary.predictions.count()
        == 50
    )


def test_forest_is_deterministic_across_core_counts(spark, output, tmp_path, request):
    make_random_df(spark, 200).write.parquet(output)
    forest = classifiers.fit_random_forest(
        classifiers.TrainingSet.of(spark.read.parquet(output), 2), trees=2
    )
    command = [sys.executable, "-c", FOREST_SCRIPT, output, str(tmp_path)]
    single_core_run = run(
        command,
        cwd=request.config.rootpath,
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    assert single_core_run.stdout.splitlines()[-1] == str(forest.importances())
