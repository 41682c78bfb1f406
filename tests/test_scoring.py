from dataclasses import replace
from functools import cache
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.building import records, read_table_records
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.encoders.base import Encoders
from trendspark.encoders.pretrained import (
    PretrainedImageEncoder,
    PretrainedTitleEncoder,
)
from trendspark.errors import ModelStoreError
from trendspark.learning.model_store import load_model, save_model
from trendspark.plans import channels_sql, history_sql
from trendspark.plans import scoring as plans
from trendspark.sources.tables import open_table


@pytest.fixture(scope="module")
def requests(data_dir):
    return read_table_records(data_dir, "scoring_requests")


@pytest.fixture
def model(data_dir):
    return read_table_records(data_dir, "serving_model")[0]


def test_request_validation_matches_reference(spark, data_dir, requests):
    request_ids = [request["request_id"] for request in requests]
    errors = dict(zip(request_ids, map(brute_force.request_error, requests)))
    assert len(set(errors.values())) == 6
    expected = [
        {
            "request_id": request_id,
            "deliveries": request_ids.count(request_id),
            "is_valid": error is None,
            "error": error,
        }
        for request_id, error in errors.items()
    ]
    assert_same_rows(plans.validate_requests(spark, data_dir), expected)


def test_request_features_match_reference(spark, data_dir, requests, model):
    valid_requests = {
        request["request_id"]: request
        for request in requests
        if not brute_force.request_error(request)
    }
    expected = [
        brute_force.build_request_features(request, model)
        for request in valid_requests.values()
    ]
    assert_same_rows(plans.request_features(spark, data_dir), expected)


def test_responses_match_reference(spark, data_dir, requests, model):
    assert_same_rows(
        plans.score_requests(spark, data_dir),
        brute_force.build_responses(requests, model),
    )


def test_explanations_are_shapley_values_of_feature_groups(
    spark, data_dir, requests, model, job_log
):
    group_by_prefix = {
        "title_emb_": "title",
        "pca": "thumbnail",
        "channel_total_": "channel",
        "channel_subscriber_": "channel",
    }
    feature_names = [entry["feature"] for entry in model["features"]]
    feature_groups = [
        next(
            (
                group
                for prefix, group in group_by_prefix.items()
                if name.startswith(prefix)
            ),
            None,
        )
        for name in feature_names
    ]
    defaults = [
        ((entry["default_value"] or 0) - entry["mean"]) / entry["deviation"]
        for entry in model["features"]
    ]

    def build_expected_explanation(request):
        features = brute_force.build_request_features(request, model)["features"]

        @cache
        def score(masked_groups):
            inputs = zip(
                feature_groups + ["thumbnail"] * 9, defaults + [0] * 9, features
            )
            return brute_force.compute_log_odds(
                [
                    default if group in masked_groups else x
                    for group, default, x in inputs
                ],
                model,
            )

        orders = list(permutations(["title", "thumbnail", "channel"]))
        effects = {
            f"{group}_effect": sum(
                score(frozenset(order[order.index(group) + 1 :]))
                - score(frozenset(order[order.index(group) :]))
                for order in orders
            )
            / 6
            for group in orders[0]
        }
        base_and_full_scores = {"base_score": score(orders[0])}, {
            "full_score": score(())
        }
        return (
            {"request_id": request["request_id"]}
            | base_and_full_scores[0]
            | effects
            | base_and_full_scores[1]
        )

    valid_requests = {
        request["request_id"]: request
        for request in requests
        if not brute_force.request_error(request)
    }
    assert_same_rows(
        plans.rating_explanations(spark, data_dir),
        list(map(build_expected_explanation, valid_requests.values())),
    )
    assert (
        f"{len(valid_requests)} requests were explained; errors: {{'missing_counter'"
        in job_log.text
    )


def test_audit_scores_each_video_as_of_publication(spark, data_dir, model, job_log):
    audit_input_sql = f"""
        SELECT video_id, video_id AS request_id, title, channel_subscriber_count AS subscriber_count,
               channel_total_view_count AS channel_view_count, channel_total_video_count AS channel_video_count,
               content AS image, peak_position, did_it_reach_the_top10 AS label
        FROM videos JOIN ({channels_sql.STATS_AT_PUBLICATION}) USING (video_id)
        LEFT JOIN ({history_sql.PEAK_FROM_SAMPLES}) USING (video_id)
        LEFT JOIN thumbnail_files ON file_name = video_id || '.jpg'
    """
    expected = []
    for video in run_sql_query(data_dir, audit_input_sql).to_pylist():
        error = "missing_image" if video["image"] is None else "unreadable_image"
        prediction = (None, None)
        if brute_force.pixels(video["image"]) is not None:
            error = None
            prediction = brute_force.score_request(video, model)
        passthrough_fields = {
            name: video[name] for name in ("video_id", "peak_position", "label")
        }
        expected.append(
            passthrough_fields
            | {"error": error, "probability": prediction[0], "band": prediction[1]}
        )
    assert {row["error"] for row in expected} == {
        None,
        "missing_image",
        "unreadable_image",
    }
    assert_same_rows(plans.deployed_model_audit(spark, data_dir), expected)
    assert all(
        fragment in job_log.text
        for fragment in (
            "videos were rated",
            "'missing_image': ",
            "roc_auc",
            "predicted",
        )
    )


def test_rows_without_features_use_stored_defaults(spark, data_dir, model):
    (row,) = records(plans.load_deployed_model(spark, data_dir).prepare(spark.range(1)))
    defaults = [
        ((entry["default_value"] or 0) - entry["mean"]) / entry["deviation"]
        for entry in model["features"]
    ]
    assert row == {"id": 0, "features": defaults + [0] * 9}


def test_deployed_model_save_load_round_trip(spark, data_dir, output):
    deployed = plans.load_deployed_model(spark, data_dir)
    save_model(spark, deployed, output)
    loaded = load_model(spark, output)
    assert (loaded.trees, loaded.styles) == (deployed.trees, deployed.styles)
    assert loaded.preparation.scaling == deployed.preparation.scaling
    assert loaded.preparation.input_names == deployed.preparation.input_names


MODEL_CORRUPTIONS = {
    "no_features": lambda model: model.update(features=None),
    "no_trees": lambda model: model.update(nodes=[]),
    "no_centres": lambda model: model.update(centres=None),
    "no_styles": lambda model: model.update(centres=None, pca_mean=None, pca_axes=None),
    "short_centre": lambda model: model["centres"][3].pop(),
    "lost_node": lambda model: model["nodes"].pop(),
    "lost_tree": lambda model: model.update(
        nodes=[node for node in model["nodes"] if node["tree"] != 7]
    ),
    "unknown_slot": lambda model: model["nodes"][0].update(slot=48),
    "cycle": lambda model: model["nodes"][0].update(below=0),
}


@pytest.mark.parametrize("damage", MODEL_CORRUPTIONS)
def test_rejects_corrupt_model(spark, data_dir, model, output, damage):
    MODEL_CORRUPTIONS[damage](model)
    pq.write_table(
        pa.Table.from_pylist(
            [model], pq.read_schema(f"{data_dir}/serving_model.parquet")
        ),
        output,
    )
    with pytest.raises(ModelStoreError):
        load_model(spark, output)


def test_saved_model_requires_all_columns_and_trees(spark, data_dir, output, tmp_path):
    deployed = plans.load_deployed_model(spark, data_dir)
    reordered_preprocessor = replace(
        deployed.preparation, selected=tuple(reversed(deployed.preparation.input_names))
    )
    saved = replace(
        deployed, preparation=reordered_preprocessor, encoder_names=("words", "colours")
    )
    save_model(spark, saved, output)
    assert load_model(spark, output) == saved
    table = open_table(spark, output).toArrow()
    (model_row,) = table.to_pylist()
    without_last_tree = {
        "nodes": [node for node in model_row["nodes"] if node["tree"] < 99]
    }
    corruptions = (
        without_last_tree,
        {"input_names": None},
        {"encoder_names": []},
        {"vocabularies": []},
        {"manifest": None},
    )
    corrupt_tables = [table.drop_columns(name) for name in table.column_names]
    corrupt_tables += [
        pa.Table.from_pylist([model_row | corruption], table.schema)
        for corruption in corruptions
    ]
    for index, corrupt_table in enumerate(corrupt_tables):
        pq.write_table(corrupt_table, tmp_path / str(index))
        with pytest.raises(ModelStoreError):
            load_model(spark, str(tmp_path / str(index)))


def test_rejects_missing_model_and_mismatched_embedding_dimensions(
    spark, data_dir, output
):
    with pytest.raises(ModelStoreError, match="No model"):
        load_model(spark, output)
    deployed = plans.load_deployed_model(spark, data_dir)
    for mismatched_encoders in (
        Encoders(title=PretrainedTitleEncoder("", "")),
        Encoders(image=PretrainedImageEncoder("")),
    ):
        with pytest.raises(ModelStoreError, match="gives 768"):
            deployed.require_encoders(mismatched_encoders)
