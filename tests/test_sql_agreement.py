"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import pyarrow.parquet as pq
import pytest

from tests.building import make_data_dir_variant
from tests.comparing import assert_same_rows, run_sql_query
from trendspark.plans import (
    channels,
    channels_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    importances,
    importances_sql,
    incremental,
    incremental_sql,
    thumbnails,
    thumbnails_sql,
    titles,
    titles_sql,
)
from trendspark.schemas import TABLES

SQL_BY_QUERY = {
    history.position_changes: history_sql.POSITION_CHANGES,
    history.position_changes_csv_scan: history_sql.POSITION_CHANGES,
    history.rank_history_export: history_sql.RANK_HISTORY,
    history.trend_series: history_sql.TREND_SERIES,
    history.trend_outcomes: history_sql.TREND_OUTCOMES,
    history.trend_dynamics: history_sql.TREND_DYNAMICS,
    history.peak_from_samples: history_sql.PEAK_FROM_SAMPLES,
    channels.channel_features: channels_sql.CHANNEL_FEATURES,
    channels.channel_features_preview: channels_sql.FIRST_CHANNEL_FEATURES,
    channels.channel_stats_at_publication: channels_sql.STATS_AT_PUBLICATION,
    channels.latest_channel_stats: channels_sql.LATEST_CHANNEL_STATS,
    channels.channel_trend_summary: channels_sql.CHANNEL_TREND_SUMMARY,
    channels.success_by_channel_size: channels_sql.SUCCESS_BY_CHANNEL_SIZE,
    channels.category_trend_report: channels_sql.CATEGORY_TREND_REPORT,
    titles.clean_titles: titles_sql.CLEAN_TITLES,
    titles.title_features: titles_sql.TITLE_FEATURES,
    titles.title_word_report: titles_sql.TITLE_WORD_REPORT,
    titles.wide_vector_csv_scan: titles_sql.ALL_VECTORS,
    thumbnails.thumbnail_download: thumbnails_sql.THUMBNAIL_DOWNLOAD,
    thumbnails.thumbnail_reconciliation: thumbnails_sql.THUMBNAIL_RECONCILIATION,
    datasets.feature_table: datasets_sql.FEATURE_TABLE,
    datasets.labelled_dataset: datasets_sql.LABELLED_DATASET,
    datasets.labelled_dataset_csv_scan: datasets_sql.LABELLED_DATASET,
    datasets.training_rows: datasets_sql.TRAINING_ROWS,
    datasets.dataset_funnel: datasets_sql.DATASET_FUNNEL,
    datasets.null_profile: datasets_sql.NULL_PROFILE,
    datasets.label_distribution: datasets_sql.LABEL_DISTRIBUTION,
    importances.importance_scan: importances_sql.IMPORTANCE_SCORES,
    importances.top_features: importances_sql.TOP_FEATURES,
    importances.kept_features: importances_sql.KEPT_FEATURES,
    importances.modality_importance: importances_sql.MODALITY_IMPORTANCE,
    incremental.position_changes_merge: incremental_sql.CHANGE_LOG_MERGE,
    incremental.training_rows_upsert: incremental_sql.TRAINING_UPSERT,
    evaluation.model_scorecard: evaluation_sql.MODEL_SCORECARD,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.potential_band_outcomes: evaluation_sql.POTENTIAL_BAND_OUTCOMES,
}

# These queries return rows even for empty input, or include an intermediate fit or write.
SENSITIVE_TO_EMPTY_TABLES = [
    history.position_changes_csv_scan,
    channels.category_trend_report,
    titles.title_word_report,
    titles.wide_vector_csv_scan,
    datasets.dataset_funnel,
    datasets.null_profile,
    datasets.label_distribution,
    evaluation.roc_curve,
]


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    empty_tables = {
        name: pq.read_schema(f"{data_dir}/{name}.parquet").empty_table()
        for name in TABLES
    }
    return make_data_dir_variant(
        data_dir, tmp_path_factory.mktemp("empty") / "tables", **empty_tables
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    expected = run_sql_query(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", SENSITIVE_TO_EMPTY_TABLES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(
        query(spark, empty_dir), run_sql_query(empty_dir, SQL_BY_QUERY[query])
    )
