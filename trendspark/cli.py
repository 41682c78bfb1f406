"""Run a job from the command line. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from trendspark.encoders.base import SIMPLE_ENCODERS, Encoders
from trendspark.encoders.pretrained import (
    PretrainedImageEncoder,
    PretrainedTitleEncoder,
)
from trendspark.errors import TrendsparkError
from trendspark.functions.ratings import TOP_RANK
from trendspark.jobs import (
    datasets,
    experiments,
    features,
    history,
    incremental,
    ingest,
    scoring,
    training,
)
from trendspark.jobs.backtest import run_monthly_backtest
from trendspark.jobs.quarantine import quarantine_images
from trendspark.learning.recipes import RECIPES
from trendspark.operators import profiling
from trendspark.operators.importances import ALWAYS_KEPT
from trendspark.operators.reports import cluster_trend_report
from trendspark.schemas import TABLES
from trendspark.session import build_session
from trendspark.sources import csv_files, folders
from trendspark.sources.downloads import Fetcher, HttpFetcher, create_replay_fetcher
from trendspark.sources.exports import list_stale_exports
from trendspark.sources.locations import Location
from trendspark.sources.stored import VersionedFolder, overwrite_table
from trendspark.sources.tables import open_table, read_table, table_path
from trendspark.streaming import tables as streams
from trendspark.streaming.arrivals import read_parquet_stream

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def ingest_databases(
    spark: SparkSession,
    chart_files: list,
    channel_files: list,
    data: str,
    staging: str = "",
    lenient: bool = False,
) -> None:
    """Load chart and channel SQLite files or directories into a data directory; --lenient nulls invalid values."""
    ingest.ingest_databases(spark, chart_files, channel_files, data, staging, lenient)


@command
def download_thumbnails(
    spark: SparkSession,
    data: str,
    output: str,
    responses: str = "",
    waves: int = 0,
    folder: str = "",
) -> None:
    """Fetch the thumbnails over HTTP, or from recorded responses; with --folder, also write them as files."""
    ingest.download_thumbnails(
        read_table(spark, data, "videos"),
        _create_fetcher(spark, responses),
        output,
        waves,
        folder,
    )


@command
def import_files(spark: SparkSession, folder: str, output: str) -> None:
    """Load a directory of thumbnails into a table of file names and contents."""
    overwrite_table(folders.read_files(spark, folder), output)


@command
def check_pictures(
    spark: SparkSession,
    output: str,
    files: str = "",
    downloads: str = "",
    requests: str = "",
    strict: bool = False,
) -> None:
    """Quarantine unreadable images from the given tables with error reasons; --strict fails if a decoder is missing."""
    tables = (
        open_table(spark, path) if path else None
        for path in (files, downloads, requests)
    )
    quarantine_images(output, *tables, strict)


@command
def import_reports(spark: SparkSession, folder: str, output: str) -> None:
    """Parse a directory of feature importance reports into a table of scores."""
    ingest.store_importance_scores(folders.read_text_files(spark, folder), output)


@command
def import_csv(
    spark: SparkSession, csv: str, table: Literal[*TABLES], data: str
) -> None:
    """Load CSV files into a table in the data directory, packing numbered columns into vectors."""
    overwrite_table(
        csv_files.read_csv(spark, csv, TABLES[table]), table_path(data, table)
    )


@command
def import_dataset(spark: SparkSession, csv: str, output: str) -> None:
    """Load the labels and available features from a flat CSV dataset for training."""
    overwrite_table(datasets.read_flat_dataset(spark, csv), output)


@command
def export_csv(spark: SparkSession, table: str, output: str) -> None:
    """Write a table as CSV, with one numbered column per vector element."""
    csv_files.write_csv(open_table(spark, table), output)


@command
def change_log(spark: SparkSession, data: str, output: str) -> None:
    """Write the rank changes as CSV."""
    history.write_change_log(spark, data, output)


@command
def rank_history(spark: SparkSession, data: str, output: str) -> None:
    """Export all chart rows with titles, ordered by video and time."""
    history.export_rank_history(spark, data, output)


@command
def trend_series(spark: SparkSession, data: str, output: str) -> None:
    """Write each video's rank time series for plotting."""
    history.write_trend_series(spark, data, output)


@command
def channel_features(
    spark: SparkSession, data: str, as_of: datetime, output: str
) -> None:
    """Write the channel features as CSV."""
    features.write_channel_features(spark, data, as_of, output)


@command
def title_features(
    spark: SparkSession, data: str, output: str, encoders: str = ""
) -> None:
    """Clean and encode every title."""
    features.write_title_features(spark, data, output, _encoders(spark, encoders).title)


@command
def thumbnail_vectors(
    spark: SparkSession,
    data: str,
    output: str,
    encoders: str = "",
    strict: bool = False,
) -> None:
    """Encode every readable thumbnail."""
    features.write_thumbnail_embeddings(
        spark, data, output, _encoders(spark, encoders).image, strict
    )


@command
def visual_features(
    spark: SparkSession,
    data: str,
    output: str,
    encoders: str = "",
    strict: bool = False,
) -> None:
    """Write the thumbnail embedding and the first and last rank of each video whose rank changed."""
    features.write_visual_features(
        spark, data, output, _encoders(spark, encoders).image, strict
    )


@command
def thumbnail_study(spark: SparkSession, data: str, output: str) -> None:
    """Cluster thumbnails by style and compare rank changes across clusters."""
    study = features.write_thumbnail_study(spark, data, output)
    csv_files.write_csv(cluster_trend_report(study), f"{output}/report")


@command
def feature_table(spark: SparkSession, data: str, as_of: datetime, output: str) -> None:
    """Join ranks, embeddings, video metadata and channel features."""
    datasets.write_feature_table(spark, data, as_of, output)


@command
def label(
    spark: SparkSession,
    table: str,
    changes: str,
    output: str,
    threshold: int = TOP_RANK,
) -> None:
    """Label a feature table from a CSV change log."""
    datasets.label_from_csv_log(open_table(spark, table), changes, threshold, output)


@command
def build_dataset(
    spark: SparkSession,
    data: str,
    as_of: datetime,
    output: str,
    responses: str = "",
    encoders: str = "",
    waves: int = 0,
) -> None:
    """Run or resume all stages from the source tables to the labelled dataset."""
    fetcher = _create_fetcher(spark, responses)
    datasets.build_dataset(
        spark,
        data,
        output,
        fetcher,
        as_of,
        _encoders(spark, encoders),
        download_waves=waves,
    )


@command
def merge_samples(spark: SparkSession, samples: str, output: str) -> None:
    """Merge a batch of chart rows into the change log at <output>/changes."""
    incremental.ChangeLog(spark, output).merge(open_table(spark, samples))


@command
def refresh_training_table(
    spark: SparkSession, samples: str, snapshots: str, data: str, output: str
) -> None:
    """Upsert the training table at <output>/rows from batches of chart rows and channel snapshots."""
    incremental.TrainingTable(spark, output).refresh(
        open_table(spark, samples), open_table(spark, snapshots), data
    )


@command
def train(
    spark: SparkSession,
    dataset: str,
    output: str,
    recipe: Literal["serving", "tuned", "baseline"] = "serving",
) -> None:
    """Tune, evaluate and save a boosted model from a labelled dataset."""
    training.train_model(open_table(spark, dataset), output, RECIPES[recipe])


@command
def train_reduced(
    spark: SparkSession,
    data: str,
    reports: str,
    output: str,
    report_name: str = training.CURRENT_REPORT,
) -> None:
    """Retrain on the features selected from an importance report."""
    training.train_reduced_model(
        open_table(spark, reports), data, output, training.Pruning(report_name)
    )


@command
def train_pruned(
    spark: SparkSession,
    dataset: str,
    reports: str,
    output: str,
    report_name: str = training.CURRENT_REPORT,
    threshold: float = 0.0,
    always: list = ALWAYS_KEPT,
) -> None:
    """Retrain on a labelled dataset using features with importance above --threshold, plus those in --always."""
    pruning = training.Pruning(report_name, threshold, always)
    training.train_pruned_model(
        open_table(spark, dataset), open_table(spark, reports), output, pruning
    )


@command
def backtest(spark: SparkSession, data: str, cutoffs: list, output: str) -> None:
    """Train on the data available at each cutoff date and write predictions for the rest of that month."""
    overwrite_table(
        run_monthly_backtest(spark, data, list(map(datetime.fromisoformat, cutoffs))),
        output,
    )


@command
def train_from_raw(
    spark: SparkSession, data: str, output: str, encoders: str = ""
) -> None:
    """Train the serving model from raw titles and thumbnail files."""
    training.train_from_raw(spark, data, output, _encoders(spark, encoders))


@command
def compare(
    spark: SparkSession,
    dataset: str,
    output: str,
    by: Literal["model", "modality"] = "model",
) -> None:
    """Compare model types or feature modalities and write the test set predictions."""
    compare_fn = (
        experiments.compare_models if by == "model" else experiments.compare_modalities
    )
    overwrite_table(compare_fn(open_table(spark, dataset)), output)


@command
def explain(spark: SparkSession, dataset: str, output: str) -> None:
    """Write the feature importances of the linear, random forest and boosted models."""
    experiments.explain_models(open_table(spark, dataset), output)


@command
def score(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    encoders: str = "",
    strict: bool = False,
) -> None:
    """Score a table of requests with a saved model."""
    scoring.score_requests(
        open_table(spark, requests), model, output, _encoders(spark, encoders), strict
    )


@command
def explain_requests(
    spark: SparkSession, requests: str, model: str, output: str, encoders: str = ""
) -> None:
    """Compute the title, thumbnail and channel contributions to a saved model's score for each request."""
    scoring.explain_requests(
        open_table(spark, requests), model, output, _encoders(spark, encoders)
    )


@command
def audit(
    spark: SparkSession, data: str, model: str, output: str, encoders: str = ""
) -> None:
    """Score every video as of its publication with a saved model and compare the ratings with chart outcomes."""
    scoring.audit_model(spark, data, model, output, _encoders(spark, encoders))


@command
def stream_changes(
    spark: SparkSession, landing: str, output: str, every: str = ""
) -> None:
    """Update the change log at <output>/changes from a stream of chart rows."""
    streams.start_change_log_stream(
        read_parquet_stream(spark, "video_stats", landing), output, every
    ).awaitTermination()


@command
def stream_labels(
    spark: SparkSession, landing: str, output: str, every: str = ""
) -> None:
    """Update each video's best rank and label from a stream of chart rows."""
    streams.start_video_labels_stream(
        read_parquet_stream(spark, "video_stats", landing), output, every
    ).awaitTermination()


@command
def stream_channels(
    spark: SparkSession, landing: str, data: str, output: str, every: str = ""
) -> None:
    """Update channel features from a stream of snapshots."""
    snapshots = read_parquet_stream(spark, "channel_statistics_log", landing)
    streams.start_channel_features_stream(
        snapshots, read_table(spark, data, "channels"), output, every
    ).awaitTermination()


@command
def stream_thumbnails(
    spark: SparkSession, landing: str, output: str, encoders: str = "", every: str = ""
) -> None:
    """Encode a stream of thumbnail rows."""
    files = read_parquet_stream(spark, "thumbnail_files", landing)
    streams.start_thumbnail_embeddings_stream(
        files, output, _encoders(spark, encoders).image, every
    ).awaitTermination()


@command
def stream_scores(
    spark: SparkSession,
    landing: str,
    model: str,
    output: str,
    encoders: str = "",
    every: str = "",
    strict: bool = False,
) -> None:
    """Score a stream of requests with a saved model."""
    requests = read_parquet_stream(spark, "scoring_requests", landing)
    streams.start_scoring_stream(
        requests, model, output, _encoders(spark, encoders), every, strict
    ).awaitTermination()


@command
def preview(spark: SparkSession, table: str, rows: int = 5) -> None:
    """Print the first rows of a table, ordered by its first column."""
    df = open_table(spark, table)
    profiling.preview(df, df.columns[:1], rows + 1).show(rows)


@command
def unused_folders(spark: SparkSession, output: str) -> None:
    """Print the output directories that the current version no longer references."""
    for folder in VersionedFolder(spark, output).unused_folders() + list_stale_exports(
        spark, output
    ):
        print(folder)


def _create_fetcher(spark: SparkSession, responses: str) -> Fetcher:
    return (
        create_replay_fetcher(open_table(spark, responses))
        if responses
        else HttpFetcher()
    )


def _encoders(spark: SparkSession, folder: str) -> Encoders:
    """Return the pretrained encoders in ``folder``, or the default encoders if no folder is given."""
    if not folder:
        return SIMPLE_ENCODERS
    base_uri = Location(spark, folder).uri
    title_encoder = PretrainedTitleEncoder(
        f"{base_uri}/text.onnx", f"{base_uri}/tokenizer.json"
    )
    return Encoders(title_encoder, PretrainedImageEncoder(f"{base_uri}/vision.onnx"))


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    base_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if get_origin(annotation) is Literal:
        return base_kwargs | {"choices": get_args(annotation)}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is list:
        return base_kwargs | {"nargs": "+"}
    return base_kwargs | {
        "type": datetime.fromisoformat if annotation is datetime else annotation
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendspark", description="Trending-video analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        COMMANDS[options.pop("command")](
            SparkSession.getActiveSession() or build_session(), **options
        )
    except TrendsparkError as error:
        log.error("%s", error)
        return 1
    return 0
