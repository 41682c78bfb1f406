"""Model evaluation metrics, computed from scored rows with ``model_name``, ``label`` and ``probability`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from trendspark.functions.ratings import potential_band, predicted_class, reached_top
from trendspark.operators.history import select_valid_samples
from trendspark.operators.skew import Slices, look_up
from trendspark.schemas import TABLES, require_columns
from trendspark.session import checkpoint

AUC_BINS = 4096
_CLASSES = (0, 1)
_SCORES = ("precision_score", "recall_score", "f1_score")


def label_predictions(prediction_log: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Label each logged prediction with a probability in [0, 1] by whether its video reached the top 10."""
    require_columns(prediction_log.columns, TABLES["prediction_log"], "prediction_log")
    labels = (
        select_valid_samples(video_stats)
        .groupBy("video_id")
        .agg(reached_top(F.min("current_position")).alias("label"))
    )
    valid_predictions = prediction_log.filter(col("probability").between(0, 1))
    return look_up(valid_predictions, labels, "video_id", "inner").select(
        "model_name", "label", "probability"
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _confusion_cells(scored: DataFrame) -> DataFrame:
    """Return each model's confusion matrix as a nested array, ``cells[actual][predicted]``."""
    actual = col("label")
    predicted = predicted_class(col("probability"))
    matrix_rows = (
        array(*(count_if((actual == a) & (predicted == p)) for p in _CLASSES))
        for a in _CLASSES
    )
    return scored.groupBy("model_name").agg(array(*matrix_rows).alias("cells"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix as four rows per model, including cells with a zero count."""
    matrix_rows = _confusion_cells(scored).select(
        "model_name", posexplode("cells").alias("actual", "row")
    )
    return matrix_rows.select(
        "model_name", "actual", posexplode("row").alias("predicted", "row_count")
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages. Zero division yields 0."""
    cells = col("cells")
    support = [cells[label][0] + cells[label][1] for label in _CLASSES]
    predicted_counts = [cells[0][label] + cells[1][label] for label in _CLASSES]
    total = support[0] + support[1]

    def compute_class_scores(label: int) -> list[Column]:
        divisors = (
            predicted_counts[label],
            support[label],
            (predicted_counts[label] + support[label]) / 2,
        )
        return [
            coalesce(try_divide(cells[label][label], divisor), lit(0.0))
            for divisor in divisors
        ]

    def build_entry(name: str, scores: list[Column], row_count: Column) -> Column:
        score_columns = (
            score.alias(score_name) for score, score_name in zip(scores, _SCORES)
        )
        return struct(
            lit(name).alias("entry"), *score_columns, row_count.alias("support")
        )

    negative_scores = compute_class_scores(0)
    positive_scores = compute_class_scores(1)
    pairs = list(zip(negative_scores, positive_scores))
    entries = array(
        build_entry("0", negative_scores, support[0]),
        build_entry("1", positive_scores, support[1]),
        build_entry("macro", [(neg + pos) / 2 for neg, pos in pairs], total),
        build_entry(
            "weighted",
            [
                try_divide(neg * support[0] + pos * support[1], total)
                for neg, pos in pairs
            ],
            total,
        ),
    )
    return _confusion_cells(scored).select("model_name", inline(entries))


def _threshold_counts(scored: DataFrame) -> DataFrame:
    """Count each class per model and distinct probability. Partial aggregation merges ties before the shuffle."""
    counts = scored.groupBy("model_name", col("probability").alias("threshold")).agg(
        *_class_counts()
    )
    return checkpoint(counts.withColumn("descent", -col("threshold")))


def _with_cumulative_counts(counts: DataFrame, slice_rows: int | None) -> DataFrame:
    """Add cumulative counts of rows at or above each threshold. There are few models, so each is a hot key."""
    slices = Slices.plan(counts, "model_name", ["descent"], slice_rows)
    terms = {
        "point_number": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    return slices.running_totals(slices.tag(counts), terms)


def _area_under_curve() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(
        col("negatives") * (col("true_positives") - col("positives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("roc_auc")


def model_scorecard(scored: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Compute each model's accuracy and exact ROC AUC. The AUC is null if only one class is present."""
    correct_count = when(
        predicted_class(col("threshold")) == 1, col("positives")
    ).otherwise(col("negatives"))
    row_count = F.sum(col("positives") + col("negatives"))
    by_model = _with_cumulative_counts(_threshold_counts(scored), slice_rows).groupBy(
        "model_name"
    )
    return by_model.agg(
        row_count.alias("scored_rows"),
        F.sum("positives").alias("positives"),
        try_divide(F.sum(correct_count), row_count).alias("accuracy"),
        _area_under_curve(),
    )


def roc_curve(scored: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Return the ROC curve of each model with both classes: the origin plus one point per distinct probability."""
    counts = _threshold_counts(scored)
    totals = (
        counts.groupBy("model_name")
        .agg(
            F.sum("positives").alias("all_positives"),
            F.sum("negatives").alias("all_negatives"),
        )
        .filter("all_positives > 0 AND all_negatives > 0")
    )
    points = look_up(
        _with_cumulative_counts(counts, slice_rows), totals, "model_name", "inner"
    ).select(
        "model_name",
        "point_number",
        "threshold",
        (col("false_positives") / col("all_negatives")).alias("fpr"),
        (col("true_positives") / col("all_positives")).alias("tpr"),
    )
    origins = totals.select("model_name").withColumns(
        {name: lit(0) for name in ("point_number", "fpr", "tpr")}
    )
    return points.unionByName(origins, allowMissingColumns=True)


def roc_auc_approx(scored: DataFrame, num_bins: int = AUC_BINS) -> DataFrame:
    """Approximate each model's ROC AUC with a histogram. Only pairs within ``1 / num_bins`` can become false ties."""
    histogram = scored.groupBy(
        "model_name", floor(col("probability") * num_bins).alias("bin")
    ).agg(*_class_counts())
    cumulative_positives = F.sum("positives").over(
        Window.partitionBy("model_name").orderBy(desc("bin"))
    )
    by_model = histogram.withColumn("true_positives", cumulative_positives).groupBy(
        "model_name"
    )
    return by_model.agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _area_under_curve(),
    )


def potential_band_outcomes(scored: DataFrame) -> DataFrame:
    """Compute the observed top-10 rate per model and predicted potential band (high, medium or low)."""
    return scored.groupBy(
        "model_name", potential_band(col("probability")).alias("band")
    ).agg(
        count("*").alias("scored_rows"),
        F.sum("label").alias("positives"),
        avg("label").alias("top_ten_rate"),
        avg("probability").alias("mean_probability"),
    )
