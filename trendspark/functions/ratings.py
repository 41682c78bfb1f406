"""Labels, classes and bands derived from ranks and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, isnan, lit, when

TOP_RANK = 10
DECISION_THRESHOLD = 0.5
# A probability must exceed these thresholds to be rated high or medium.
HIGH_POTENTIAL_THRESHOLD = 0.65
MEDIUM_POTENTIAL_THRESHOLD = 0.40


def get_label_column_name(threshold: int = TOP_RANK) -> str:
    """Return the label column name for a rank threshold."""
    return f"did_it_reach_the_top{threshold}"


LABEL_COLUMN = get_label_column_name()


def reached_top(peak_rank: Column, threshold: int = TOP_RANK) -> Column:
    """Return 1 if the peak rank is at most ``threshold``, otherwise 0. A null rank returns 0."""
    return when(peak_rank <= threshold, 1).otherwise(0)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is strictly greater than 0.5, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def potential_band(probability: Column) -> Column:
    """Bucket a probability into ``high``, ``medium`` or ``low``. Null and NaN return null."""
    band = when(probability > HIGH_POTENTIAL_THRESHOLD, "high").when(
        probability > MEDIUM_POTENTIAL_THRESHOLD, "medium"
    )
    return when(probability.isNotNull() & ~isnan(probability), band.otherwise("low"))


def percent_text(probability: Column) -> Column:
    """Format a probability as a percentage such as ``7.50%``, rounded half to even."""
    return concat(
        bround(probability * 100, 2).cast("decimal(5,2)").cast("string"), lit("%")
    )
