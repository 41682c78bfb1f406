"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, xxhash64

from trendspark.llm.tasks import uniform


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and total text bytes in a training sample. Each class may use half of each limit."""

    rows: int = 4000
    text_bytes: int = 8 << 20


@dataclass(frozen=True)
class LabelledTexts:
    """Texts with binary ``labels``. ``prior`` is the smoothed positive rate over all labels, sampled or not."""

    texts: list[bytes]
    labels: np.ndarray
    prior: float

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_logit(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> LabelledTexts:
    """Collect a stratified sample of untruncated texts for ``labels (doc_id, label)``, in hash order up to ``limits``.

    Labels other than 0 and 1, labels without a document, and null or empty texts are excluded. Duplicate labels count
    once, and a document with both labels is an example of both. The sample does not depend on the partitioning.
    """
    valid = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    valid = (
        valid.select("doc_id", col("label").cast("int"))
        .distinct()
        .withColumn("draw", uniform(col("doc_id")))
    )
    counts = dict(valid.groupBy("label").count().collect())
    rows_per_class = limits.rows // 2
    bytes_per_class = limits.text_bytes // 2

    def sample_class(label: int) -> DataFrame:
        is_candidate = (col("label") == label) & (
            col("draw") * counts.get(label, 0) < 2 * rows_per_class + 20
        )
        return valid.filter(is_candidate).orderBy("draw").limit(rows_per_class)

    texts = docs.select("doc_id", col("text").cast("binary"))
    texts = texts.filter(length("text").between(1, bytes_per_class))
    window = (
        Window.partitionBy("label")
        .orderBy("draw", xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (count("*").over(window) <= rows_per_class) & (
        F.sum(length("text")).over(window) <= bytes_per_class
    )
    sample = (
        texts.join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .withColumn("fits", within_limits)
        .filter("fits")
    )
    table = sample.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "label", "text")]
    )
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return LabelledTexts(table["text"].to_pylist(), table["label"].to_numpy(), prior)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
