"""Named queries that take ``(spark, data_dir)`` and apply one operator to a whole table with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from trendspark.llm.collocations import mine_collocations
from trendspark.llm.decontamination import find_leaks
from trendspark.llm.embeddings import find_embedding_duplicates
from trendspark.llm.jaccard import jaccard_join
from trendspark.llm.labelled import LabelledTexts, sample_labelled_texts
from trendspark.llm.language import fit_languages, identify_languages
from trendspark.llm.lexical import rank_documents
from trendspark.llm.license_templates import PHRASES
from trendspark.llm.licenses import scan_licenses
from trendspark.llm.neighbours import build_index, find_nearest_neighbours
from trendspark.llm.packing import pack_documents
from trendspark.llm.quality import fit_quality, score_quality
from trendspark.llm.sharding import assign_shards
from trendspark.llm.substrings import remove_repeated_passages
from trendspark.llm.tasks import limit_arrow_batch_size
from trendspark.llm.toxicity import fit_toxicity, score_toxicity
from trendspark.operators.skew import spread
from trendspark.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SHARDS = 40
QUERY_SAMPLE_INTERVAL = 100
RECORD_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    limit_arrow_batch_size(spark)
    return spread(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The ``base`` columns and word positions cover only the plain phrases; ``labels`` covers all templates. ``score`` is
    the largest fraction of a template's wording covered by any match.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    scanned_df = scan_licenses(read_documents(spark, data_dir))
    base_matches = F.filter(
        "licenses", lambda match: match["plain"] & (match["template"] < len(PHRASES))
    )
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.wording"), lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the minimum word edit distance."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    leaks_df = find_leaks(
        docs, read_table(spark, data_dir, "benchmark"), keep_text=False
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep from each cluster."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose, holding out 25% from training."""
    held_out = _in_fold(2, of=4)
    network = fit_quality(_load_training_sample(spark, data_dir, "quality", held_out))
    return _apply_threshold(
        score_quality(read_documents(spark, data_dir), network),
        "quality",
        QUALITY_THRESHOLD,
        held_out,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the space-joined remaining words."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or each chunk of a long document, in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score margin, holding out 25% when fitting the dictionaries."""
    held_out = _in_fold(2, of=4)
    dictionaries = fit_languages(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(read_documents(spark, data_dir), dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_margin").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% from training."""
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(_load_training_sample(spark, data_dir, "toxic", held_out))
    return _apply_threshold(
        score_toxicity(read_documents(spark, data_dir), model),
        "toxicity",
        TOXICITY_THRESHOLD,
        held_out,
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it has any near-duplicates."""
    return jaccard_join(read_documents(spark, data_dir)).drop("text_hash")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size. Identical texts are adjacent and ordered by id.

    Null texts are treated as empty, and a text is never split across shards.
    """
    content = coalesce("text", lit("")).cast("binary")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(
        sizes_df, SHARDS, col("size"), [col("text_crc32"), col("doc_id")]
    ).select(
        *sizes_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent phrases with the highest word association scores in each language."""
    return mine_collocations(read_documents(spark, data_dir))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical relevance for each benchmark item."""
    return rank_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _load_training_sample(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> LabelledTexts:
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    return sample_labelled_texts(read_table(spark, data_dir, "documents"), labels)


def _apply_threshold(
    scored_df: DataFrame, score_col: str, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), col(score_col).alias("score"), predicted
    )
