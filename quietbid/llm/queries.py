"""Report queries for the corpus operators. Each ``query(spark, data_dir)`` reads ``<table>.parquet`` inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from quietbid.llm.chat_layouts import to_json_record
from quietbid.llm.chat_template import format_conversations
from quietbid.llm.columns import total_span_length
from quietbid.llm.credentials import STRONG_KINDS, find_credentials
from quietbid.llm.decontamination import find_contamination
from quietbid.llm.html_extraction import train_content_model
from quietbid.llm.language_model import train_language_model
from quietbid.llm.mixing import mix_sources
from quietbid.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from quietbid.llm.quality import evaluate_quality
from quietbid.llm.substrings import find_repeats
from quietbid.llm.toxicity import train_toxicity

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the strong (standalone) matches."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, STRONG_KINDS),
        sha2(serialize_spans(F.filter("spans", lambda span: ~span["weak"])), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept, using ``source`` as the host."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using a model trained on the pages that mark up their main content."""
    pages = read_table(spark, data_dir, "pages")
    text = train_content_model(pages).main_text(col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans on which the loss is computed."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), to_json_record("role", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using four-word shingles, and whether the document is kept."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a model trained on the corpus. One fold of seven is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.smoothing.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability. The labels of one fold of three are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus, and report repeated and removed word counts per document."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size("repeated") > 0).alias("has_repeat"),
        total_span_length(col("repeated")).alias("n_repeated_words"),
        total_span_length(col("removed")).alias("n_removed_words"),
        "text",
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``, so any engine can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
