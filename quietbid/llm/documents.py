"""Helpers for joining results computed on narrow tables back to the documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when, xxhash64

from quietbid.llm.columns import make_struct, text_or_empty
from quietbid.scaling.joins import broadcast_if_small
from quietbid.scaling.scratch import materialize, scratch_path, scratch_scope
from quietbid.sources.filesystem import escape_glob


def make_row_key(*other_columns: str) -> Column:
    """Build a key that identifies a row even if ``doc_id`` is null or duplicated. Keys sort by ``doc_id``, nulls last."""
    content_hash = xxhash64(text_or_empty(), *other_columns)
    return make_struct(
        unnumbered=col("doc_id").isNull(), doc_id=col("doc_id"), content=content_hash
    )


def with_row_key(docs: DataFrame, *other_columns: str) -> DataFrame:
    """Return each row as ``key`` and ``doc``, a struct of its columns that avoids name collisions in joins."""
    return docs.select(
        make_row_key(*other_columns).alias("key"), struct("*").alias("doc")
    )


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to measure its size, and broadcast it if small so the join does not shuffle document text."""
    return broadcast_if_small(materialize(df, label))


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct with its text replaced. ``n_chars``, if present, is recomputed where the text changed."""
    doc_schema = df.schema["doc"].dataType
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in doc_schema.names:
        length = F.length("text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = col("text").eqNullSafe(col("doc.text"))
        doc = doc.withField(
            "n_chars", when(is_unchanged, col("doc.n_chars")).otherwise(length)
        )
    return df.select("doc", text.alias("text")).select(inline(array(doc)))


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
