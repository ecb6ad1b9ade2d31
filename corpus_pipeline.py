"""Build mixed training shards from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

``TABLES`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the
previous stage's output. Results are materialized under ``spark.checkpoint.dir`` so they survive executor loss.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quietbid import build_session
from quietbid.llm.credentials import mask_credentials
from quietbid.llm.decontamination import drop_contaminated
from quietbid.llm.documents import materialize_with_cleanup
from quietbid.llm.mixing import mix_sources
from quietbid.llm.near_duplicates import drop_near_duplicates
from quietbid.llm.quality import drop_low_quality
from quietbid.llm.queries import SOURCE_WEIGHTS, read_table
from quietbid.scaling.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80 percent overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5 percent or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return mask_credentials(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources into shuffled shards according to their target weights."""
    return mix_sources(docs, SOURCE_WEIGHTS).shards()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the materialized result. Intermediate results are deleted once it is written."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *intermediate_stages, (_, final_stage) = STAGES
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, "corpus", run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mask and mix a corpus."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    shards = run(build_session(), args.tables).sortWithinPartitions(
        "shard", "slot", "position"
    )
    shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
