"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage is checkpointed to Parquet and read by the next. Rerun with the same output directory to resume.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.language_id import fit_language_identifier, filter_by_language
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack
from holdfast.llm.suffix_tree import strip_repeated_passages
from holdfast.llm.tables import read_corpus_table
from holdfast.session import build_session
from holdfast.sources.folder import ResultStore


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or clearly match none of the languages labelled in ``lang``."""
    return filter_by_language(docs, fit_language_identifier(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents left empty."""
    stripped_df = strip_repeated_passages(docs)
    updated_columns = {
        "n_chars": F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return stripped_df.withColumns(updated_columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into 2,048-token sequences. Null text yields only the EOS token."""
    return pack(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table and return the packed chunks. Empty input gives an empty result.

    Stages already completed in ``out_dir`` are skipped, unless an upstream stage had to be rerun.
    """
    store = ResultStore.for_job(spark, out_dir, "corpus_pipeline")
    resuming = True
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        resuming = resuming and store.has(name)
        docs = (
            store.read_table(name)
            if resuming
            else store.write_table(name, stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="the folder that gets one table for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, out_dir=arguments.out_dir)
