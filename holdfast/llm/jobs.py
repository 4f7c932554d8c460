"""Corpus jobs. Each applies one operator to the full ``documents`` table in a data directory.

Jobs return one row of metrics and hashes per document or chunk. Call the operators directly for texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.frames import is_held_out, map_blocks
from holdfast.llm.language_id import fit_language_identifier, identify_languages
from holdfast.llm.language_model import score_texts
from holdfast.llm.licenses import fit_license_classifier, scan_licenses
from holdfast.llm.near_duplicates import group_near_duplicates
from holdfast.llm.packing import pack
from holdfast.llm.quality import fit_line_labeller, score_quality
from holdfast.llm.suffix_array import remove_repeated_bytes
from holdfast.llm.suffix_tree import remove_repeated_passages
from holdfast.llm.tables import read_corpus_table
from holdfast.llm.token_store import build_manifest, write_token_store
from holdfast.llm.tokens import checksums
from holdfast.session import spread
from holdfast.sources.folder import ResultStore


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license family that each document declares, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_df = scan_licenses(spread(docs, "doc_id"), fit_license_classifier(docs))
    n_notices = F.size(F.array_remove("findings.confirmed", False))
    return scanned_df.withColumns(
        {"licenses": F.array_join("licenses", ","), "n_notices": n_notices}
    ).drop("findings")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a neural language model trained on 90% of the corpus."""
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), held_out=is_held_out(10)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarize the result per document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a full, partial or edited copy of an item in the ``benchmark`` table."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and summarize the result per document."""
    normalized_text = F.trim(
        F.regexp_replace(
            "kept", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    predictions_df = identify_languages(
        spread(docs, "doc_id"), fit_language_identifier(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to the ORC table ``tokens`` and return its manifest."""
    path = ResultStore.for_job(spark, out_dir, "token_files").path_of("tokens")
    return build_manifest(
        write_token_store(
            read_corpus_table(spark, data_dir, "documents"), path, tokenizer_path
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced sequences of 2,048 tokens and return the position of each chunk."""
    chunks_df = pack(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path=tokenizer_path
    )
    metadata_cols = [name for name in chunks_df.columns if name != "ids"]
    checksums_df = map_blocks(
        chunks_df,
        lambda block: [checksums(block["ids"])],
        "ids_crc32 long",
        metadata_cols,
        by="ids",
    )
    return checksums_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content line ratio and keep flag, using a model trained on the ``labels`` table."""
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        spread(docs, "doc_id"), fit_line_labeller(docs, labels_df)
    )
    return scored_df.withColumn(
        "n_boilerplate_lines", F.size("boilerplate_lines")
    ).drop("boilerplate_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
