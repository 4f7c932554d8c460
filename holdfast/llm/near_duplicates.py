"""Group near-duplicate documents using SuperMinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets are grouped up front under one representative. Representatives whose signatures
match in a band share a *bucket*. Two passes connect all similar pairs within a bucket, at a cost of about one
comparison per member regardless of bucket size:

1. Compare every member with the bucket's most central member, and group the matches into connected components.
2. In buckets that still contain multiple groups, compare members across groups only if they share one of their
   rarest shingles, as any matching pair must (the prefix and positional filters of Xiao et al., 2008). This handles
   large numbers of dissimilar documents that share a passage, as well as the outliers of a large group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import mix64, to_binary_array, to_list_array, segment_sum
from holdfast.llm.components import connected_components
from holdfast.llm.frames import Columns, with_identity, map_blocks
from holdfast.llm.minhash import band_keys, shingle_sets, super_minhash
from holdfast.llm.scratch import ScratchDir
from holdfast.llm.sieve import probe_bloom_filter, build_bloom_filter

TILE_MEMBERS = 256
_DOC_KEY = ["doc_id", "digest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair with similarity ``s`` shares no bucket with a probability of about ``(1 - s**band_slots)**n_bands``: with
    the defaults, one in four million at 0.75 and one in a billion at 0.8. Add bands when lowering ``percent``.
    """

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 40
    band_slots: int = 4

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size - overlap
        )


def _compute_sketches(similarity: SimilarityConfig, block: pa.RecordBatch) -> Columns:
    shingles, offsets = shingle_sets(block["text"], similarity.shingle_words)
    keys = band_keys(
        super_minhash(shingles, offsets, similarity.n_bands * similarity.band_slots),
        similarity.n_bands,
    )
    fingerprints = np.column_stack(
        [segment_sum(shingles, offsets), segment_sum(mix64(shingles), offsets)]
    )
    row_offsets = np.arange(len(offsets))
    return [
        np.diff(offsets),
        to_binary_array(fingerprints.view(np.uint8).ravel(), 16 * row_offsets),
        to_list_array(keys.view(np.int64).ravel(), similarity.n_bands * row_offsets),
    ]


def _compute_shingles(similarity: SimilarityConfig, block: pa.RecordBatch) -> Columns:
    shingles, offsets = shingle_sets(block["text"], similarity.shingle_words)
    return [to_list_array(shingles.view(np.int64), offsets)]


def _bucket_members(representatives: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the members of non-singleton buckets.

    The ``company`` column scores a set's centrality as the total size of its non-singleton buckets across all bands.
    """
    bucketed = representatives.select(
        "set", *_DOC_KEY, "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = scratch.table(
        bucketed.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("set"))
    members = (
        bucketed.select("set", "bucket")
        .join(shared_buckets, "bucket")
        .select("set", "bucket", centrality.alias("company"))
    )
    return scratch.table(
        members.join(representatives.select("set", *_DOC_KEY, "size"), "set")
    )


def _fetch_shingle_sets(
    docs: DataFrame,
    set_keys: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Compute ``shingles`` for each set in ``set_keys``. A Bloom filter drops most other texts before the shuffle."""
    bloom_filter = build_bloom_filter(set_keys.select("digest"), bits_each=32)

    def prefilter_block(block: pa.RecordBatch) -> Columns:
        return block.take(
            probe_bloom_filter(bloom_filter, block["digest"].to_numpy())
        ).columns

    texts = (
        map_blocks(docs, prefilter_block, "doc_id long, digest long, text string")
        .join(set_keys, _DOC_KEY)
        .dropDuplicates(["set"])
    )
    return scratch.table(
        map_blocks(
            texts,
            partial(_compute_shingles, similarity),
            "shingles array<long>",
            ["set", "doc_id"],
        )
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate (``set``, ``other``) pairs by exact Jaccard similarity and return the matching document ids."""
    other_sets = sets.toDF("other", "other_id", "other_shingles")
    sizes = F.size("shingles"), F.size("other_shingles")
    is_match = similarity.is_reached(
        F.size(F.array_intersect("shingles", "other_shingles")), *sizes
    )
    joined = (
        pairs.select("set", "other")
        .distinct()
        .join(other_sets, "other")
        .join(sets, "set")
    )
    return joined.filter(is_match).select("doc_id", "other_id")


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("is_mixed")


def _rarest_shingles(
    unresolved_sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Apply the prefix filter, keeping shingles that could be the rarest a set shares with a match in another group.

    ``reach`` is an upper bound on that pair's overlap. It counts this shingle and all of the set's more frequent
    shingles that occur in multiple groups.
    """
    postings = unresolved_sets.select(
        "set",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = scratch.table(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n"), _has_multiple_groups())
        .filter("is_mixed")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("set").orderBy(F.desc("n"), "shingle")
    )
    ranked = postings.join(shared_shingles, "shingle").select(
        *postings.columns, max_overlap.alias("reach")
    )
    return scratch.table(
        ranked.filter(
            similarity.is_reached(F.col("reach"), F.col("size"), F.col("reach"))
        )
    )


def _cross_group_candidates(
    unresolved_sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return candidate pairs of sets from different groups that could still meet the similarity threshold.

    The sets containing each shingle are salted into tiles. Sets outside the shingle's largest (``main``) group are
    replicated to every tile, provided they could match the smallest set containing it. Members of the same large
    group are therefore never compared with each other.
    """
    prefixes = _rarest_shingles(unresolved_sets, similarity, scratch)
    aggregations = F.count("*").alias("n"), F.min("size").alias("least")
    group_stats = prefixes.groupBy("shingle", "group").agg(*aggregations)
    n_tiles = F.ceil(F.sum("n") / TILE_MEMBERS).alias("n_tiles")
    main_group = F.max_by("group", "n").alias("main")
    shingle_stats = group_stats.groupBy("shingle").agg(
        _has_multiple_groups(), n_tiles, main_group, F.min("least").alias("least")
    )
    postings = scratch.table(
        prefixes.join(scratch.table(shingle_stats.filter("is_mixed")), "shingle")
    )

    max_overlap = F.col("reach")
    size = F.col("size")
    group = F.col("group")
    probes = postings.filter(
        (group != F.col("main"))
        & similarity.is_reached(max_overlap, size, F.greatest("least", max_overlap))
    )
    replicated_probes = probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    salted_postings = postings.select(
        "shingle", F.pmod(F.xxhash64("set"), "n_tiles"), "set", "group", "size", "reach"
    )
    salted_postings = salted_postings.toDF(
        "shingle", "tile", "other", "other_group", "other_size", "other_reach"
    )
    is_canonical_order = (F.col("other_group") == F.col("main")) | (
        group < F.col("other_group")
    )
    can_match = similarity.is_reached(
        F.least(max_overlap, "other_reach"), size, F.col("other_size")
    )
    return replicated_probes.join(salted_postings, ["shingle", "tile"]).filter(
        is_canonical_order & can_match
    )


def _find_duplicate_groups(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Map each ``doc_id`` to its component's minimum id as ``group``, omitting the minimum id itself."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
    distinct_sets = valid_sketches.groupBy("print").agg(
        F.min(F.struct(*_DOC_KEY, "size", "buckets")).alias("first")
    )
    representatives = scratch.table(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("set"), "print", "first.*"
        )
    )
    representative_ids = representatives.select(
        "print", F.col("doc_id").alias("original")
    )
    exact_matches = (
        valid_sketches.join(representative_ids, "print")
        .select("doc_id", "original")
        .filter("doc_id != original")
    )

    members = _bucket_members(representatives, scratch)
    sets = _fetch_shingle_sets(
        docs,
        scratch.table(members.select("set", *_DOC_KEY).distinct()),
        similarity,
        scratch,
    )

    center = F.max_by(
        F.expr("struct(set AS other, size AS other_size)"),
        F.struct("company", *_DOC_KEY),
    )
    centers = scratch.table(
        members.groupBy("bucket")
        .agg(center.alias("centre"))
        .select("bucket", "centre.*")
    )
    non_centers = scratch.table(members.join(centers, "bucket").filter("set != other"))
    candidate_pairs = non_centers.filter(
        similarity.is_reached(
            F.least("size", "other_size"), F.col("size"), F.col("other_size")
        )
    )
    edges = scratch.table(
        exact_matches.union(_verified(candidate_pairs, sets, similarity))
    )
    groups = connected_components(edges, scratch).toDF("doc_id", "group")

    member_groups = non_centers.join(groups, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    mixed_buckets = scratch.table(
        member_groups.groupBy("bucket").agg(_has_multiple_groups()).filter("is_mixed")
    )
    unresolved_sets = scratch.table(
        sets.join(
            member_groups.join(mixed_buckets, "bucket")
            .select("set", "group")
            .distinct(),
            "set",
        )
    )
    if unresolved_sets.isEmpty():
        return groups
    edges = scratch.table(
        _verified(
            _cross_group_candidates(unresolved_sets, similarity, scratch),
            sets,
            similarity,
        )
    )
    return connected_components(groups.union(edges), scratch).toDF("doc_id", "group")


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, digest, size, group`` for every row. ``group`` is null for the minimum id in each group."""
    keyed_docs = with_identity(docs).select(*_DOC_KEY, "text")
    with ScratchDir(docs.sparkSession) as scratch:
        schema = "size long, print binary, buckets array<long>"
        sketches = scratch.table(
            map_blocks(
                keyed_docs, partial(_compute_sketches, similarity), schema, _DOC_KEY
            )
        )
        groups = _find_duplicate_groups(keyed_docs, sketches, similarity, scratch)
        return scratch.result(
            sketches.select(*_DOC_KEY, "size").join(groups, "doc_id", "left")
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept`` flag.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every match is verified on the full
    sets of 64-bit shingle hashes. A text with no words matches nothing. Rows that share an id are treated as one
    document with the matches of all their texts. A row with a null id is kept, with a null ``component_id``.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(group, doc_id) AS component_id",
        "group IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as ``kept``, deduplicated by id and text."""
    duplicates = _assign_groups(docs, similarity).filter("group IS NOT NULL")
    return (
        with_identity(docs)
        .select(*_DOC_KEY, "row")
        .dropDuplicates(_DOC_KEY)
        .join(duplicates, _DOC_KEY, "anti")
        .select("row.*")
    )
