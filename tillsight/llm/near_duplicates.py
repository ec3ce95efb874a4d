"""Groups documents that are exact or near duplicates of each other.

1. Documents with the same shingle set collapse into one node, so any number of exact duplicates costs one row.
2. Nodes that share a MinHash band are candidates. Odd sketches filter out chance collisions, and the remaining
   candidates form clusters. No text has been shuffled up to this point.
3. Only the texts in those clusters are read again, and edges within a cluster are verified on the full shingle sets.

There are no false positive edges. The false negative rate is a few per million at the threshold, and far lower above it.
Large sets of texts that are similar but below the threshold, such as pages from one template, are separated by their
rarest shingles in linear time. Only those that cannot be separated are compared pairwise, in tiles and on sketches first.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillsight.llm.arrays import lists
from tillsight.llm.group_links import find_spanning_edges
from tillsight.llm.sketches import (
    SimilarityConfig,
    band_keys,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
)
from tillsight.llm.tasks import scratch_name, with_text_metrics
from tillsight.operators.components import connected_components
from tillsight.operators.sieve import split_by_bloom_filter
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage, stage_result


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size``.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. A text
    that is null or has no words matches nothing. Rows are matched by text, never by a shared id; a duplicated row
    produces one output row per occurrence. Null ids sort last.
    """
    return _grouped(documents, similarity).select(
        "source.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("source.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group, with all its columns. Duplicated rows are also removed."""
    duplicates = _grouped(documents, similarity).filter("group_size > 1")
    keep_flags = stage(
        duplicates.select("source", (col("source") == col("keeper")).alias("stays"))
    )
    candidates, unique_docs = split_by_bloom_filter(
        documents, _row_key(), keep_flags.select("source")
    )
    drop_key_col = scratch_name("loser")
    row_number_col = scratch_name("copy")
    keys_to_drop = keep_flags.filter("NOT stays").select(
        col("source").alias(drop_key_col)
    )
    retained = candidates.join(
        keys_to_drop, _row_key() == col(drop_key_col), "left_anti"
    )
    dedup_window = Window.partitionBy(_row_key()).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    return unique_docs.union(
        retained.withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with the same id but different text, and sorts by id with nulls last."""
    fields = {
        "unnamed": col("doc_id").isNull(),
        "doc_id": col("doc_id"),
        "text_hash": xxhash64("text"),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _grouped(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key (``source``), ``n_shingles``, its group's smallest key (``keeper``) and ``group_size``."""
    return stage_result(
        documents.sparkSession,
        lambda: _assign_components(documents.select("doc_id", "text"), similarity),
    )


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = stage(_compute_sketches(texts, similarity))
    set_attributes = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    distinct_sets = sketches.groupBy("set_key").agg(
        F.min("source").alias("source"), count("*").alias("copies"), *set_attributes
    )
    nodes = stage(distinct_sets.withColumn("node", monotonically_increasing_id()))

    buckets = _find_shared_buckets(nodes)
    centralities = buckets.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = stage(
        nodes.select("node", "source", "n_shingles", "sketch").join(
            centralities, "node"
        )
    )
    candidate_edges = find_spanning_edges(
        buckets.drop("count").join(candidates.drop("source"), "node"), similarity
    )
    clustered = stage(
        connected_components(candidate_edges)
        .withColumnRenamed("leader", "group")
        .join(candidates, "node")
    )
    components = connected_components(
        find_spanning_edges(_with_shingles(clustered, texts, similarity), similarity)
    )

    assignments = stage(
        nodes.join(components, "node", "left").selectExpr(
            "set_key", "source", "copies", "coalesce(leader, node) AS group"
        )
    )
    representatives = stage(
        assignments.groupBy("group").agg(
            F.min("source").alias("keeper"), F.sum("copies").alias("group_size")
        )
    )
    representative_by_set = stage(
        skew_aware_left_join(
            assignments.select("set_key", "group"),
            representatives,
            "group",
            spread_by="set_key",
        ).drop("group")
    )
    return skew_aware_left_join(
        sketches.select("source", "n_shingles", "set_key"),
        representative_by_set,
        "set_key",
        spread_by="source",
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> dict:
        shingles, offsets = shingle_sets(chunk, similarity.shingle_words)
        signatures = minhash_signatures(shingles, offsets)
        return {
            "n_shingles": np.diff(offsets),
            "set_key": [
                xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ],
            "bands": list(band_keys(signatures, similarity.band_rows)),
            "sketch": list(odd_sketches(signatures)),
        }

    sketched = with_text_metrics(
        texts,
        sketch_chunk,
        "n_shingles long, set_key binary, bands array<long>, sketch array<long>",
    )
    # Empty shingle sets must not match each other, so each gets its own key.
    set_key = when(col("n_shingles") > 0, col("set_key")).otherwise(
        unhex(md5(_row_key().cast("string")))
    )
    return sketched.select(
        _row_key().alias("source"),
        set_key.alias("set_key"),
        "n_shingles",
        "bands",
        "sketch",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared LSH band key (``group``), with the ``count`` of nodes in that bucket."""
    bands = nodes.filter("n_shingles > 0").select(
        "node", explode("bands").alias("group")
    )
    shared_buckets = stage(bands.groupBy("group").count().filter("count > 1"))
    return stage(
        skew_aware_left_join(bands, shared_buckets, "group", spread_by="node").filter(
            "count IS NOT NULL"
        )
    )


def _with_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_chunk(chunk: pa.Array) -> dict:
        return {"shingles": lists(*shingle_sets(chunk, similarity.shingle_words))}

    candidates, _ = split_by_bloom_filter(texts, _row_key(), members.select("source"))
    member_texts = (
        candidates.select(_row_key().alias("source"), "text")
        .dropDuplicates(["source"])
        .join(members, "source")
    )
    return with_text_metrics(member_texts, shingle_chunk, "shingles array<long>").drop(
        "source", "text"
    )
