"""Named queries that run the corpus operators on a folder of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tillsight.llm.decontamination import find_contamination
from tillsight.llm.language_model import fit_language_model, score_texts
from tillsight.llm.line_rules import clean_lines
from tillsight.llm.near_duplicates import find_near_duplicates
from tillsight.llm.packing import cut_pieces, pack_pieces
from tillsight.llm.quality_classifier import fit_quality_model, score_quality
from tillsight.llm.sharding import assign_shards
from tillsight.llm.site_templates import extract_main_text
from tillsight.llm.sketches import SimilarityConfig
from tillsight.llm.tasks import text_or_empty
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.warc import read_archives, write_archives
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import new_folder_path, stage


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's prose probability and ``kept`` flag, using a classifier trained on heuristic votes."""
    documents = read_corpus_table(spark, folder, "documents")
    return score_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "quality_score", "kept"
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group exact and near duplicates under their smallest document id, and flag that document as the one to keep."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words, percent),
    )


def balanced_shards(
    spark: SparkSession, folder: str, shard_count: int = 24
) -> DataFrame:
    """Assign documents to contiguous shards of nearly equal byte size and add a text checksum (0 for null text)."""
    return assign_shards(
        read_corpus_table(spark, folder, "documents"), shard_count
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return byte and token counts per document, flagging documents with more than ``limit`` tokens."""
    counts_df = count_tokens(
        read_corpus_table(spark, folder, "documents"), tokenizer_path
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, trained with a 20% holdout split by id."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    train_tokens = lit(model.words.tokens).cast("long").alias("train_tokens")
    # The model grows with the corpus, so keep it sharded regardless of size.
    scored_df = score_texts(documents, model, mapped_bytes=0)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back record metadata. Revisits report the original response's size."""
    output = output or new_folder_path(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), output)
    metadata_cols = ["page_id", "payload_digest", "record_type", "refers_to"]
    stored_bytes = octet_length("payload").cast("long").alias("stored_bytes")
    records_df = stage(
        read_archives(spark, output).records.select(*metadata_cols, stored_bytes)
    )
    sizes_df = stage(
        records_df.groupBy("payload_digest").agg(
            F.max("stored_bytes").alias("payload_bytes")
        )
    )
    joined_df = skew_aware_left_join(
        records_df, sizes_df, "payload_digest", spread_by="page_id"
    )
    return joined_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document piece's position in the training sequences, replacing its token ids with a checksum."""
    pieces_df = cut_pieces(
        read_corpus_table(spark, folder, "documents"), capacity, tokenizer_path
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's article text with the site template removed."""
    extracted_df = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the line rules."""
    return clean_lines(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reject_reason",
        "removed_chars",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


QUERIES = (
    quality_scores,
    near_duplicate_groups,
    balanced_shards,
    token_counts,
    language_model_scores,
    archived_pages,
    packed_sequences,
    main_texts,
    line_quality,
    benchmark_overlap,
)
