"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. Every stage except the last preserves its input columns. The first stage drops null and empty texts,
and the third removes duplicate rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tillsight.llm.decontamination import find_contamination
from tillsight.llm.line_rules import clean_lines
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.packing import cut_pieces, pack_pieces
from tillsight.llm.quality_classifier import fit_quality_model, score_quality
from tillsight.llm.queries import read_corpus_table
from tillsight.runtime.workspace import stage_result

SEQUENCE_TOKENS = 2048


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including texts with no words."""
    return (
        score_quality(_wrap_rows(docs), fit_quality_model(docs))
        .filter("kept")
        .select("document.*")
    )


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the line rules, and recompute ``n_chars`` if present."""
    cleaned_doc = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        clean_lines(_wrap_rows(docs))
        .filter("kept")
        .select(cleaned_doc.alias("document"))
        .select("document.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest-id row of each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    contamination_df = find_contamination(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("NOT contaminated").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a training sequence."""
    return pack_pieces(
        cut_pieces(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_prose),
    ("quality_rules", keep_clean_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so columns added by an operator cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
