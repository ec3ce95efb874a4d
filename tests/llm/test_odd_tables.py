"""Tests common to all operators and queries: empty tables, column name conflicts, shuffle loss and SQL parity."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose
from tests.support import (
    assert_rows_equal,
    check_concurrently,
    create_df,
    losing_shuffle_output,
)
from tillsight.llm import queries, statements
from tillsight.llm.__main__ import main
from tillsight.llm.decontamination import find_contamination
from tillsight.llm.language_model import fit_language_model, score_texts
from tillsight.llm.line_rules import clean_lines
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.packing import cut_pieces, pack_pieces
from tillsight.llm.quality_classifier import fit_quality_model, score_quality
from tillsight.llm.queries import QUERIES
from tillsight.llm.sharding import assign_shards
from tillsight.llm.site_templates import extract_main_text
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.warc import write_archives

TABLES = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
CONFLICTING_COLUMNS = (
    "size shard slot kept n_words n_tokens score quality_score clean_text item_ids hit_starts source node group count "
    "host row block pos col draw rank whole place offset sequence_id original sha1 payload N_HIT"
).split()


def test_empty_tables_return_no_rows(spark, tmp_path):
    for name, schema in TABLES.items():
        create_df(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    check_concurrently(
        QUERIES, lambda query: assert_rows_equal(query(spark, str(tmp_path)), [])
    )


def test_all_null_tables_return_one_row_per_input_row(spark, tmp_path):
    for name, schema in TABLES.items():
        create_df(spark, schema, [(None,) * len(schema.split(","))] * 2).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    def check_query(query) -> None:
        assert [row[0] for row in query(spark, str(tmp_path)).collect()] == [None, None]

    check_concurrently(QUERIES, check_query)


def test_extra_columns_pass_through_without_affecting_results(spark, tmp_path):
    rows = [
        (n, generate_prose(n // 2, 60), n, f"http://host/{n}", f"<p>{n}")
        for n in range(6)
    ]
    base_df = create_df(spark, f"{DOCUMENTS_SCHEMA}, {TABLES['pages']}", rows)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")) | {
        "odd.name `x`": create_map(lit(1), lit(2))
    }
    benchmark_df = create_df(spark, TABLES["benchmark"], [(1, generate_prose(0, 20))])
    operators = [
        lambda df: score_quality(df, fit_quality_model(df)).select("doc_id", "kept"),
        lambda df: drop_near_duplicates(df),
        lambda df: assign_shards(df, 2),
        lambda df: count_tokens(df),
        lambda df: score_texts(df, fit_language_model(df)),
        lambda df: write_archives(df, str(tmp_path / str(len(df.columns)))).agg(
            F.sum("records").alias("n")
        ),
        lambda df: pack_pieces(
            cut_pieces(df, 100).join(df.drop("text"), "doc_id"), 100
        ),
        lambda df: extract_main_text(df),
        lambda df: clean_lines(df),
        lambda df: find_contamination(df, benchmark_df),
    ]

    def check_operator(operator) -> None:
        expected_df = operator(base_df)
        result_df = operator(base_df.withColumns(extra_columns))
        assert_rows_equal(result_df.select(*expected_df.columns), expected_df)
        assert "source" not in result_df.columns or result_df.first().source == "theirs"

    check_concurrently(operators, check_operator)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        assert_rows_equal(query(spark, sample), connection.sql(statement))


def test_cli_saves_query_result(spark, sample, tmp_path):
    main(["line_quality", f"--data={sample}", f"--save={tmp_path}"])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), queries.line_quality(spark, sample)
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, as_if_large):
    sf_dir = str(data_dir / "sf0.001")
    shuffle_queries = (
        queries.balanced_shards,
        queries.language_model_scores,
        queries.archived_pages,
        queries.packed_sequences,
    )
    expected = {query: query(spark, sf_dir).collect() for query in shuffle_queries}
    with losing_shuffle_output(spark, times=12):
        check_concurrently(
            shuffle_queries,
            lambda query: assert_rows_equal(query(spark, sf_dir), expected[query]),
        )
