"""Pipeline tests on a synthetic corpus with a targeted case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, replace_words, generate_prose
from tests.support import assert_rows_equal, create_df
from tillsight.runtime.workspace import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, document string"
BENCHMARK_ITEM = generate_prose(900, 30)
TEXTS = {doc_id: generate_prose(100 + doc_id, 150) for doc_id in range(40)} | {
    **{
        doc_id: " ".join(word + "###" for word in generate_prose(doc_id, 90).split())
        for doc_id in range(50, 56)
    },
    60: generate_prose(60, 20),
    61: generate_prose(61, 150) + "\nAll rights reserved.",
    70: generate_prose(100, 150),
    71: replace_words(generate_prose(101, 150), [70], 0),
    80: f"{generate_prose(80, 150)}\n{BENCHMARK_ITEM}",
    81: f"{generate_prose(81, 900)}\n{BENCHMARK_ITEM}",
}


def write_corpus(spark, folder, rows: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or None, "theirs", None)
        for doc_id, text in rows
    ]
    create_df(spark, SCHEMA, document_rows).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, [*TEXTS.items(), (90, None), (91, "")])
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, dropped_ids[name] = filtered_df, {
            row.doc_id
            for row in docs_df.join(filtered_df, "doc_id", "left_anti").collect()
        }
    assert dropped_ids == {
        "quality_classifier": {*range(50, 56), 90, 91},
        "quality_rules": {60},
        "near_dedup": {70, 71},
        "decontamination": {80},
    }
    assert_rows_equal(
        docs_df.filter("doc_id = 61"),
        [
            (
                61,
                generate_prose(61, 150),
                None,
                "web",
                len(generate_prose(61, 150)),
                "theirs",
                None,
            )
        ],
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [(EDGE_CASE_ROWS, [9006, 9008, 9009, 9009, None, -5]), ([], [])],
    ids=["odd", "empty"],
)
def test_full_pipeline_packs_each_retained_document_once(spark, tmp_path, rows, packed):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert_rows_equal(pieces_df.filter("piece = 0").select("doc_id"), zip(packed))
