import pickle
import random
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_cased,
    generate_prose,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan
from tillsight.llm.decontamination import find_contamination
from tillsight.llm.wu_manber import WuManber
from tillsight.runtime.workspace import get_shared_folder

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(value: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_cased(value)))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(item_words[start : start + 13], set()).add(item_id)
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(words[start : start + ngram_size]):
                hit_positions.update(range(start, start + ngram_size))
                matched_ids |= item_ids
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    stops = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
    return (
        len(words),
        len(hit_positions),
        starts,
        stops,
        sorted(map(str, matched_ids - {None})),
        0 < len(words) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7, 13])
def test_wu_manber_finds_all_matches_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(0, 2, (40, length)), axis=0)
    words = rng.choice([-1, 0, 1], 5000, p=[0.02, 0.49, 0.49])
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    windows = (
        (start, tuple(words[start : start + length])) for start in range(len(words))
    )
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert list(zip(*WuManber(patterns).search(words))) == expected


@pytest.mark.parametrize("pass_bytes", [10**6, 700])
def test_contamination_matches_reference_for_single_and_multiple_passes(
    spark, pass_bytes
):
    rng = random.Random(6)
    items = [
        (item_id, generate_prose(100 + item_id, 13 + 3 * item_id))
        for item_id in range(8, 12)
    ]
    items += [
        (2, items[0][1]),
        (2, "ONE"),
        (3, "École, x"),
        (None, generate_prose(7, 12)),
        (4, None),
        (5, " ... "),
    ]

    def make_text_with_excerpts(seed: int) -> str:
        sampled_items = [rng.choice(items[:8])[1].split() for _ in range(2)]
        excerpts = [
            " - ".join(words[rng.randrange(3) :][: rng.randrange(10, 30)]).swapcase()
            for words in sampled_items
        ]
        return f"{excerpts[0].swapcase()} {generate_prose(seed + 500, rng.choice([0, 3, 400]))} {excerpts[1].replace('É', 'é')}"

    item_words = items[0][1].split()
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, make_text_with_excerpts(n)) for n in range(80)],
        (80, " ".join(item_words[:7])),
        (81, " ".join(item_words[7:14])),
    ]
    result_df = find_contamination(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        create_df(spark, BENCHMARK_SCHEMA, items),
        pass_bytes=pass_bytes,
    )
    assert_rows_equal(
        result_df.drop("text"),
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )


def test_broadcasts_benchmark_file_paths_instead_of_contents(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    items = [
        (item_id, f"needle{item_id} {generate_prose(item_id, 400)}")
        for item_id in range(12)
    ]
    rows = [*items, (99, generate_prose(99, 50))]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, items).repartition(3),
    )
    assert_rows_equal(
        result_df.drop("text"),
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )
    assert len(broadcast_values) == 1 and b"needle" not in pickle.dumps(
        broadcast_values
    )


def test_flags_contamination_at_five_percent_overlap(spark):
    rows = [(n_words, "needle " + "hay " * (n_words - 1)) for n_words in (20, 21)]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "Needle!")]),
    )
    assert_rows_equal(
        result_df.select("doc_id", "contaminated"), [(20, True), (21, False)]
    )


def test_empty_benchmark_produces_no_matches_and_no_shuffle(spark, sample):
    result_df = find_contamination(
        spark.read.parquet(f"{sample}/documents.parquet"),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.filter("n_hit > 0 OR contaminated OR n_words = 0").isEmpty()


def test_multi_pass_intermediate_output_is_deduplicated_and_excludes_text(
    spark, as_if_large
):
    items = [(item_id, generate_prose(item_id, 20)) for item_id in range(3)]
    contaminated_text = (
        f"{items[2][1]} {generate_prose(50, 30)} {items[1][1]} {items[0][1]}"
    )
    rows = [
        (
            n,
            generate_prose(100 + n, 40) if n % 3 else contaminated_text,
            [("n", n)],
            "mine",
        )
        for n in range(90)
    ]
    corpus_df = create_df(
        spark, f"{DOCUMENTS_SCHEMA}, hits map<string, long>, item_ids string", rows
    )
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.rglob("*.parquet"))

    result_df = find_contamination(
        corpus_df, create_df(spark, BENCHMARK_SCHEMA, items), pass_bytes=1
    )
    assert_rows_equal(
        result_df.drop("text"),
        [(n, {"n": n}, *reference_contamination(text, items)) for n, text, *_ in rows],
    )
    written_tables = [
        pq.read_table(file)
        for file in set(shared_dir.rglob("*.parquet")) - existing_files
    ]
    assert sum(map(len, written_tables)) == len(items) and not any(
        "text" in table.column_names for table in written_tables
    )
