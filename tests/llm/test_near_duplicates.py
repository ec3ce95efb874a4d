import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    find_similar_groups,
    generate_prose,
    build_shingles,
)
from tests.support import assert_rows_equal, create_df
from tillsight.llm import group_links
from tillsight.llm.arrays import mix64
from tillsight.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillsight.llm.prefix_filter import find_candidate_groups
from tillsight.llm.sketches import (
    SimilarityConfig,
    band_keys,
    minhash_signatures,
    odd_sketches,
    hamming_distances,
)


def reference_components(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    expected = []
    shingle_size = similarity.shingle_words
    for (doc_id, text), component in zip(
        rows,
        find_similar_groups(
            [text for _, text in rows], shingle_size, similarity.percent
        ),
    ):
        min_doc_id = min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        expected.append(
            (
                doc_id,
                len(build_shingles(text, shingle_size)),
                min_doc_id,
                doc_id == min_doc_id,
                len(component),
            )
        )
    return expected


def make_number_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def sample_set_pairs(n_shared: int, n_unique: int) -> tuple[np.ndarray, np.ndarray]:
    """Return MinHash signatures for 2,000 set pairs with ``n_shared`` common elements and ``n_unique`` more per set."""
    elements = (
        mix64(np.arange(2000 * (n_shared + 2 * n_unique)))
        .view(np.int64)
        .reshape(2000, -1)
    )
    offsets = np.arange(2001) * (n_shared + n_unique)
    return minhash_signatures(
        elements[:, n_unique:].ravel(), offsets
    ), minhash_signatures(elements[:, :-n_unique].ravel(), offsets)


def test_lsh_bands_and_sketches_accept_threshold_pairs_and_reject_dissimilar_pairs():
    similarity = SimilarityConfig()
    left, right = sample_set_pairs(80, 10)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert (left == right).mean(axis=1).std() == pytest.approx(0.025, abs=0.003)
    assert (
        (
            band_keys(left, similarity.band_rows)
            == band_keys(right, similarity.band_rows)
        )
        .any(axis=1)
        .all()
    )
    assert (
        hamming_distances(odd_sketches(left), odd_sketches(right)).max()
        <= similarity.max_sketch_distance
    )
    assert (
        hamming_distances(*map(odd_sketches, sample_set_pairs(50, 25)))
        > similarity.max_sketch_distance
    ).mean() > 0.99


def test_clustering_is_exact_at_threshold_and_transitive(spark):
    rows = [
        (1, make_number_text(0, 103)),
        (2, make_number_text(0, 83)),
        (3, make_number_text(1000, 1103)),
        (4, make_number_text(1000, 1082)),
    ]
    rows += [
        (40 - step, make_number_text(2000 + 9 * step, 2103 + 9 * step))
        for step in range(20)
    ]
    rows += [
        (50, "Two WORDS"),
        (51, "two\n words"),
        (52, "two words more"),
        (53, "É"),
        (54, "é"),
    ]
    rows += [(None, make_number_text(0, 100))]
    rows += EDGE_CASE_ROWS
    actual = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(4)
    ).collect()
    assert_rows_equal(actual, reference_components(rows, SimilarityConfig(4)))
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[doc_id] for doc_id in (2, 4, 40, 51)] == [1, 4, 21, 50]


@pytest.mark.parametrize(
    ("similarity", "loose"),
    [
        (SimilarityConfig(), 1000),
        (SimilarityConfig(2, 90), 1000),
        (SimilarityConfig(), 9),
    ],
)
def test_large_group_near_threshold_matches_reference_with_or_without_splitting(
    spark, as_if_large, monkeypatch, similarity, loose
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr(group_links, "MAX_LOOSE_SKETCHES", loose)
    monkeypatch.setattr(group_links, "MAX_LOOSE_SETS", loose)
    rng = random.Random(7)
    base_text = generate_prose(1, 120).replace("\n", " ")
    shared_prefix = generate_prose(2, 80)
    edited_texts = [
        replace_words(
            base_text, rng.sample(range(120), rng.randrange(1, 6)), rng.randrange(2)
        )
        for _ in range(200)
    ]
    prefixed_texts = [
        f"{shared_prefix} {generate_prose(i // 2, rng.randrange(8, 40))}"
        for i in range(20, 170)
    ]
    rows = list(
        enumerate(
            rng.sample([*edited_texts, *prefixed_texts, *[edited_texts[0]] * 150], 500)
        )
    )
    expected = reference_components(rows, similarity)
    assert 20 < len({row[2] for row in expected}) < 300
    assert_rows_equal(
        find_near_duplicates(create_documents_df(spark, rows), similarity), expected
    )


def test_large_near_duplicate_group_yields_n_minus_one_edges(spark, as_if_large):
    members_df = spark.range(30_000).selectExpr(
        "id AS node",
        "0L AS group",
        "1L AS centrality",
        "100L AS n_shingles",
        "array_repeat(id % 4, 8) AS sketch",
    )
    assert (
        group_links.find_spanning_edges(members_df, SimilarityConfig()).count()
        == 29_999
    )


def get_candidate_groups(
    spark, shingle_sets: list[set[int]], threshold_pct: int = 80
) -> dict[int, int]:
    rows = [
        (node, len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    members_df = create_df(
        spark, "node long, n_shingles long, shingles array<long>", rows
    )
    return dict(
        find_candidate_groups(members_df, SimilarityConfig(percent=threshold_pct))
        .select("node", "group")
        .collect()
    )


def test_pages_sharing_a_template_are_grouped_only_when_similar(spark):
    def make_page_shingles(seed: int, n_content_shingles: int) -> set[int]:
        return {*range(80), *range(1000 * seed, 1000 * seed + n_content_shingles)}

    below_threshold = [
        make_page_shingles(seed, 11 + seed % 9) for seed in range(10, 400)
    ]
    groups = get_candidate_groups(
        spark,
        [
            make_page_shingles(1, 10),
            make_page_shingles(2, 10),
            make_page_shingles(3, 40),
            make_page_shingles(3, 45),
            *below_threshold,
        ],
    )
    assert (
        set(groups) == {0, 1, 2, 3} and groups[0] == groups[1] != groups[2] == groups[3]
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_prefix_filter_has_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [
        set(rng.sample(range(n // 3 * 10, n // 3 * 10 + 10), rng.randrange(1, 11)))
        for n in range(900)
    ]
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(x & y) >= percent * len(x | y)
    ]
    groups = get_candidate_groups(spark, shingle_sets, percent)
    assert len(similar_pairs) > 30 and all(
        groups[a] == groups[b] for a, b in similar_pairs
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = generate_prose(8, 200)
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (7, replace_words(text, [50], 0), "b"),
        (3, text, "a"),
        (None, text, "c"),
    ]
    actual = drop_near_duplicates(
        create_df(spark, "doc_id long, text string, source string", rows)
    ).collect()
    assert Counter(actual) == Counter({*rows[: len(EDGE_CASE_ROWS)], (3, text, "a")})
