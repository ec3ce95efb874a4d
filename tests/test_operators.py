"""Test the distributed operators against plain Python, using skewed data with a third of the rows on one key."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, spark_partition_id
from tests.support import (
    assert_rows_equal,
    check_concurrently,
    create_df,
    get_physical_plan,
    settings,
)
from tillsight.operators.batches import apply_in_batches
from tillsight.operators.components import connected_components
from tillsight.operators.cooccurrence import frequent_pairs
from tillsight.operators.ordering import with_global_row_number, with_running_totals
from tillsight.operators.percentiles import percentiles, value_at_rank
from tillsight.operators.sieve import prefilter_for_join, anti_join
from tillsight.operators.skew import find_hot_keys, skew_aware_left_join
from tillsight.runtime.workspace import stage

ROWS = 90_000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return rows of ``id``, ``key``, ``time`` and ``value``; a third have the key ``hot`` and a few a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 9 THEN string(id % 500) END AS key"
    )
    return stage(
        spark.range(ROWS).selectExpr(
            "id", key_expr, "id * 7919 % 1000 AS time", "double(id % 17 - 3) AS value"
        )
    )


def test_find_hot_keys_returns_only_the_skewed_key(skewed):
    assert list(find_hot_keys(skewed, "key")) == ["hot"]


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    names = {"hot": "counter", "1": "one", "unused": "nobody"}
    joined_df = skew_aware_left_join(
        skewed,
        create_df(spark, "key string, name string", names.items()),
        "key",
        spread_by="id",
    )
    result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result_pdf.id) == list(range(ROWS))
    assert list(result_pdf.name) == [names.get(key) for key in result_pdf.key]
    assert (
        result_pdf[result_pdf.key == "hot"].task.value_counts(normalize=True).max()
        < 0.5
    )


def test_skew_aware_join_avoids_shuffle_for_small_lookup_table(spark, skewed):
    lookup_df = stage(create_df(spark, "key string, name string", [("hot", "counter")]))
    assert "hashpartitioning" not in get_physical_plan(
        skew_aware_left_join(skewed, lookup_df, "key", spread_by="id")
    )


def test_prefilter_keeps_matching_rows_and_anti_join_drops_them(
    spark, skewed, as_if_large
):
    keys_df = stage(spark.range(0, ROWS, 100, numPartitions=1))
    assert_rows_equal(prefilter_for_join(skewed, keys_df, "id").select("id"), keys_df)
    unmatched_df = anti_join(skewed, keys_df, "id")
    assert "_sieve_bits" in get_physical_plan(unmatched_df)
    assert unmatched_df.agg(count("*"), count_if(col("id") % 100 == 0)).first() == (
        ROWS - ROWS // 100,
        0,
    )


def test_running_totals_continue_across_hot_key_slices(skewed, as_if_large):
    result_pdf = (
        with_running_totals(skewed, "key", "time", "id", running_total="value")
        .toPandas()
        .sort_values(["time", "id"])
    )
    by_key = result_pdf.groupby("key", dropna=False)
    assert sorted(result_pdf.id) == list(range(ROWS))
    assert list(result_pdf.running_total) == list(by_key.value.cumsum())
    assert list(result_pdf.started_at) == list(by_key.time.transform("min"))


def test_global_row_numbers_are_consecutive_across_slices(skewed, as_if_large):
    result_pdf = with_global_row_number(
        skewed, [desc("value"), "id"], "rank"
    ).toPandas()
    assert list(
        result_pdf.sort_values(["value", "id"], ascending=[False, True])["rank"]
    ) == list(range(1, ROWS + 1))


@pytest.mark.parametrize("bins", [4, 16_384])
def test_percentiles_are_exact(spark, monkeypatch, bins):
    monkeypatch.setattr("tillsight.operators.percentiles._BINS_PER_RANGE", bins)
    rng = np.random.default_rng(5)
    levels = (0, 1, 20, 50, 95, 100)
    samples = {
        "one value": [42.5],
        "both signs": rng.normal(0, 1000, 2001),
        "mostly equal": [*[99.0] * 2000, *rng.uniform(0, 200, 500)],
        "tightly packed": 1e6 + rng.permutation(5000) * 1e-9,
        "far apart": [-1e300, -1e-300, 0.0, 5e-324, 1e-300, 1e300],
    }

    def check(name: str) -> None:
        df = stage(
            create_df(
                spark, "value double", [(value,) for value in [*samples[name], None]]
            )
        )
        sorted_values = sorted(map(Fraction, samples[name]))
        positions = {
            level: divmod(Fraction(level, 100) * (len(sorted_values) - 1), 1)
            for level in levels
        }
        gaps = [upper - lower for lower, upper in itertools.pairwise(sorted_values)] + [
            0
        ]
        expected = {
            level: float(sorted_values[i] + gaps[i] * fraction)
            for level, (i, fraction) in positions.items()
        }
        assert percentiles(df, "value", levels) == pytest.approx(
            expected, rel=1e-15, abs=0
        )

    check_concurrently(samples, check)


def test_percentiles_handle_weights_and_empty_input(spark):
    df = create_df(
        spark, "value double, times bigint", [(1.0, 3), (2.0, 1), (float("inf"), 2)]
    )
    assert percentiles(df, "value", [20, 50, 90], weight="times") == {
        20: 1.0,
        50: 1.5,
        90: float("inf"),
    }
    assert percentiles(df.limit(0), "value", [50]) == {}
    assert value_at_rank(df, "value", 1, count=3) == 2.0
    with pytest.raises(IndexError):
        value_at_rank(df, "value", 3, count=3)


def test_connected_components_handles_long_chains_and_large_hubs(spark, as_if_large):
    chain = random.Random(2).sample(range(3000), 3000)
    edges = [
        *itertools.pairwise(chain),
        *[(5000, spoke) for spoke in range(5001, 7000)],
        (8000, 8001),
        (8001, 8000),
    ]
    result_pdf = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (9000, 9000)])
    ).toPandas()
    components = sorted(sorted(nodes) for _, nodes in result_pdf.groupby("leader").node)
    assert components == [list(range(3000)), list(range(5000, 7000)), [8000, 8001]]


def test_pair_counts_are_exact_for_any_threshold_and_tile_size(spark):
    rng = random.Random(4)
    items = [f"item-{i}" for i in range(60)]
    baskets = [
        items,
        items[:40],
        *[rng.sample(items, rng.randrange(1, 6)) for _ in range(300)],
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = stage(create_df(spark, "basket int, item string", rows))
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )

    def check(case: tuple[int, int]) -> None:
        all_pairs = [
            (a, b, n, item_counts[a], item_counts[b], len(baskets))
            for (a, b), n in pair_counts.items()
        ]
        expected = [row for row in all_pairs if row[2] >= case[0]]
        assert_rows_equal(frequent_pairs(basket_items_df, *case), expected)

    check_concurrently([(1, 2048), (2, 7), (3, 25)], check)


def test_frequent_pairs_avoids_quadratic_blowup_on_large_basket(spark):
    basket_items_df = stage(
        spark.range(100_002).selectExpr(
            "id DIV 100000 AS basket", "string(id % 100000) AS item"
        )
    )
    assert_rows_equal(frequent_pairs(basket_items_df, 2), [("0", "1", 2, 2, 2, 2)])


@pytest.mark.parametrize(("order", "tasks"), [(["id"], 4), (None, 1)])
def test_failed_batch_is_reported_without_affecting_other_batches(
    spark, as_if_large, order, tasks
):
    def get_first_and_last_ids(batch: pd.DataFrame) -> pd.DataFrame:
        if 12 in batch.id.values:
            raise KeyError("twelve")
        first = "no number" if 25 in batch.id.values else batch.id.iloc[0]
        return pd.DataFrame({"first": [first], "last": [batch.id.iloc[-1]]})

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        df = spark.range(35, numPartitions=tasks)
        rows = sorted(
            apply_in_batches(
                df, 10, get_first_and_last_ids, "first long, last long", order
            ).collect()
        )
    assert [row[:2] for row in rows] == [(1, 10), (2, 10), (3, 10), (4, 5)]
    assert [row[3:] for row in rows] == [(0, 9), (None, None), (None, None), (30, 34)]
    assert [row.error and row.error.partition(":")[0] for row in rows] == [
        None,
        "KeyError",
        "ArrowInvalid",
        None,
    ]
