from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import assert_rows_equal
from tillsight.llm.sharding import assign_shards, write_shards

# A third of the texts are identical.
ROWS = [
    (doc_id, generate_prose(doc_id * (doc_id % 3 > 0), 5 + doc_id % 3 * (doc_id % 50)))
    for doc_id in range(600)
]


def reference_shards(rows: list[tuple], num_shards: int) -> list[tuple]:
    sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in sorted(rows)]
    total_bytes = sum(size for _, size in sizes)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        assignments.append((doc_id, size, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize("partitions", [1, 7])
def test_shards_are_contiguous_and_balanced_for_any_partitioning(
    spark, as_if_large, partitions
):
    actual = (
        assign_shards(create_documents_df(spark, ROWS, partitions), 24)
        .drop("text")
        .collect()
    )
    assert_rows_equal(actual, reference_shards(ROWS, 24))
    sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(24)
    ]
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row.size for row in actual
    )


def test_edge_case_rows_get_unique_slots(spark):
    actual = (
        assign_shards(create_documents_df(spark, EDGE_CASE_ROWS), 5)
        .orderBy("shard", "slot")
        .collect()
    )
    assert Counter(row[:2] for row in actual) == Counter(EDGE_CASE_ROWS)
    assert [row.doc_id for row in actual[:3]] == [None, None, -5]
    counts = Counter(row.shard for row in actual).values()
    assert [row.slot for row in actual] == [
        slot for count in counts for slot in range(count)
    ]
    assert {row.size for row in actual if not row.text} == {8}


def test_written_shards_preserve_document_order(spark, as_if_large, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ROWS), 3), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    assert [
        (row["doc_id"], row["text"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ] == ROWS
