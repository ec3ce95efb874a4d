"""Uses prefix filtering to split similar texts into groups that cannot match each other, without pairwise comparison.

Shingles are sorted by ascending document frequency. The overlap of two texts lies at or after their first shared
shingle, so a match requires that shingle to be in the prefix of both (Xiao et al., 2008). In this order, pages sharing
a template start with their page-specific shingles, and are paired on template shingles only if enough shingles remain
in both to reach the similarity threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
)

from tillsight.llm.sketches import SimilarityConfig
from tillsight.operators.components import connected_components
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage


def find_candidate_groups(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate ``node`` with its ``group`` and ``centrality``. Matching nodes always share a group.

    ``members`` must have the columns ``node``, ``n_shingles`` and ``shingles``.
    """
    prefixes = stage(_prefix_shingles(members, similarity.percent))
    aggs = (
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("furthest"),
        count("*").alias("sharing"),
    )
    shingle_stats = stage(
        prefixes.groupBy("shingle").agg(
            *aggs, F.min(struct("n_shingles", "node")).alias("host")
        )
    )
    can_match = "sharing > 1 AND reach >= smallest AND furthest >= n_shingles"
    candidates = skew_aware_left_join(
        prefixes, shingle_stats, "shingle", spread_by="node"
    ).filter(can_match)
    edges = stage(
        candidates.groupBy(col("node").alias("a"), col("host.node").alias("b")).count()
    )
    centralities = edges.groupBy(col("a").alias("node")).agg(
        F.sum("count").alias("centrality")
    )
    return connected_components(edges).toDF("node", "group").join(centralities, "node")


def _prefix_shingles(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each node's prefix shingles. A match that first overlaps at a shingle has at most ``reach`` shingles."""
    shingles = members.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    frequencies = stage(shingles.groupBy("shingle").count().filter("count > 1"))
    shared = skew_aware_left_join(
        shingles, frequencies, "shingle", spread_by="node"
    ).filter("count IS NOT NULL")
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    max_match_size = call_function(
        "div", max_overlap * (100 + threshold_pct), lit(threshold_pct)
    ) - col("n_shingles")
    return (
        shared.withColumn("reach", max_match_size)
        .filter(100 * col("reach") >= threshold_pct * col("n_shingles"))
        .drop("count")
    )
