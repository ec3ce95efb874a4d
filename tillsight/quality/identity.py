"""Identity resolution: groups customer ids that may be the same person because they share mobile numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tillsight.operators.components import connected_components
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Return one row per customer id with its group: all ids transitively connected by shared mobile numbers.

    ``group_id`` is the group's smallest id. Each id is linked only to the smallest id of each of its
    mobile numbers, so the edge count grows linearly rather than quadratically with the ids sharing a number.
    """
    customer_mobiles = stage(
        customers.select("customer_id", "mobile_number").distinct()
    )
    anchors = customer_mobiles.groupBy("mobile_number").agg(
        F.min("customer_id").alias("anchor")
    )
    edges = stage(
        skew_aware_left_join(
            customer_mobiles, anchors, "mobile_number", spread_by="customer_id"
        ).select("customer_id", "anchor")
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "customer_id", "leader"
    )
    members = stage(
        edges.groupBy("customer_id")
        .agg(count_if(col("customer_id") == col("anchor")).alias("anchored_mobiles"))
        .join(components, "customer_id", "left")
        .withColumn("leader", coalesce("leader", "customer_id"))
    )
    groups = members.groupBy("leader").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("anchored_mobiles").alias("group_mobiles"),
    )
    return skew_aware_left_join(
        members, groups, "leader", spread_by="customer_id"
    ).select("customer_id", *groups.columns[1:])
