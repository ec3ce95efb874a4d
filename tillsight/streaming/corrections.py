"""Deduplicate orders to their latest record, regardless of how the records are batched."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillsight.operators.keys import get_latest_records
from tillsight.operators.sieve import prefilter_for_join
from tillsight.runtime.workspace import stage
from tillsight.sources.updates import Update
from tillsight.sources.versioned import VersionedTable


def upsert_orders(
    update: Update, orders: VersionedTable, records: DataFrame
) -> DataFrame:
    """Upsert the latest record for each order and return the staged changelog.

    A correction emits a retraction of the old version (``sign`` -1) and an insertion of the new one (``sign`` 1).
    Records older than the stored one are ignored.
    """
    columns = records.columns
    incoming = stage(get_latest_records(records, "order_id"))
    snapshot = update.before(orders)
    changes = incoming.withColumn("sign", lit(1))
    if snapshot.exists:
        new, old = (
            df.select("order_id", struct(*columns, lit(sign).alias("sign")).alias(name))
            for name, sign, df in (
                ("new", 1, incoming),
                ("old", -1, prefilter_for_join(snapshot.read(), incoming, "order_id")),
            )
        )
        entries = when(col("old").isNull(), array("new")).when(
            col("new.record_id") > col("old.record_id"), array("old", "new")
        )
        changes = stage(new.join(old, "order_id", "left").select(inline(entries)))
    update.once(
        orders.upsert,
        changes.filter("sign > 0").drop("sign"),
        changes.filter("sign < 0"),
    )
    return changes
