"""Rolls a store table back to the start of a given day and replays it with additional records.

A journal is partitioned by delivery day. Each partition holds that day's valid records, with ``refusal`` set on
rejected ones. Every key written that day has an extra entry, flagged ``has_won``, with its previous row in ``former``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lag, lead, lit, min_by, struct

from tillsight.operators.keys import get_latest_records
from tillsight.operators.sieve import prefilter_for_join, anti_join
from tillsight.operators.summaries import union_by_name
from tillsight.runtime.workspace import stage
from tillsight.sources.versioned import VersionedTable


class Replay:
    """Replays the journal from ``first_day`` onward with new records. Drops that arrive in order need no rollback.

    ``records`` holds all records for the replayed days, and ``opening`` is the table snapshot before those days.
    """

    def __init__(
        self,
        stored_df: DataFrame,
        key: str,
        journal: VersionedTable,
        new_records: DataFrame,
        first_day: str,
    ):
        self.key = key
        self.days = {day for day in journal.partitions if day >= first_day}
        self._entries = journal.read(self.days)
        self._columns = self._entries.schema["former"].dataType.names
        self._stored = stored_df.select(*self._columns)
        existing_records = self._entries.filter("NOT has_won").drop(
            "refusal", "has_won", "former"
        )
        self.records = existing_records.union(
            new_records.select(*existing_records.columns)
        )

        self.opening = self._stored
        self._undone = (
            self._entries.filter("has_won")
            .groupBy(key)
            .agg(min_by("former", "day").alias("former"))
        )
        if self.days:
            self._undone = stage(self._undone)
            self.opening = anti_join(self._stored, self._undone, key).union(
                _get_previous_rows(self._undone)
            )

    def outcome(
        self, validated_df: DataFrame, accepted_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows to upsert, the stored rows they replace, and the journal entries.

        ``validated_df`` holds all records with any rejection reasons; ``accepted_df`` holds those eligible for upsert.
        """
        daily_latest = stage(self._winners(accepted_df))
        latest_rows = daily_latest.filter("is_last").select("row.*")
        # If all of a key's records are now rejected, restore its previous row, or drop the key if it had none.
        upsert_rows = latest_rows.union(
            _get_previous_rows(self._undone.join(latest_rows, self.key, "left_anti"))
        )
        affected_keys = latest_rows.select(self.key).union(
            self._undone.select(self.key)
        )
        replaced_rows = stage(
            prefilter_for_join(self._stored, affected_keys, self.key).join(
                affected_keys, self.key, "left_semi"
            )
        )
        undo_entries = daily_latest.select(
            self.key, "day", "former", lit(True).alias("has_won")
        )
        return (
            upsert_rows,
            replaced_rows,
            union_by_name(
                [validated_df.withColumn("has_won", lit(False)), undo_entries]
            ),
        )

    def _winners(self, records: DataFrame) -> DataFrame:
        """Return the latest record per key and day as ``row``, with the previous row as ``former``."""
        key_window = Window.partitionBy(self.key).orderBy("day")
        affected_rows = prefilter_for_join(self.opening, self.records, self.key)
        opening_rows = affected_rows.select(
            self.key, struct(*self._columns).alias("opened")
        )
        audit_columns = {
            "created_at": coalesce(
                "opened.created_at", first("delivered_at").over(key_window)
            ),
            "updated_at": col("delivered_at"),
        }
        rows = (
            get_latest_records(records, [self.key, "day"])
            .join(opening_rows, self.key, "left")
            .withColumns(audit_columns)
        )
        return rows.withColumn("row", struct(*self._columns)).select(
            self.key,
            "day",
            "row",
            coalesce(lag("row").over(key_window), "opened").alias("former"),
            lead("day").over(key_window).isNull().alias("is_last"),
        )


def _get_previous_rows(entries: DataFrame) -> DataFrame:
    return entries.filter("former IS NOT NULL").select("former.*")
