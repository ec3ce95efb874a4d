"""Idempotent multi-table updates that can be safely retried after an interruption."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from tillsight.sources.versioned import VersionedTable


class Update:
    """One write to each of several tables, identified by a ``name`` that is stable across retries.

    Every write records the name and the starting versions of all tables in its commit metadata. A retry uses that
    metadata to read the tables as they were ``before``, reuse the first attempt's ``time`` and skip writes that
    already committed. If anything else has been written since, the retry starts over from the current versions.
    """

    def __init__(self, name: str, time: datetime, *tables: VersionedTable):
        self._tables = tables
        self._fresh = {
            "name": name,
            "time": time.isoformat(),
            "from": [table.version.number for table in tables],
        }
        self._note = next(
            filter(
                self._continues, (table.version.notes.get("update") for table in tables)
            ),
            self._fresh,
        )

    @property
    def time(self) -> datetime:
        """The timestamp of the first attempt."""
        return datetime.fromisoformat(self._note["time"])

    @property
    def is_complete(self) -> bool:
        """Whether the update has been committed to every table."""
        return all(map(self._has_written, self._tables))

    def start_anew(self) -> None:
        """Reset the update, ignoring earlier attempts."""
        self._note = self._fresh

    def before(self, table: VersionedTable) -> VersionedTable:
        """Return the table at the version the first attempt started from."""
        return table.at(self._note["from"][self._tables.index(table)])

    def once(self, write_method: Callable, *dfs: DataFrame, **options) -> None:
        """Call a table's bound write method, unless an earlier attempt already committed to that table."""
        if not self._has_written(write_method.__self__):
            write_method(*dfs, **options, update=self._note)

    def _has_written(self, table: VersionedTable) -> bool:
        return table.version.notes.get("update") == self._note

    def _continues(self, metadata: dict | None) -> bool:
        if not metadata or metadata["name"] != self._fresh["name"]:
            return False
        start_versions = [
            table.version.number - (table.version.notes.get("update") == metadata)
            for table in self._tables
        ]
        return start_versions == metadata["from"]


def get_last_update_name(table: VersionedTable) -> str:
    """Return the name of the last update that wrote to the table, or an empty string if there was none."""
    return table.version.notes.get("update", {}).get("name", "")
