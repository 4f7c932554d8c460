"""A table that supports upserts by key, stored in plain Parquet directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.operators.reshape import null_safe_join
from holdfast.operators.versions import get_latest_records, upsert_latest
from holdfast.session import broadcast_if_small
from holdfast.sources.folder import ResultStore

# Each commit directory holds a full snapshot, one change set, or a rollup of all changes since the snapshot.
SNAPSHOT = "snapshot"
CHANGES = "changes"
ROLLUP = "rollup"

# Automatic compaction rewrites the snapshot only once the changes reach this fraction of its row count.
COMPACTION_RATIO = 0.2

# Number of recent superseded commits to retain, since readers may still be using them. Older ones are deleted
# only if the current run wrote them. If unset, nothing is deleted.
RETENTION_SETTING = "spark.holdfast.supersededFoldersKept"
_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made up of the latest snapshot and subsequent changes.

    An upsert writes only the changed rows to a new commit directory, which readers ignore until it is
    complete. An interrupted write therefore leaves the previous version readable. For each key, the row
    with the greatest ``order`` is kept, so changes may be replayed or applied out of order. Changes are
    compacted after ``max_pending`` upserts. Concurrent writers are not supported.
    """

    folder: ResultStore
    key: Sequence[str]
    order: Sequence[str]
    max_pending: int = 50

    def exists(self) -> bool:
        return bool(self._live())

    def read(self) -> DataFrame:
        snapshot, changes = self._parts()
        return (
            snapshot
            if changes is None
            else upsert_latest(snapshot, changes, self.key, self.order)
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each key in ``df``. A small key set is broadcast to filter during the scan."""
        snapshot, changes = self._parts()
        stored_df = snapshot if changes is None else snapshot.unionByName(changes)
        keys_df = broadcast_if_small(df.select(*self.key).distinct())
        return get_latest_records(
            null_safe_join(stored_df, keys_df, self.key, "left_semi"),
            self.key,
            self.order,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._commit(SNAPSHOT, df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` may contain multiple versions of a key."""
        active_commits = self._live()
        self._commit(
            CHANGES if active_commits else SNAPSHOT,
            get_latest_records(df, self.key, self.order),
        )
        if len(active_commits) >= self.max_pending:
            self.compact(COMPACTION_RATIO)

    def compact(self, rewrite_ratio: float = 0.0) -> None:
        """Compact changes into a new snapshot, or into a rollup if below ``rewrite_ratio`` of the snapshot's rows."""
        snapshot, changes = self._parts()
        if changes is None:
            return
        if changes.count() < rewrite_ratio * snapshot.count():
            self._commit(ROLLUP, get_latest_records(changes, self.key, self.order))
        else:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the commit paths that new readers no longer need. The table's owner decides when to delete them."""
        active = self._live()
        return [
            self.folder.path_of(name)
            for name in self._commits()
            if active and name < active[-1] and name not in active
        ]

    def _commits(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if name.endswith((SNAPSHOT, CHANGES, ROLLUP))
        ]

    def _live(self) -> list[str]:
        """Return the active commits: the latest complete snapshot, then the complete change sets to apply to it."""
        change_commits: list[str] = []
        for name in filter(self.folder.has, reversed(self._commits())):
            if name.endswith(SNAPSHOT):
                return [name, *reversed(change_commits)]
            if not (change_commits and change_commits[-1].endswith(ROLLUP)):
                change_commits.append(name)
        return []

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        paths = [self.folder.path_of(name) for name in self._live()]
        if not paths:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        spark = self.folder.spark
        snapshot = spark.read.parquet(paths[0])
        return snapshot, (
            spark.read.schema(snapshot.schema).parquet(*paths[1:])
            if paths[1:]
            else None
        )

    def _commit(self, commit_type: str, df: DataFrame) -> None:
        version = (
            max((int(name.partition("-")[0]) for name in self._commits()), default=0)
            + 1
        )
        name = f"{version:09d}-{commit_type}"
        self.folder.write_table(name, df)
        if (
            n_retained := self.folder.spark.conf.get(RETENTION_SETTING, None)
        ) is not None:
            _written_in_this_run.add(self.folder.path_of(name))
            for path in _written_in_this_run.intersection(
                self.superseded()[::-1][int(n_retained) :]
            ):
                ResultStore(self.folder.spark, path).remove()
                _written_in_this_run.remove(path)
