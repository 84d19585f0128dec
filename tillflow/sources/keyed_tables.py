"""Merge-on-read tables with one current row per key.

An upsert appends only its own batch; readers deduplicate by key. Since the winning version depends
only on the row values, upserts are idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.joins import filter_by_keys
from tillflow.operators.keyed import latest_per_key
from tillflow.session import cached, in_background, run_concurrently
from tillflow.sources.commits import Commit, Manifest
from tillflow.sources.files import Folder, TemporaryFolder
from tillflow.sources.ranges import Ranges
from tillflow.sources.tables import Layout, Table, empty_dataframe

_TOMBSTONE_COLUMN = "moved_away"
_AGGREGATE_PATH = "_tally/rows"


class RunningAggregate(NamedTuple):
    """Running sums over a table's current rows. ``of`` maps rows to their contributions to ``sums`` by ``groups``.

    Both are DDL schema strings. The first sum is a row count, and groups with no rows are dropped.
    Each commit stores its own delta to the sums, so they always stay consistent with the rows.
    """

    groups: str
    sums: str
    of: Callable[[DataFrame], DataFrame]

    def total(self, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Sum ``added`` minus ``removed`` contributions per group, dropping groups whose sums are all zero."""
        sum_schema = StructType.fromDDL(self.sums)
        if removed is not None:
            added = added.unionByName(
                removed.withColumns({name: -F.col(name) for name in sum_schema.names})
            )
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in sum_schema
        ]
        any_nonzero = " OR ".join(f"{name} != 0" for name in sum_schema.names)
        return (
            added.groupBy(*StructType.fromDDL(self.groups).names)
            .agg(*sum_exprs)
            .filter(any_nonzero)
        )


class DerivedTable(NamedTuple):
    """A table in the same store that receives every write to its source table, transformed by ``of``."""

    layout: KeyedLayout
    of: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class KeyedLayout(Layout):
    """A layout with key columns and the SQL version expressions that ``pick`` uses to deduplicate by key.

    Set ``day_can_change`` if a newer version may belong to another day. The upsert then writes a
    tombstone to the key's previous day, so reading one day never requires scanning the others. This
    requires ``version`` to be plain columns, with the highest version winning.
    """

    key: tuple[str, ...]
    version: tuple[str, ...]
    pick: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = (
        latest_per_key
    )
    day_can_change: bool = False
    tally: RunningAggregate | None = None
    followers: tuple[DerivedTable, ...] = ()

    def at(self, store: Folder) -> KeyedTable:
        """Return the table with this layout in the given store folder."""
        return KeyedTable(store, self)


class KeyedTable(Table):
    """A table that is written by upserts."""

    layout: KeyedLayout

    def __init__(self, store: Folder, layout: KeyedLayout):
        super().__init__(store / layout.name, layout)
        self._followers = [
            (derived_layout.at(store), derive)
            for derived_layout, derive in layout.followers
        ]

    def read(self, ranges: Ranges | None = None) -> DataFrame:
        """Return the current row for each key. A filter or ranges on the day column prune other days' files."""
        commits = self.commits()
        df = self._scan(commits, ranges)
        return _drop_tombstones(self._merged(df) if len(commits) > 1 else df)

    def versions(self, ranges: Ranges | None = None) -> DataFrame:
        """Return every stored version, including those that compaction would drop."""
        return _drop_tombstones(self._scan(self.commits(), ranges))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df`` on the first key column and any other key columns it contains.

        Commits and file sections outside the requested key ranges are skipped, and few unmatched rows are shuffled.
        """
        commits = self.commits()
        join_keys = [name for name in self.layout.key if name in keys_df.columns]
        if not commits:
            return _drop_tombstones(self._scan(commits))
        pruned_df = self._scan(commits, Ranges.around(keys_df, join_keys[0]))
        return _drop_tombstones(
            self._merged(filter_by_keys(pruned_df, keys_df, join_keys))
        )

    def tallies(self) -> DataFrame:
        """Return the running aggregate defined by the layout's ``tally``, without scanning the table's rows."""
        return self.layout.tally.total(self._changes_to_tally(self.commits()))

    def upsert(self, df: DataFrame, batch_id: str, are_winners: bool = False) -> int:
        """Upsert a batch and return the number of rows written. An already committed batch writes none.

        Set ``are_winners`` for rows returned by ``winners`` to avoid deduplicating them again.
        """
        derived_upserts = [
            partial(table.upsert, derive(df), batch_id)
            for table, derive in self._followers
        ]
        return run_concurrently(
            self.spark,
            partial(self._upsert_own, df, batch_id, are_winners),
            *derived_upserts,
        )[0]

    def load_increments(self, df: DataFrame, batch_column: str) -> None:
        """Bulk load an empty table in a single write, equivalent to one upsert per value of ``batch_column``."""
        manifest = Manifest.of(self.folder)
        if manifest.commits or self.layout.tally or self._followers:
            raise ValueError(
                f"{self.folder.path} is not empty, or has a tally or followers"
            )
        changes = self.winners(df, batch_column)
        if self.layout.day_can_change:
            changes = changes.unionByName(
                self._move_markers(df, batch_column), allowMissingColumns=True
            )
        with self._staged(changes, batch_column) as (staging_dir, _, _):
            for number, name in enumerate(
                staging_dir.names(f"{batch_column}="), start=1
            ):
                manifest = manifest.publish(
                    staging_dir / name,
                    Commit(number, number, "batch", name.partition("=")[2]),
                )

    def winners(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Select the table's columns from ``df`` and deduplicate by key and ``extra_keys`` using the layout's ``pick``."""
        layout = self.layout
        columns = [
            name
            for name in self._file_schema.names
            if name != _TOMBSTONE_COLUMN and name not in layout.computed
        ]
        return layout.pick(
            df.select(*columns, *extra_keys), [*layout.key, *extra_keys], layout.version
        )

    def _upsert_own(self, df: DataFrame, batch_id: str, are_winners: bool) -> int:
        layout = self.layout
        manifest = Manifest.of(self.folder)
        if batch_id in manifest.batches:
            return 0
        changes = df if are_winners else self.winners(df)
        if not (manifest.commits and (layout.day_can_change or layout.tally)):
            return self._append_tallied(changes, batch_id, changes)
        with cached(self.matching(df)) as existing:
            if not existing.count():
                return self._append_tallied(changes, batch_id, changes)
            # Only keys that already exist in the table need a version comparison.
            updates = self.winners(filter_by_keys(df, existing, layout.key))
            with cached(updates.union(existing.select(updates.columns))) as candidates:
                added = changes.unionByName(self.winners(candidates))
                if layout.day_can_change:
                    changes = changes.unionByName(
                        self._move_markers(candidates), allowMissingColumns=True
                    )
                return self._append_tallied(changes, batch_id, added, candidates)

    def _append_tallied(
        self,
        changes: DataFrame,
        batch_id: str,
        added: DataFrame,
        removed: DataFrame | None = None,
    ) -> int:
        """Append a batch and update the running aggregate, if any, by adding ``added`` and subtracting ``removed``."""
        aggregate = self.layout.tally
        if not aggregate:
            return self.append(changes, batch_id)
        delta = aggregate.total(
            aggregate.of(added), None if removed is None else aggregate.of(removed)
        )
        with (
            TemporaryFolder(self.folder, "_staging") as staging_dir,
            in_background(
                self.spark, partial(_write_aggregate, delta, staging_dir)
            ) as future,
        ):
            return self.append(
                changes,
                batch_id,
                complete=lambda commit_dir: future.result().move_to(
                    commit_dir / _AGGREGATE_PATH
                ),
            )

    def _changes_to_tally(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self.layout.tally.groups}, {self.layout.tally.sums}"
        )
        paths = [f"{path}/{_AGGREGATE_PATH}" for path in self._paths(commits)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.folder, schema)
        )

    def _complete_whole(self, commit_dir: Folder) -> None:
        aggregate = self.layout.tally
        if aggregate or self._followers:
            df = self._load([commit_dir.path], commit_dir)
            aggregate_writes = (
                [
                    lambda: _write_aggregate(
                        aggregate.total(aggregate.of(df)), commit_dir / _AGGREGATE_PATH
                    )
                ]
                if aggregate
                else []
            )
            run_concurrently(
                self.spark,
                *aggregate_writes,
                *[
                    partial(table.replace, derive(df))
                    for table, derive in self._followers
                ],
            )

    def _complete_merge(
        self, commit_dir: Folder, merged_commits: Sequence[Commit]
    ) -> None:
        if self.layout.tally:
            _write_aggregate(
                self.layout.tally.total(self._changes_to_tally(merged_commits)),
                commit_dir / _AGGREGATE_PATH,
            )

    def _move_markers(self, candidates: DataFrame, *extra_columns: str) -> DataFrame:
        """Build tombstones with each key's winning version for every other day that holds a version of that key."""
        key = self.layout.key
        version = self.layout.version
        day = self.layout.day
        return (
            candidates.groupBy(*key)
            .agg(
                F.max(F.struct(*version, day, *extra_columns)).alias("winner"),
                F.collect_set(day).alias("days"),
            )
            .select(
                *key,
                *[f"winner.{name}" for name in (*version, *extra_columns)],
                F.explode(F.array_remove("days", F.col("winner")[day])).alias(day),
                F.lit(True).alias(_TOMBSTONE_COLUMN),
            )
        )

    @cached_property
    def _file_schema(self) -> StructType:
        tombstone_ddl = (
            f", {_TOMBSTONE_COLUMN} boolean" if self.layout.day_can_change else ""
        )
        return StructType.fromDDL(self.layout.schema + tombstone_ddl)

    def _conformed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        if self.layout.day_can_change and _TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(None))
        return super()._conformed(df, *extra_columns)

    def _file_order(self) -> Sequence[str]:
        return [name for name in self.layout.key if name != self.layout.day]

    def _merged(self, df: DataFrame) -> DataFrame:
        layout = self.layout
        day_columns = [layout.day] if layout.day else []
        return layout.pick(df, [*day_columns, *self._file_order()], layout.version)


def _write_aggregate(change: DataFrame, folder: Folder) -> Folder:
    change.write.parquet(folder.path)
    return folder


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col(_TOMBSTONE_COLUMN).isNull()).drop(_TOMBSTONE_COLUMN)
        if _TOMBSTONE_COLUMN in df.columns
        else df
    )
