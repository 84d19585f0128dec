"""File-based tables with idempotent writes, safe to use from micro-batches that may be replayed.

Each write is staged in a hidden folder and then published as a commit; see ``commits``. As a result,
readers never see partial writes, replayed batches are detected by name, and no files are
overwritten. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.sources.commits import Commit, Manifest
from tillflow.sources.files import Folder, TemporaryFolder
from tillflow.sources.inputs import file_stream_reader
from tillflow.sources.ranges import Ranges, extremes, rank

# The writer compacts every MERGE_WIDTH commits of equal span, until they span LARGEST_MERGE batches.
MERGE_WIDTH = 16
LARGEST_MERGE = MERGE_WIDTH**2

WRITE_NUMBER = "write_number"


def new_batch_name() -> str:
    """Generate a unique batch name for a write that will not be replayed from a checkpoint."""
    return f"load_{uuid4().hex}"


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: folder name, schema, date partition column and file format.

    Unless ``merges`` is false, the writer compacts small commits automatically. Each commit records min/max
    statistics for the ``ranged`` columns. The ``computed`` columns are derived from the others on write.
    """

    name: str
    schema: str
    day: str | None = None
    format: str = "parquet"
    merges: bool = True
    ranged: tuple[str, ...] = ()
    computed: Mapping[str, Callable[[], Column]] = field(
        default_factory=dict, hash=False
    )

    def at(self, store: Folder) -> Table:
        """Return the table with this layout under ``store``."""
        return Table(store / self.name, self)


@dataclass(frozen=True, kw_only=True)
class FamilyLayout(Layout):
    """A layout with a separate table for each value of the column ``split_by``."""

    split_by: str

    def at(self, store: Folder) -> TableFamily:
        """Return the table family with this layout under ``store``."""
        return TableFamily(store / self.name, self)


class StagedBatch(NamedTuple):
    """A batch that has been written to a staging folder but not yet committed."""

    files: Folder
    count: int = 0
    extremes: Mapping[str, list] = {}


class Table:
    """A file-based table that is appended to in batches."""

    def __init__(self, folder: Folder, layout: Layout):
        self.spark = folder.spark
        self.folder = folder
        self.layout = layout

    def read(self, ranges: Ranges | None = None) -> DataFrame:
        """Return a snapshot of all committed rows, or at least those in ``ranges``. Later writes do not affect it."""
        return self._scan(self.commits(), ranges)

    def stream(self, after: int = 0, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows appended after write number ``after``, without the date partition column.

        With ``files_per_batch``, a write may span micro-batches, so a ``write_number`` column is added.
        """
        schema = StructType(
            [field for field in self._file_schema if field.name != self.layout.day]
        )
        reader = (
            file_stream_reader(self.spark, files_per_batch)
            .format(self.layout.format)
            .schema(schema)
        )
        rows = reader.load(
            f"{self.folder.create().path}/commit=*-*-batch-*", recursiveFileLookup=True
        )
        write_number = F.regexp_extract(
            F.col("_metadata.file_path"), r".*/commit=(\d+)-", 1
        ).cast("long")
        rows = rows.filter(write_number > after) if after else rows
        return rows.withColumn(WRITE_NUMBER, write_number) if files_per_batch else rows

    def append(
        self,
        rows: DataFrame,
        batch: str,
        to_drop: Collection[Commit] = (),
        complete: Callable[[Folder], object] = lambda staging_dir: None,
    ) -> int:
        """Append a named batch and return the number of rows added. Empty or replayed batches add nothing.

        The ``to_drop`` commits are removed atomically with the append. ``complete`` is a pre-commit hook
        that may add to the staged files.
        """
        manifest = Manifest.of(self.folder)
        if batch in manifest.batches:
            return 0
        with self._staged(rows) as staged:
            if staged.count or to_drop:
                complete(staged.files)
                self._commit_batch(manifest, staged, batch, to_drop)
        return staged.count

    def replace(self, rows: DataFrame) -> int:
        """Atomically replace the table's contents with ``rows`` and return the row count."""
        with self._staged(rows) as staged:
            self._commit_whole(staged)
        return staged.count

    def compact(self) -> None:
        """Rewrite the table as one commit. Until that is published, readers see the old commits."""
        commits = self.commits()
        if commits and commits[-1].kind != "whole":
            self.replace(self.read())

    def holds(self, batch: str) -> bool:
        """Return whether a batch with this name was committed recently."""
        return batch in Manifest.of(self.folder).batches

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return Manifest.of(self.folder).commits

    def last_write(self) -> int:
        """Return the latest write number, or 0 if the table has never been written."""
        return Manifest.of(self.folder).last_write

    def superseded(self) -> list[str]:
        """Return the commit paths that new batch reads no longer use, for cleanup by a retention policy."""
        all_commits = list(map(Commit.parse, self.folder.names("commit=")))
        manifest = Manifest.of(self.folder)
        active_names = {commit.name for commit in manifest.commits}
        # Exclude folders that extend to the latest write, as they may be about to be published.
        return self._paths(
            [
                c
                for c in all_commits
                if c.name not in active_names and c.last < manifest.last_write
            ]
        )

    @cached_property
    def _file_schema(self) -> StructType:
        return StructType.fromDDL(self.layout.schema)

    def _conformed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._file_schema
        ]
        placeholders = {name: F.lit(None) for name in self.layout.computed}
        return (rows.withColumns(placeholders) if placeholders else rows).selectExpr(
            *cast_exprs, *extra_cols
        )

    def _file_order(self) -> Sequence[str]:
        return ()

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _complete_whole(self, staging_dir: Folder) -> None:
        """Pre-commit hook, called with the staged files of a full table replacement."""

    def _complete_merge(
        self, staging_dir: Folder, merged_commits: Sequence[Commit]
    ) -> None:
        """Pre-commit hook, called with the staged files of a merge commit."""

    def _paths(self, commits: Sequence[Commit]) -> list[str]:
        return [(self.folder / commit.name).path for commit in commits]

    def _scan(
        self, commits: Sequence[Commit], ranges: Ranges | None = None
    ) -> DataFrame:
        paths = self._paths([commit for commit in commits if commit.may_hold(ranges)])
        rows = self._load(paths, self.folder)
        return rows.filter(ranges.condition()) if ranges and paths else rows

    def _load(self, paths: list[str], base_dir: Folder) -> DataFrame:
        if not paths:
            return empty_dataframe(self.folder, self._file_schema)
        reader = self.spark.read.format(self.layout.format).schema(self._file_schema)
        return reader.load(paths, basePath=base_dir.path).selectExpr(
            *self._file_schema.names
        )

    @contextmanager
    def _staged(
        self, rows: DataFrame, split_by: str | None = None
    ) -> Iterator[StagedBatch]:
        """Write ``rows`` to a hidden staging folder, partitioned by ``split_by`` and the date column, if set."""
        partition_cols = [
            name for name in dict.fromkeys([split_by, self.layout.day]) if name
        ]
        extra_cols = [
            name for name in partition_cols if name not in self._file_schema.names
        ]
        output_df = self._conformed(rows, *extra_cols)
        if self.layout.day:
            # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        if sort_cols := [*partition_cols, *self._file_order()]:
            output_df = output_df.sortWithinPartitions(*sort_cols)
        # Populate computed columns last to keep their values out of the shuffle and sort.
        for name, compute in self.layout.computed.items():
            output_df = output_df.withColumn(
                name, compute().cast(self._file_schema[name].dataType)
            )
        observation = Observation()
        stats_cols = self.layout.ranged
        metrics = [
            F.count("*").alias("_rows"),
            *(extremes(self._file_schema[name]).alias(name) for name in stats_cols),
        ]
        with TemporaryFolder(self.folder, "_staging") as staging_dir:
            writer = output_df.observe(observation, *metrics).write
            writer.format(self.layout.format).partitionBy(*partition_cols).save(
                staging_dir.path
            )
            observed = observation.get
            # An empty list sorts first, so a commit with no values in a column overlaps no range.
            stats = {
                name: [[] if value is None else rank(value) for value in observed[name]]
                for name in stats_cols
            }
            yield StagedBatch(staging_dir, observed["_rows"], stats)

    def _commit_whole(self, staged: StagedBatch) -> None:
        self._complete_whole(staged.files)
        manifest = Manifest.of(self.folder)
        manifest.publish(
            staged.files,
            Commit(
                0, manifest.last_write + 1, "whole", new_batch_name(), staged.extremes
            ),
        )

    def _commit_batch(
        self,
        manifest: Manifest,
        staged: StagedBatch,
        batch: str,
        to_drop: Collection[Commit] = (),
    ) -> None:
        number = manifest.last_write + 1
        manifest = manifest.publish(
            staged.files,
            Commit(number, number, "batch", batch, staged.extremes),
            to_drop,
        )
        if self.layout.merges:
            self._merge_recent(manifest)

    def _merge_recent(self, manifest: Manifest) -> None:
        """Compact recent small commits. Each row is rewritten at most twice, which bounds write amplification."""
        while len(recent := manifest.commits[-MERGE_WIDTH:]) == MERGE_WIDTH:
            oldest, newest = recent[0], recent[-1]
            if (
                oldest.kind == "whole"
                or oldest.span > newest.span
                or newest.span >= LARGEST_MERGE
            ):
                return
            with self._staged(self._merged(self._scan(recent))) as (
                staging_dir,
                _,
                stats,
            ):
                self._complete_merge(staging_dir, recent)
                manifest = manifest.publish(
                    staging_dir,
                    Commit(oldest.first, newest.last, "merge", newest.batch, stats),
                )


def empty_dataframe(folder: Folder, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return folder.spark.range(0).selectExpr(*null_exprs).limit(0)


class TableFamily:
    """One table per value of a partition column, such as a date or topic, all written by a single Spark job."""

    def __init__(self, folder: Folder, layout: FamilyLayout):
        self._root = Table(folder, layout)
        self._column = layout.split_by

    def member(self, value: str) -> Table:
        """Return the table for one partition value, without the partition column."""
        layout = self._root.layout
        fields = [
            field for field in self._root._file_schema if field.name != self._column
        ]
        member_layout = Layout(
            f"{self._column}={value}",
            StructType(fields).toDDL(),
            format=layout.format,
            merges=layout.merges,
        )
        return member_layout.at(self._root.folder)

    def read(self) -> DataFrame:
        """Read all member tables. Filters on the ``split_by`` column benefit from partition pruning."""
        members = map(self.member, self._values(self._root.folder))
        paths = [path for member in members for path in member._paths(member.commits())]
        return self._root._load(paths, self._root.folder)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append a named batch to each member table it has rows for, skipping those that already committed it."""

        def commit_if_new(member: Table, staged: StagedBatch) -> None:
            if batch not in (manifest := Manifest.of(member.folder)).batches:
                member._commit_batch(manifest, staged, batch)

        self._write(rows, commit_if_new)

    def replace(self, rows: DataFrame) -> None:
        """Replace only the member tables that ``rows`` has data for, as in a dynamic partition overwrite."""
        self._write(rows, Table._commit_whole)

    def _values(self, folder: Folder) -> list[str]:
        return [name.partition("=")[2] for name in folder.names(f"{self._column}=")]

    def _write(
        self, rows: DataFrame, commit_fn: Callable[[Table, StagedBatch], None]
    ) -> None:
        with self._root._staged(rows, self._column) as (staging_dir, _, _):
            for value in self._values(staging_dir):
                commit_fn(
                    self.member(value),
                    StagedBatch(staging_dir / f"{self._column}={value}"),
                )
