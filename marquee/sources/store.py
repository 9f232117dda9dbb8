"""A directory-based table store with atomic commits on plain Parquet.

A table is either an externally provided `<name>.parquet` (a file or a directory) or a directory
`<name>/` written by jobs. Each write goes to a new subdirectory and is committed by creating an
empty marker of the same name in `<name>/_done`. Readers therefore never see a partial write, a job
can read the table it overwrites, and update cost scales with the change rather than the table.
Each table supports a single writer at a time.

Tables used as streaming sources are append-only. Appended files are moved to one directory next to
the base data, `<...>.appended`, so their paths stay stable for streaming readers.
"""

import copy
import itertools
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import union_all
from marquee.session import get_checkpoint_dir
from marquee.sources.files import HadoopFileSystem
from marquee.sources.tables import Table

FULL, APPEND, UPSERT = "full", "append", "upsert"
APPEND_MARKER = ".appended"
MAX_LIVE_WRITES = 16
# By default, Parquet checks the row group size only every 100 to 10,000 rows.
FREQUENT_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class CommittedWrite(NamedTuple):
    """A committed write. It supersedes all writes numbered from `since` up to its own `number`."""

    number: int
    since: int
    kind: str
    step: str
    attempt: str

    @classmethod
    def parse(cls, name: str) -> Self:
        """Parse a write's metadata from its directory name."""
        number, since, *rest = name.split(".")
        return cls(int(number), int(since), *rest)

    @property
    def name(self) -> str:
        """The name of the write's data directory and commit marker."""
        return f"{self.number:09d}.{self.since}.{self.kind}.{self.step}.{self.attempt}"


class TableStore:
    """Reads and writes tables under `root`, by default a new directory in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/marquee-{uuid.uuid4().hex}"
        ).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._step = ""
        self._own_writes: dict[Table, dict[CommittedWrite, float]] = {}

    def for_step(self, job: str, number: int) -> Self:
        """Return a view that makes one numbered job step, such as a micro-batch, idempotent.

        The view reads tables as they were before the step and skips writes the step already committed.
        """
        view = copy.copy(self)
        view._step = f"{job}_{number}"
        return view

    def last_step(self, table: Table, job: str) -> int | None:
        """Return the highest step number of `job` that has written to the table, if any."""
        steps = (write.step.rpartition("_") for write in self._writes(table))
        return max(
            (int(number) for job_name, _, number in steps if job_name == job),
            default=None,
        )

    def has_written(self, table: Table) -> bool:
        """Return whether this view's step has already committed a write to the table."""
        return self._written_by_step(self._writes(table)) is not None

    def require_apart_from(self, source: Self) -> None:
        """Raise if this store shares its root with `source`, so a job cannot overwrite input that it rereads."""
        if self.files.qualified(self.root) == source.files.qualified(source.root):
            raise ValueError(
                f"This job needs an output folder other than its source, {source.root}"
            )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this store, externally provided or written by a job."""
        return bool(self._writes(table) or self._base_paths(table, []))

    def folders(self, table: Table) -> list[str]:
        """Return the job-written directories in the current snapshot. The table's other data directories are stale."""
        writes = self._live_writes(table)
        append_dirs = [
            path
            for path in self._base_paths(table, writes)
            if path.endswith(APPEND_MARKER)
        ]
        return [self._folder(table, write) for write in writes] + append_dirs

    def paths(self, table: Table) -> list[str]:
        """Return all paths in the table's current snapshot, including externally provided data."""
        return sorted(
            {*self._base_paths(table, self._live_writes(table)), *self.folders(table)}
        )

    def size(self, table: Table) -> int:
        """Return the size in bytes of the table's current snapshot."""
        return sum(map(self.files.size, self.paths(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        writes = self._live_writes(table)
        if paths := self._base_paths(table, writes):
            rows = union_all(*(self._scan(table, [path]) for path in paths))
        else:
            rows = (
                self._empty(table)
                if table.starts_empty
                else self._scan(table, [self._plain_path(table)])
            )
        for kind, write_group in itertools.groupby(writes, lambda write: write.kind):
            if kind == APPEND:
                rows = rows.unionByName(self._content(table, list(write_group)))
            elif kind == UPSERT:
                changes = self._content(table, list(write_group))
                # Duplicate keys compress well on disk, but each takes its own entry in a broadcast hash table.
                changed_keys = (
                    changes.select(*table.key).distinct() if table.grouped else changes
                )
                unchanged = rows.join(changed_keys, list(table.key), "left_anti")
                rows = unchanged.unionByName(
                    changes.where("NOT _deleted").drop("_deleted")
                )
        return rows.select(*table.columns)

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Read an append-only table as a stream, with at most `max_files` files per micro-batch."""
        kinds = [write.kind for write in self._writes(table)]
        if self.files.exists(self._plain_path(table)) or self.files.exists(
            self._plain_path(table) + APPEND_MARKER
        ):
            kinds.insert(0, FULL)
        if (
            UPSERT in kinds
            or FULL in kinds[1:]
            or (APPEND in kinds and not table.followed)
        ):
            raise ValueError(
                f"No stream can follow {table.name} in {self.root}: it was rewritten, not just added to."
            )
        if not kinds and not table.starts_empty:
            raise FileNotFoundError(f"There is no {table.name} in {self.root}.")
        path = self._base_path(table, self._live_writes(table))
        # Spark only uses a file sink's metadata log when the directory is read by its exact path, not by a glob.
        if APPEND in kinds or not self.files.exists(f"{path}/_spark_metadata"):
            parent_dir, _, name = path.rpartition("/")
            path = f"{parent_dir}/{{{name},{name}{APPEND_MARKER}}}"
        reader = (
            self.spark.readStream.format(table.format)
            .schema(table.schema)
            .options(**_get_parquet_options(table))
        )
        return (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).load(path)

    def seed(self, table: Table, build: Callable[[], DataFrame] | None = None) -> None:
        """Create the table if it doesn't exist, either empty or with the rows returned by `build`."""
        if not self.has(table):
            (self.append if table.followed else self.replace)(
                table, build() if build else self._empty(table)
            )

    def replace(
        self, table: Table, rows: DataFrame, mirrored: bool = False
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored.

        If `mirrored` is set, also create the table's mirror. All subsequent writes go to both.
        """
        stored = self._write(table, rows.select(*table.columns), FULL)
        if mirrored and not self.has(table.mirrored()):
            self._write(table.mirrored(), stored, FULL)
        return stored

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` and return them, read back from storage unless the table is a streaming source."""
        if table.followed:
            self._hand_over(table, rows.select(*table.columns))
            return rows.select(*table.columns)
        return self._write(table, rows.select(*table.columns), APPEND)

    def upsert(
        self, table: Table, rows: DataFrame, delete_when: Column | None = None
    ) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with the same keys, and return them as stored.

        Rows matching `delete_when` are written as tombstones that delete their keys.
        """
        is_deleted = F.lit(False) if delete_when is None else delete_when
        stored = self._write(
            table, rows.select(*table.columns, is_deleted.alias("_deleted")), UPSERT
        )
        return stored.where("NOT _deleted").drop("_deleted")

    def compact(self, table: Table, max_writes: int = MAX_LIVE_WRITES) -> None:
        """Compact the latest writes into one if more than `max_writes` are live. No files are deleted.

        Compaction is size-tiered: it starts at the first write no larger than all later writes combined.
        """
        live_writes = self._live_writes(table)
        if len(live_writes) <= max_writes or self.has_written(table):
            return
        sizes = [self.files.size(self._folder(table, write)) for write in live_writes]
        # Select by size so that a small batch doesn't trigger a rewrite of a large table.
        to_merge = live_writes[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(live_writes) - 2,
            ) :
        ]
        if len({write.kind for write in to_merge}) == 1:
            compacted = self._save(
                table,
                self._content(table, to_merge),
                to_merge[0].kind,
                since=to_merge[0].since,
            )
        else:
            compacted = self._save(table, self.read(table), FULL)
        self._mark_done(table, compacted)

    def expire(self, retention_seconds: float) -> None:
        """Delete directories written by this store instance that have been stale for the retention period.

        The retention period must cover the longest-running read. Writes from earlier runs are never deleted.
        """
        for table, commit_times in list(self._own_writes.items()):
            candidates = [
                write
                for write, ts in list(commit_times.items())
                if ts <= time.monotonic() - retention_seconds
            ]
            superseded_from = None
            for write in sorted(candidates, reverse=True):
                is_moved = table.followed and write.kind == APPEND
                if superseded_from is None or (
                    write.number < superseded_from and not is_moved
                ):
                    superseded_from = write.since
                else:
                    self.files.remove(self._marker(table, write))
                    self.files.remove(self._folder(table, write))
                    del commit_times[write]

    def _plain_path(self, table: Table) -> str:
        suffix = "txt" if table.format == "text" else table.format
        return f"{self.root}/{table.name}.{suffix}"

    def _folder(self, table: Table, write: CommittedWrite) -> str:
        return f"{self.root}/{table.name}/{write.name}"

    def _marker(self, table: Table, write: CommittedWrite) -> str:
        return f"{self.root}/{table.name}/_done/{write.name}"

    def _base_path(self, table: Table, writes: list[CommittedWrite]) -> str:
        return (
            self._folder(table, writes[0])
            if writes and writes[0].kind == FULL
            else self._plain_path(table)
        )

    def _base_paths(self, table: Table, writes: list[CommittedWrite]) -> list[str]:
        base = self._base_path(table, writes)
        return list(
            filter(
                self.files.exists,
                [base, base + APPEND_MARKER] if table.followed else [base],
            )
        )

    def _writes(self, table: Table) -> list[CommittedWrite]:
        return sorted(
            map(
                CommittedWrite.parse,
                self.files.names_in(f"{self.root}/{table.name}/_done"),
            )
        )

    def _written_by_step(self, writes: list[CommittedWrite]) -> CommittedWrite | None:
        return next(
            (write for write in writes if self._step and write.step == self._step), None
        )

    def _live_writes(self, table: Table) -> list[CommittedWrite]:
        """Return the writes that have not been superseded, oldest first."""
        writes = self._writes(table)
        if step_write := self._written_by_step(writes):
            writes = writes[: writes.index(step_write)]
        live_writes: list[CommittedWrite] = []
        for write in reversed(writes):
            is_moved = table.followed and write.kind == APPEND
            if not is_moved and (
                not live_writes or write.number < live_writes[0].since
            ):
                live_writes.insert(0, write)
        return live_writes

    def _empty(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _scan(
        self, table: Table, paths: list[str], extra_columns: str = ""
    ) -> DataFrame:
        return self.spark.read.load(
            paths,
            table.format,
            table.schema + extra_columns,
            **_get_parquet_options(table),
        )

    def _content(self, table: Table, writes: list[CommittedWrite]) -> DataFrame:
        """Read consecutive writes of the same kind. For upserts, keep only the latest write per key."""
        paths = [self._folder(table, write) for write in writes]
        if writes[0].kind != UPSERT:
            return self._scan(table, paths)
        changes = self._scan(table, paths, ", _deleted boolean, _write bigint")
        if len(writes) > 1:
            latest = changes.groupBy(*table.key).agg(F.max("_write").alias("_write"))
            changes = changes.join(latest, latest.columns, "left_semi")
        return changes.select(*table.columns, "_deleted")

    def _write(self, table: Table, rows: DataFrame, kind: str) -> DataFrame:
        if step_write := self._written_by_step(self._writes(table)):
            return self._content(table, [step_write])
        if kind != FULL:
            self.compact(table)
        write = self._save(table, rows, kind, self._step)
        stored = self._content(table, [write])
        if table.mirror and self.has(table.mirrored()):
            self._write(table.mirrored(), stored, kind)
        self._mark_done(table, write)
        return stored

    def _hand_over(self, table: Table, rows: DataFrame) -> None:
        """Stage rows, then move the files to the streaming source directory. A retry moves any remaining files."""
        write = self._written_by_step(self._writes(table))
        if not write:
            self._mark_done(table, write := self._save(table, rows, APPEND, self._step))
        staging_dir = self._folder(table, write)
        append_dir = self._base_path(table, self._live_writes(table)) + APPEND_MARKER
        for name in self.files.names_in(staging_dir):
            if name.startswith("part-"):
                self.files.move(f"{staging_dir}/{name}", append_dir)

    def _save(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        step: str = "",
        since: int | None = None,
    ) -> CommittedWrite:
        number = max((write.number for write in self._writes(table)), default=0) + 1
        write = CommittedWrite(
            number,
            0 if kind == FULL else since or number,
            kind,
            step,
            uuid.uuid4().hex[:12],
        )
        if kind == UPSERT:
            rows = rows.withColumn("_write", F.lit(number).cast("bigint"))
        output_rows = _apply_table_layout(
            table, rows, is_bulk=kind == FULL or since is not None
        )
        output_rows.write.save(
            self._folder(table, write), table.format, **_get_parquet_options(table)
        )
        return write

    def _mark_done(self, table: Table, write: CommittedWrite) -> None:
        self.files.touch(self._marker(table, write))
        self._own_writes.setdefault(table, {})[write] = time.monotonic()


def _get_parquet_options(table: Table) -> dict[str, str]:
    if table.format == "text":
        # Split on line feeds only, so carriage returns are preserved as data.
        return {"lineSep": "\n"}
    return {"parquet.block.size": str(table.row_group_mb * 2**20)} | (
        FREQUENT_SIZE_CHECK_OPTIONS if table.long_rows else {}
    )


def _apply_table_layout(table: Table, rows: DataFrame, is_bulk: bool) -> DataFrame:
    """Partition and sort rows according to the table's file layout."""
    sort_cols = table.order or table.key
    if table.ranged and is_bulk:
        # Salt the range key with the input partition ID so that a skewed key can span several files.
        rows = (
            rows.withColumn("_part", F.spark_partition_id())
            .repartitionByRange(*sort_cols, "_part")
            .drop("_part")
        )
    return rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
