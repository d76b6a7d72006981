"""File-based tables with atomic writes.

Spark's ``overwrite`` mode deletes a folder before writing, and ``append`` can expose a partial
write. Here every change is written to a new folder, and a small commit file, written last, lists
the folders that make up the table. A failed write therefore changes nothing, and a job can safely
overwrite the rows it is reading. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import compress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightfare.functions.columns import aliased_exprs
from nightfare.functions.dates import within
from nightfare.operators.skew import salt, anti_join_keys
from nightfare.session import materialize, empty_dataframe
from nightfare.sources.files import Folder

# An idempotency key: a name, which is retained permanently, or a strictly increasing batch id.
Label = str | int

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A copy skips the shuffle if it writes only a few files per partition, or files of this many rows.
_FEW_FILES, _ROWS_PER_FILE = 4, 50_000


class Table(Protocol):
    """The interface of a run's output tables. Each write is atomic.

    A write may carry a label, which is committed with it. Labelled writes are idempotent, which
    lets runs and streams resume after a crash.
    """

    def read(self) -> DataFrame:
        """Read all rows of the table."""

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match any of ``rows`` on all of its columns."""

    def has_committed(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows to the table."""

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Insert the rows, replacing all existing rows with matching keys."""


@dataclass(frozen=True)
class PartitionLayout:
    """One level of ``<name>=<value>`` partitioning, derived from a column by the SQL ``rule``."""

    name: str
    column: str
    rule: str
    kind: str

    @classmethod
    def by_month(cls, column: str, name: str = "stay_month") -> PartitionLayout:
        return cls(name, column, "trunc({}, 'month')", "date")

    @classmethod
    def by_week(cls, column: str) -> PartitionLayout:
        return cls("week", column, "trunc({}, 'week')", "date")

    @classmethod
    def by_number(cls, column: str, name: str) -> PartitionLayout:
        return cls(name, column, "{}", "bigint")

    @classmethod
    def by_range(cls, column: str, width: int, num_ranges: int) -> PartitionLayout:
        """Partition into ``num_ranges`` ranges of ``width`` ids each. Larger ids wrap around."""
        return cls(
            f"{column}_range", column, f"pmod({{}} DIV {width}, {num_ranges})", "bigint"
        )

    @property
    def expression(self) -> str:
        return self.rule.format(self.column)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    levels: list[dict] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    last_batch: int = -1

    @property
    def layouts(self) -> list[PartitionLayout]:
        return [PartitionLayout(**level) for level in self.levels]

    def includes(self, label: Label | None) -> bool:
        return (
            label <= self.last_batch if isinstance(label, int) else label in self.labels
        )

    def labelled(self, label: Label | None) -> _Commit:
        if isinstance(label, int):
            return replace(self, last_batch=label)
        return replace(self, labels=[*self.labels, label]) if label else self


def _commit_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _get_partition_path(folder: str) -> str:
    """Return a folder's partition path, relative to its ``write=`` folder."""
    return folder.partition("/")[2]


def _writes_few_files(rows: DataFrame, layouts: Sequence[PartitionLayout]) -> bool:
    """Return whether an unshuffled write yields few enough files. Reads only the layout columns."""
    partition = F.struct(*(F.expr(layout.expression) for layout in layouts))
    files = (
        rows.select(partition.alias("place"), salt().alias("task"))
        .groupBy("place", "task")
        .count()
    )
    aggs = aliased_exprs(
        files="count(*)", partitions="count(DISTINCT place)", rows="sum(count)"
    )
    stats = files.agg(*aggs).first()
    return (
        stats.files
        <= _FEW_FILES * stats.partitions + (stats.rows or 0) // _ROWS_PER_FILE
    )


class FileTable:
    """A `Table` backed by a folder of Parquet files.

    ``layouts`` define the partition levels and are fixed by the first write. With them, merges and
    upserts rewrite only the affected partitions, so their keys must determine the partition. An
    equality filter on a layout's column prunes partitions on read. Files are never deleted: see
    `superseded_folders`.
    """

    def __init__(
        self, spark: SparkSession, path: str, *layouts: PartitionLayout
    ) -> None:
        self.path = path
        self._spark = spark
        self._unwritten = _Commit(levels=[asdict(layout) for layout in layouts])
        self._log = Folder(spark, f"{path}/_commits")

    def commit_count(self) -> int:
        """Return the number of committed writes."""
        # Commit numbers are contiguous, so exponential search finds the last without a listing.
        upper_bound = 2
        while self._log.holds(_commit_file_name(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, key=lambda n: not self._log.holds(_commit_file_name(n))
        )

    def exists(self) -> bool:
        return self.commit_count() > 0

    def has_committed(self, label: Label) -> bool:
        return self._head().includes(label)

    def current_folders(self) -> list[str]:
        """Return the data folders referenced by the latest commit."""
        return [f"{self.path}/{folder}" for folder in self._head().folders]

    def superseded_folders(self) -> list[str]:
        """Return the folders of replaced and failed writes, safe to delete once readers finish."""
        head = self._head()
        in_use = {folder.split("/")[0] for folder in head.folders}
        return [
            f"{self.path}/{name}"
            for name in Folder(self._spark, self.path).names()
            if name.startswith("write=")
            and name not in in_use
            and int(name.removeprefix("write=").split("-")[0]) <= head.number
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the DataFrame."""
        head = self._head()
        return self._load(head, head.folders)

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read rows from ``start`` through ``end``. The first partition level must be a date."""
        head = self._head()
        layout = head.layouts[0]
        low, high = (layout.rule.format(f"DATE '{day}'") for day in (start, end))
        pruned = self._load(
            head, head.folders, f"{layout.name} BETWEEN {low} AND {high}"
        )
        return pruned.filter(within(layout.column, start, end))

    def read_before(self, label: Label, near: DataFrame | None = None) -> DataFrame:
        """Read the snapshot before the labelled write, pruned to partitions of ``near`` if given."""
        commit = self._commit_numbered(self._number_of(label) - 1)
        folders = commit.folders if near is None else self._folders_near(commit, near)
        return self._load(commit, folders)

    def read_written(self, label: Label) -> DataFrame:
        """Read only the files added by the committed write with this label."""
        return self._load(self._head(), self._folders_written(label))

    def read_back(self, label: Label) -> DataFrame:
        """Read the current state of the partitions to which the labelled write added rows."""
        head = self._head()
        partitions = set(map(_get_partition_path, self._folders_written(label)))
        return self._load(
            head, [f for f in head.folders if _get_partition_path(f) in partitions]
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions ``rows`` map to. Levels whose column is absent are not pruned."""
        head = self._head()
        return self._load(head, self._folders_near(head, rows))

    def create_if_missing(self, schema: StructType) -> FileTable:
        """Create an empty table if it does not exist yet."""
        if not self.exists():
            self._record(replace(self._unwritten, number=1, schema=schema.jsonValue()))
        return self

    def replace(self, rows: DataFrame, label: Label | None = None) -> FileTable:
        """Overwrite the entire table with ``rows``."""
        head = self._head()
        if not head.includes(label):
            self._commit(head, rows, [], label)
        return self

    def copy_from(self, df: DataFrame) -> FileTable:
        """Overwrite the table like `replace`, from a DataFrame that is cheap to scan twice.

        The data is shuffled only if it would otherwise produce many small files.
        """
        head = self._head()
        self._commit(head, df, [], None, in_place=_writes_few_files(df, head.layouts))
        return self

    def append(self, rows: DataFrame, label: Label | None = None) -> None:
        head = self._head()
        if not head.includes(label):
            self._commit(head, self._fitted(head, rows), head.folders, label)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: Label | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        head = self._head()
        if head.includes(label):
            return
        existing, affected_folders = changes.limit(0), []
        if head.folders:
            changes = materialize(changes)
            affected_folders = self._folders_near(head, changes)
            existing = self._load(head, affected_folders)
        retained_folders = sorted(set(head.folders) - set(affected_folders))
        self._commit(
            head,
            self._fitted(head, merge_fn(existing, changes)),
            retained_folders,
            label,
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: Label | None = None
    ) -> None:
        def upsert_by_key(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return changes.unionByName(anti_join_keys(existing, changes, keys))

        self.merge(
            rows, upsert_by_key if self._head().folders else lambda _, df: df, label
        )

    def _head(self) -> _Commit:
        return self._commit_numbered(self.commit_count())

    def _commit_numbered(self, number: int) -> _Commit:
        if number == 0:
            return self._unwritten
        return _Commit(**json.loads(self._log.read_text(_commit_file_name(number))))

    def _number_of(self, label: Label) -> int:
        """Return the number of the commit with this label, or the next number if there is none."""
        numbers = range(self.commit_count() + 1)
        return bisect_left(
            numbers, True, key=lambda n: self._commit_numbered(n).includes(label)
        )

    def _folders_written(self, label: Label) -> list[str]:
        number = self._number_of(label)
        previous = self._commit_numbered(number - 1)
        commit = self._commit_numbered(number)
        return sorted(set(commit.folders) - set(previous.folders))

    def _load(
        self, head: _Commit, folders: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        if head.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(head.schema)
        if not folders:
            return empty_dataframe(self._spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not head.layouts:
            return self._spark.read.schema(schema).parquet(*paths)
        partition_schema = StructType.fromDDL(
            ", ".join(f"{p.name} {p.kind}" for p in head.layouts)
        )
        reader = self._spark.read.schema(StructType([*schema, *partition_schema]))
        df = reader.option("basePath", self.path).parquet(*paths)
        # These are always true, and let Spark infer a partition filter from a column's value.
        constraints = [
            f"{layout.name} <=> {layout.expression}" for layout in head.layouts
        ]
        return df.filter(" AND ".join([*constraints, predicate])).selectExpr(
            *schema.names
        )

    def _folders_near(self, head: _Commit, rows: DataFrame) -> list[str]:
        has_column = [layout.column in rows.columns for layout in head.layouts]
        if not any(has_column):
            return head.folders
        partition_exprs = (
            f"'{layout.name}=' || coalesce(string({layout.expression}), '{NULL_PARTITION}')"
            for layout in compress(head.layouts, has_column)
        )
        # Safe to collect: one row per partition, and the layouts bound the partition count.
        partitions = set(
            map(tuple, rows.selectExpr(*partition_exprs).distinct().collect())
        )
        return [
            folder
            for folder in head.folders
            if tuple(compress(_get_partition_path(folder).split("/"), has_column))
            in partitions
        ]

    def _fitted(self, head: _Commit, rows: DataFrame) -> DataFrame:
        """Validate ``rows`` against the table schema and reorder the columns to match it."""
        if head.schema is None:
            return rows
        schema = StructType.fromJson(head.schema)
        expected = {column.name: column.dataType.simpleString() for column in schema}
        if dict(rows.dtypes) != expected:
            raise ValueError(
                f"{self.path} holds columns {expected}, not {dict(rows.dtypes)}"
            )
        return rows.selectExpr(*expected)

    def _commit(
        self,
        head: _Commit,
        rows: DataFrame,
        retained_folders: list[str],
        label: Label | None,
        in_place: bool = False,
    ) -> None:
        number = head.number + 1
        new_folders = self._write(
            head, rows, f"write={number:08d}-{uuid.uuid4().hex[:8]}", in_place
        )
        metadata = {
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        self._record(replace(head, number=number, **metadata).labelled(label))

    def _record(self, commit: _Commit) -> None:
        self._log.create_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )

    def _write(
        self, head: _Commit, rows: DataFrame, folder: str, in_place: bool
    ) -> list[str]:
        target = f"{self.path}/{folder}"
        partition_cols = [layout.name for layout in head.layouts]
        if partition_cols:
            rows = rows.withColumns(
                {p.name: F.expr(p.expression) for p in head.layouts}
            )
            # Rebalancing gives each partition a few evenly sized files, regardless of its size.
            rows = rows if in_place else rows.hint("rebalance", *partition_cols)
        rows.write.parquet(target, partitionBy=partition_cols or None)
        new_folders = [folder]
        for _ in partition_cols:
            listings = (
                (f, Folder(self._spark, f"{self.path}/{f}").names())
                for f in new_folders
            )
            new_folders = [
                f"{parent}/{name}" for parent, children in listings for name in children
            ]
        return new_folders
