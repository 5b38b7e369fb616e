"""Parquet table store with atomic commits.

Spark writes every change to a new folder, and a small commit file then lists the folders that make up
each table::

    raw_prices/write=5f0c.../month=2024-11-01/part-....parquet
    _commits/0000000007.json

Readers see only committed folders, so a failed job exposes no partial writes, and changes to multiple
tables and the job's progress markers are committed atomically. Stored files are never overwritten or removed.

Writers use optimistic concurrency control instead of locks: only one can create the next commit file. If a concurrent
commit changes a partition or marker that a transaction depends on, the transaction aborts and :meth:`Store.run` retries it.
Appends conflict only if they share a key, so a long load is not blocked by a stream that keeps appending to the same month.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import wraps
from io import BytesIO
from typing import ParamSpec, TypeVar

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema

from leanseason.operators.constraints import layout_violations, enforce_constraints
from leanseason.operators.sieve import prefilter_by_keys
from leanseason.schemas import Table
from leanseason.session import new_workspace_path
from leanseason.storage import layout
from leanseason.storage.clustering import clustered
from leanseason.storage.files import Folder

log = logging.getLogger(__name__)
P = ParamSpec("P")
T = TypeVar("T")

COMMITS = "_commits"


class ConcurrentWriteError(RuntimeError):
    """Raised when a transaction conflicts with a change committed after it began."""


def starts_over(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to retry on write conflicts until it succeeds.

    As long as the job rereads its inputs on each attempt, it cannot overwrite a concurrent write with stale rows.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        while True:
            try:
                return job(*args, **kwargs)
            except ConcurrentWriteError as exc:
                log.info("Starting over: %s", exc)

    return wrapper


@dataclass(frozen=True)
class Commit:
    """The folders of each table and the jobs' progress markers at a given commit number."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


class Store:
    """A collection of transactional tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.commit_folder = f"{self.folder.uri}/{COMMITS}"
        commit_files = self.folder.list(COMMITS)
        self._last_seen = (
            self._read_commit(int(commit_files[-1].removesuffix(".json")))
            if commit_files
            else Commit()
        )

    def path(self, table: Table) -> str:
        return f"{self.folder.uri}/{table.name}"

    def latest(self) -> Commit:
        commit = self._last_seen
        while self.folder.exists(_commit_file(commit.number + 1)):
            commit = self._last_seen = self._read_commit(commit.number + 1)
        return commit

    def _read_commit(self, number: int) -> Commit:
        return Commit(**json.loads(self.folder.read_text(_commit_file(number))))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at commit ``version`` (default: latest), isolated from later commits."""
        if version is None:
            return Snapshot(self, self.latest())
        return Snapshot(self, self._read_commit(version) if version else Commit())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders not referenced by the latest commit: superseded, or orphaned by a failed job."""
        all_folders = self.folder.list(table.name)
        if table.layout is not None:
            all_folders = [
                f"{name}/{period}"
                for name in all_folders
                for period in self.folder.list(f"{table.name}/{name}")
            ]
        referenced = {*self.snapshot().folders(table), layout.placeholder_folder(table)}
        return [
            f"{self.path(table)}/{name}"
            for name in sorted(set(all_folders) - referenced)
        ]

    def declare(self, table: Table) -> None:
        """Create placeholders so SQL can query the table and commit folders by path before the first write."""
        if not self.folder.exists(
            placeholder_path := f"{table.name}/{layout.placeholder_folder(table)}/columns.parquet"
        ):
            buffer = BytesIO()
            schema = self.snapshot(0).read(table).schema
            pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
            self._create_commit(Commit())
            self.folder.create(placeholder_path, buffer.getvalue())

    @contextmanager
    def transaction(self, since: Commit | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error.

        If the job has already read its inputs, pass the latest commit from before that read as ``since``. Later
        commits are then treated as concurrent with the transaction.
        """
        transaction = Transaction(self, since)
        yield transaction
        if transaction.new_folders or transaction.new_marks:
            self.commit(transaction)

    @starts_over
    def run(self, work: Callable[[Transaction], T]) -> T:
        """Run ``work`` in a transaction, retrying on a fresh snapshot after each write conflict."""
        with self.transaction() as transaction:
            return work(transaction)

    def commit(self, transaction: Transaction) -> None:
        """Rebase a transaction onto the latest commit and commit it, raising if it conflicts with concurrent changes."""
        while not self._create_commit(transaction.laid_over(self.latest())):
            log.debug("Another writer took the next commit's number")

    def _create_commit(self, commit: Commit) -> bool:
        return self.folder.create(
            _commit_file(commit.number), json.dumps(asdict(commit)).encode()
        )


def _commit_file(number: int) -> str:
    return f"{COMMITS}/{number:010d}.json"


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root``, or a new empty one in the cluster's shared folder if no root is given."""
    return Store(spark, root or new_workspace_path(spark, "store"))


class Snapshot:
    """A read-only view of the tables and progress markers at one commit."""

    def __init__(self, store: Store, base: Commit):
        self.store = store
        self.base = base

    def folders(self, table: Table) -> list[str]:
        return self.base.folders.get(table.name, [])

    def mark(self, name: str) -> str | None:
        """Return a job's progress marker, which is committed atomically with its tables."""
        return self.base.marks.get(name)

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given period partitions. A table that was never written is empty."""
        folders = [
            f
            for f in self.folders(table)
            if periods is None or layout.period_of(f) in periods
        ]
        return self._read_folders(table, folders)

    def read_keys(
        self, table: Table, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read existing keys to deduplicate an append against. Concurrently added keys are checked at commit time."""
        return Snapshot.read(self, table, periods).select(*table.key)

    def read_appended(self, table: Table, since: Snapshot) -> DataFrame:
        """Read the rows added to an append-only table since an earlier snapshot."""
        return self._read_folders(
            table, sorted(set(self.folders(table)) - set(since.folders(table)))
        )

    def read_untouched(self, table: Table, since: Snapshot) -> DataFrame:
        """Read the rows in folders that are unchanged since an earlier snapshot."""
        return self._read_folders(
            table, sorted(set(self.folders(table)) & set(since.folders(table)))
        )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        root = self.store.path(table)
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {column.type}) AS `{column.name}`"
                for column in table.fields
            )
            return spark.sql(f"SELECT {null_columns} WHERE false")
        reader = spark.read.schema(
            f"{table.ddl}, {layout.partition_ddl(table)}"
        ).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in folders)).selectExpr(
            *layout.projection(table)
        )


class Transaction(Snapshot):
    """A snapshot that also sees its own writes. Each write returns the number of rows it wrote."""

    def __init__(self, store: Store, base: Commit | None = None):
        super().__init__(store, base or store.latest())
        self.appended: set[Table] = set()
        self.new_folders: dict[str, list[str]] = {}
        self.new_marks: dict[str, str] = {}
        # Partitions read or replaced, per table. None means the whole table, including future partitions.
        self._relied_on: dict[str, set[str | None]] = defaultdict(set)
        # Concurrently committed folders already verified to contain none of the appended keys.
        self._cleared: set[str] = set()

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        self._rely_on(table, periods)
        return super().read(table, periods)

    def _rely_on(self, table: Table, periods: Collection[str] | None) -> None:
        self._relied_on[table.name].update([None] if periods is None else periods)

    def laid_over(self, latest: Commit) -> Commit:
        """Rebase onto ``latest``, allowing concurrent changes to other tables, partitions, keys and markers."""
        folders = dict(latest.folders)
        for name, pending_folders in self.new_folders.items():
            base_folders = set(self.base.folders.get(name, ()))
            latest_folders = set(latest.folders.get(name, ()))
            if base_folders != latest_folders and self._relied_on[name] & {
                None,
                *map(layout.period_of, base_folders ^ latest_folders),
            }:
                raise ConcurrentWriteError(f"{name} changed while it was being written")
            folders[name] = sorted(
                (latest_folders - base_folders)
                | (set(pending_folders) - (base_folders - latest_folders))
            )
        for name in self.new_marks:
            if latest.marks.get(name) != self.base.marks.get(name):
                raise ConcurrentWriteError(
                    f"The mark {name} changed while it was being written"
                )
        for table in self.appended:
            if table.key and self._shares_a_key(table, latest):
                raise ConcurrentWriteError(
                    f"Another writer added some of the same keys to {table.name}"
                )
            self._cleared.update(latest.folders.get(table.name, ()))
        return Commit(latest.number + 1, folders, latest.marks | self.new_marks)

    def _shares_a_key(self, table: Table, latest: Commit) -> bool:
        """Check whether any appended key is in a concurrently committed folder. Each folder is checked only once."""
        known_folders = {*self.base.folders.get(table.name, ()), *self._cleared}
        ours, theirs = (
            set(folders) - known_folders
            for folders in (self.folders(table), latest.folders.get(table.name, ()))
        )
        if table.layout is not None:
            shared_periods = set(map(layout.period_of, ours)) & set(
                map(layout.period_of, theirs)
            )
            ours, theirs = (
                {name for name in folders if layout.period_of(name) in shared_periods}
                for folders in (ours, theirs)
            )
        if not theirs:
            return False
        appended_keys, concurrent_keys = (
            self._read_folders(table, sorted(folders)).select(*table.key)
            for folders in (ours, theirs)
        )
        return (
            not prefilter_by_keys(appended_keys, concurrent_keys, table.key)
            .join(concurrent_keys.hint("merge"), list(table.key))
            .isEmpty()
        )

    def folders(self, table: Table) -> list[str]:
        return self.new_folders.get(table.name, super().folders(table))

    def mark(self, name: str) -> str | None:
        return self.new_marks.get(name, super().mark(name))

    def set_mark(self, name: str, value: str) -> None:
        self.new_marks[name] = value

    def append(self, table: Table, df: DataFrame, load: Column | None = None) -> int:
        """Append rows. Each numeric ``load`` ID gets its own folders, as if the loads were appended separately."""
        folders, count = self._write(table, df, load=load)
        if count:
            self.appended.add(table)
            self.new_folders[table.name] = self.folders(table) + folders
        return count

    def replace(
        self,
        table: Table,
        df: DataFrame,
        periods: Collection[str] | None = None,
        counted: str = "true",
        most_files: Mapping[str, int] | None = None,
        shares: Mapping[str, int] | None = None,
    ) -> int:
        """Overwrite the table or the given period partitions, and return the number of rows matching ``counted``.

        ``most_files`` caps the file count per partition, and ``shares`` sets the number of write splits per partition.
        """
        self._rely_on(table, periods)
        folders, count = self._write(
            table, df, counted, most_files=most_files, shares=shares
        )
        if periods is not None:
            if any(layout.period_of(name) not in periods for name in folders):
                raise ValueError(
                    f"Some rows lie outside the periods of {table.name} that are being replaced"
                )
            folders += [
                name
                for name in self.folders(table)
                if layout.period_of(name) not in periods
            ]
        self.new_folders[table.name] = folders
        return count

    def _write(
        self,
        table: Table,
        df: DataFrame,
        counted: str = "true",
        load: Column | None = None,
        most_files: Mapping[str, int] | None = None,
        shares: Mapping[str, int] | None = None,
    ) -> tuple[list[str], int]:
        write_folder = f"{layout.WRITE}={uuid.uuid4().hex}"
        cast_exprs = (
            f"CAST(`{column.name}` AS {column.type}) AS `{column.name}`"
            for column in table.fields
        )
        typed_df = df.selectExpr(*cast_exprs, f"{counted} AS _counted")
        output_df = layout.arrange(
            enforce_constraints(typed_df, table, layout_violations(table)),
            table,
            most_files,
            shares,
        )
        options = {}
        if table.clustering is not None:
            output_df, options = clustered(output_df, table.clustering)
        # Observe the row count in the write stage itself, where a retried task is counted only once.
        observation = Observation()
        observed_df = output_df.observe(
            observation, count_if("_counted").alias("rows")
        ).drop("_counted")
        partition_cols = layout.period_partition_columns(table)
        path = f"{self.store.path(table)}/{write_folder}"
        mode = "errorifexists"
        if load is not None:
            observed_df = observed_df.withColumn(
                layout.WRITE, concat(lit(write_folder.partition("=")[2] + "-"), load)
            )
            partition_cols = [layout.WRITE, *partition_cols]
            path = self.store.path(table)
            mode = "append"
        layout.sort_for_write(observed_df, table, partition_cols).write.options(
            **options
        ).partitionBy(*partition_cols).parquet(path, mode)
        folders = (
            [write_folder]
            if load is None
            else [
                f
                for f in self.store.folder.list(table.name)
                if f.startswith(write_folder)
            ]
        )
        if table.layout is not None:
            folders = [
                f"{f}/{period}"
                for f in folders
                for period in self.store.folder.list(f"{table.name}/{f}")
            ]
        return folders, observation.get["rows"]
