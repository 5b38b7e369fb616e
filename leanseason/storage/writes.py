"""Table write operations. Merges read and rewrite only the period partitions affected by their batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from leanseason.operators.constraints import column_violations, enforce_constraints
from leanseason.operators.execution import run_concurrently
from leanseason.operators.keyed import first_per_key, find_duplicate_keys
from leanseason.operators.merge import unseen, apply_upsert
from leanseason.operators.sieve import MOST_KEYS, divided, prefilter_by_keys
from leanseason.schemas import Table
from leanseason.storage.layout import (
    period_partition_value,
    period_of,
    count_period_splits,
    collect_periods,
)
from leanseason.storage.store import (
    Commit,
    ConcurrentWriteError,
    Snapshot,
    Store,
    Transaction,
)


def replace_table(store: Store, table: Table, rows: DataFrame) -> int:
    """Overwrite a whole table with rows whose keys are known to be unique."""
    return store.run(lambda transaction: transaction.replace(table, rows))


def materialize(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a table with :func:`replace_table` and read it back."""
    replace_table(store, table, rows)
    return store.read(table)


def seed_table(
    store: Store, table: Table, rows: DataFrame, trusted: bool = True
) -> Snapshot:
    """Initialize a table from ``rows`` unless it is already in the store. Untrusted rows are validated before commit.

    Returns a snapshot containing only the data copied by this call.
    """

    def seed(transaction: Transaction) -> Snapshot:
        if not transaction.folders(table):
            write = _copy_rows if trusted else _replace_with_validation
            write(transaction, table, rows)
        return Snapshot(store, Commit(folders=transaction.new_folders))

    return store.run(seed)


def import_rows(store: Store, table: Table, rows: DataFrame) -> int:
    """Overwrite a table with untrusted rows. A constraint violation or duplicate key aborts the transaction."""
    return store.run(
        lambda transaction: _replace_with_validation(transaction, table, rows)
    )


def _copy_rows(transaction: Transaction, table: Table, rows: DataFrame) -> int:
    """Overwrite a table with bounded task sizes regardless of row order. ``rows`` should be cheap to read twice."""
    return transaction.replace(table, rows, shares=count_period_splits(rows, table))


def _replace_with_validation(
    transaction: Transaction, table: Table, rows: DataFrame
) -> int:
    count, duplicates = run_concurrently(
        rows.sparkSession,
        lambda: _copy_rows(
            transaction,
            table,
            enforce_constraints(rows, table, column_violations(table)),
        ),
        lambda: find_duplicate_keys(rows, table.key).take(1),
    )
    if duplicates:
        raise ValueError(f"Repeated key in {table.name}: {duplicates[0].asDict()}")
    return count


def batch_stats(table: Table) -> Column:
    """Build an aggregate of a batch's row count (``size``), leading key column min/max and period partitions."""
    leading_key = _leading_key_column(table)
    periods = collect_set(period_partition_value(table)) if table.layout else lit(None)
    return struct(
        F.count("*").alias("size"), F.min(leading_key), F.max(leading_key), periods
    )


def merge_batch_stats(stats: Collection[Row]) -> Row:
    """Combine the :func:`batch_stats` of several batches for an unpartitioned table."""
    row_counts, min_keys, max_keys, _ = zip(*stats)
    bounds = [bound for bound in min_keys + max_keys if bound is not None]
    return Row(
        sum(row_counts), min(bounds, default=None), max(bounds, default=None), None
    )


def _leading_key_column(table: Table) -> str:
    return next(
        name
        for name in table.key
        if table.layout is None or name != table.layout.column
    )


def _read_keys_in_range(snapshot: Snapshot, table: Table, stats: Row) -> DataFrame:
    _, min_key, max_key, periods = stats
    return snapshot.read_keys(table, periods).filter(
        col(_leading_key_column(table)).between(min_key, max_key)
    )


def filter_new_rows(
    snapshot: Snapshot,
    table: Table,
    batch: DataFrame,
    arrival: Sequence[str] = (),
    known_extent: Row | None = None,
) -> DataFrame:
    """Return batch rows whose keys are not in the table, keeping the first per key in ``arrival`` order if given.

    Cost scales with the batch, not the table: the scan is pruned using :func:`batch_stats`, and only existing keys that
    pass a Bloom filter of the batch's keys are shuffled. The batch is read twice, plus once more to compute its
    statistics unless they are passed as ``known_extent``.
    """
    deduplicated_df = first_per_key(batch, table.key, arrival) if arrival else batch
    if not snapshot.folders(table):
        return deduplicated_df
    stats = known_extent or batch.agg(batch_stats(table)).first()[0]
    row_count = stats[0]
    keys_in_range = _read_keys_in_range(snapshot, table, stats)
    # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast millions of them.
    existing_keys = (
        prefilter_by_keys(keys_in_range, batch, table.key)
        if row_count <= MOST_KEYS
        else keys_in_range
    ).hint("merge")
    return unseen(deduplicated_df, existing_keys, table.key)


def insert_new(
    transaction: Transaction,
    table: Table,
    batch: DataFrame,
    known_extent: Row | None = None,
) -> int:
    """Append the rows selected by :func:`filter_new_rows` (first write wins) and return their count.

    Batch keys must be unique. Sequential keys rarely overlap existing ones, so there is a fast path: if no existing key
    falls within ``known_extent``, the batch is read only once and not shuffled.
    """
    if (
        known_extent
        and transaction.folders(table)
        and not _read_keys_in_range(transaction, table, known_extent).count()
    ):
        return transaction.append(table, batch)
    return transaction.append(
        table, filter_new_rows(transaction, table, batch, known_extent=known_extent)
    )


def upsert(
    transaction: Transaction,
    table: Table,
    batch: DataFrame,
    update: Sequence[str] | None = None,
    few_keys: bool = False,
) -> int:
    """Insert new keys and overwrite the ``update`` columns of existing ones. Returns the batch's row count.

    A constraint violation or duplicate key fails the job. Set ``few_keys`` if the batch touches few of the keys in its
    partitions: it is then read once more to build a Bloom filter that keeps unaffected rows out of the join.
    """
    periods = collect_periods(batch, table)
    validated_df = enforce_constraints(batch, table, column_violations(table))
    existing_df = transaction.read(table, periods)
    candidates_df, unchanged_df = (
        divided(existing_df, batch, table.key)
        if few_keys
        else (existing_df, existing_df.limit(0))
    )
    merged_df = apply_upsert(candidates_df, validated_df, table.key, update).union(
        unchanged_df.withColumn("from_batch", lit(False))
    )
    return transaction.replace(table, merged_df, periods, counted="from_batch")


def merge_batch(
    transaction: Transaction,
    table: Table,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    periods: Collection[str] | None = None,
) -> None:
    """Merge a batch using ``combine``, which reduces the union of existing and new rows to one row per key.

    If the batch's ``periods`` are given, only those partitions are read and rewritten.
    """
    union_df = transaction.read(table, periods).unionByName(
        batch.select(*table.columns)
    )
    transaction.replace(table, combine(union_df), periods)


def compact(
    store: Store,
    table: Table,
    max_folders: int = 8,
    current: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact each partition, or a whole unpartitioned table, that spans more than ``max_folders`` folders.

    For tables where later rows supersede earlier ones, ``current`` selects the rows to retain.
    On a write conflict, compaction is skipped until the next call.
    """
    with suppress(ConcurrentWriteError), store.transaction() as transaction:
        folder_counts = Counter(
            period_of(name) if table.layout else None
            for name in transaction.folders(table)
        )
        if fragmented_periods := {
            period for period, count in folder_counts.items() if count > max_folders
        }:
            periods = fragmented_periods if table.layout else None
            rows = transaction.read(table, periods)
            transaction.replace(table, current(rows) if current else rows, periods)
