"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from leanseason.functions.dates import within
from leanseason.operators.execution import ensure_parallelism
from leanseason.sources.landing import save_with_metadata
from leanseason.storage.store import Snapshot, Store
from leanseason.streaming.runner import StreamJob, run_available_now

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob,
    store: Store,
    df: DataFrame,
    order_col: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Snapshot:
    """Split ``df`` into roughly equal batches ordered by ``order_col`` and run :func:`replay_batches`."""
    position = col(order_col).cast("bigint")
    batch_id = sum(
        (
            when(position >= boundary, 1).otherwise(0)
            for boundary in _compute_batch_boundaries(df, order_col, num_batches)
        ),
        lit(0),
    )
    return replay_batches(job, store, df.withColumn("batch", batch_id))


def replay_batches(job: StreamJob, store: Store, df: DataFrame) -> Snapshot:
    """Replay rows through a job in ``batch`` order and return the store snapshot from before the replay.

    All batches are landed in one pass and recorded in the store, then exposed to the job one at a time. A rerun
    skips the landing step and resumes from the job's checkpoint, so an interruption neither loses nor duplicates rows.
    """
    landed_key = f"{job.name}_landed"
    with store.transaction() as transaction:
        if transaction.mark(landed_key) is None:
            folder = f"landing/{job.name}/{uuid.uuid4().hex}"
            df.select(*job.source.columns, "batch").write.partitionBy("batch").parquet(
                f"{store.folder.uri}/{folder}"
            )
            transaction.set_mark(
                landed_key, json.dumps([folder, transaction.base.number])
            )
    folder, base_commit = json.loads(store.snapshot().mark(landed_key))
    partitions = sorted(
        store.folder.list(folder), key=lambda name: int(name.removeprefix("batch="))
    )
    for num_visible in range(1, len(partitions) + 1):
        run_available_now(
            job,
            store,
            f"{store.folder.uri}/{folder}/{{{','.join(partitions[:num_visible])}}}",
        )
    return store.snapshot(base_commit)


def replay_as_files(
    job: StreamJob,
    store: Store,
    pages: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Save landed pages as files in batches ordered by ``page_id``, running a file-based job after each batch.

    A rerun resumes from the unfinished batch.
    """
    progress_key = f"{job.name}_waves"
    folder = f"{store.folder.uri}/saved/{job.source.name}"

    def save_progress(boundaries: list[int | None]) -> None:
        store.run(
            lambda transaction: transaction.set_mark(
                progress_key, json.dumps(boundaries)
            )
        )

    if store.snapshot().mark(progress_key) is None:
        save_progress(
            [None, *_compute_batch_boundaries(pages, "page_id", num_batches), None]
        )
    while len(boundaries := json.loads(store.snapshot().mark(progress_key))) > 1:
        last_page_id = None if boundaries[1] is None else boundaries[1] - 1
        save_with_metadata(
            ensure_parallelism(
                pages.filter(within("page_id", boundaries[0], last_page_id))
            ),
            folder,
            job.source,
        )
        run_available_now(job, store, folder)
        save_progress(boundaries[1:])


def _compute_batch_boundaries(
    df: DataFrame, order_col: str, num_batches: int
) -> list[int]:
    """Return the integer values of ``order_col`` at which each batch after the first starts."""
    probabilities = [batch / num_batches for batch in range(1, num_batches)]
    return sorted(
        set(
            map(
                int,
                df.select(col(order_col).cast("bigint")).approxQuantile(
                    order_col, probabilities, 0.01
                ),
            )
        )
    )
