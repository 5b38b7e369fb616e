"""Run a streaming job over a landing folder, processing each file exactly once.

Most jobs keep their state in stored tables instead of Spark's state store. Their rows may arrive months late and
must still be counted, so no watermark could bound that state, whereas a table is read and rewritten only
for the partitions that a batch touches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leanseason.operators.execution import cached, checkpointed
from leanseason.schemas import Table
from leanseason.sources.saved_stream import stream_saved_files
from leanseason.storage.store import Store, Transaction
from leanseason.storage.writes import compact

# A partition is compacted once it exceeds this many appends, which bounds the number of live folders.
MAX_FOLDERS = 32


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. ``apply`` writes the changes for one micro-batch of ``source`` rows.

    For a table whose appended rows supersede earlier ones, ``current`` selects the rows to keep during compaction.
    ``stateful`` adds Spark's stateful operators between the source and ``apply``. The source is a folder of Parquet
    files, or a fetcher's output folder if ``reads_saved_files`` is set. If ``parse`` is set, ``apply`` receives its
    result, and a batch that is retried after a write conflict is not parsed again.
    """

    name: str
    source: Table
    apply: Callable[[Transaction, DataFrame], None]
    current: Mapping[Table, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    stateful: Callable[[DataFrame], DataFrame] | None = None
    reads_saved_files: bool = False
    parse: Callable[[DataFrame], DataFrame] | None = None


def start(
    job: StreamJob,
    store: Store,
    landing: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start or resume a job. It runs indefinitely at the trigger interval ``every``, or until caught up if that is unset.

    The batch ID is committed atomically with the table writes. If the job stops after that commit but before
    Spark checkpoints it, the redelivered batch is detected and skipped. Other writers may use the store concurrently.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must evaluate each batch exactly once, including redelivered batches.
        input_df = checkpointed(batch_df, store.spark) if job.stateful else batch_df

        def apply_if_new(transaction: Transaction) -> set[Table]:
            if batch_id > int(transaction.mark(job.name) or -1):
                transaction.set_mark(job.name, str(batch_id))
                job.apply(transaction, parsed_df)
            return transaction.appended

        with (
            cached(job.parse(input_df)) if job.parse else nullcontext(input_df)
        ) as parsed_df:
            appended_tables = store.run(apply_if_new)
        for table in appended_tables:
            compact(store, table, MAX_FOLDERS, job.current.get(table))

    session = _stateful_session(store.spark) if job.stateful else store.spark
    if job.reads_saved_files:
        stream = stream_saved_files(session, landing, job.source)
    else:
        read_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
        stream = (
            session.readStream.schema(job.source.ddl)
            .options(**read_options)
            .parquet(landing)
        )
    writer = (
        job.stateful(stream) if job.stateful else stream
    ).writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.folder.uri}/_checkpoints/{job.name}"
    ).start()


def run_available_now(
    job: StreamJob, store: Store, landing: str, max_files: int | None = None
) -> None:
    """Process the files that have landed since the job last ran, then stop."""
    if not job.reads_saved_files:
        start(job, store, landing, max_files=max_files).awaitTermination()
        return
    # With a Python data source, availableNow stops after one batch, which may only be the retry of an unfinished one.
    query = start(job, store, landing, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session that detects late rows using the current batch's watermark.

    By default Spark uses the previous batch's watermark, so lateness would depend on whether a no-data batch ran in between.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    # The state holds only minutes of data, so one partition per core is enough regardless of the stored tables' size.
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session
