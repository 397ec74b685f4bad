"""Write a stream to a `Store` with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from gateclock.sources.scratch import short_lived
from gateclock.sources.store import Store, Table, Version

# Version 0 is reserved for the initial data a job writes before its first batch.
FIRST_BATCH_VERSION = 1


def start_stream(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Version], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the output of `write_batch` for each micro-batch as one store version.

    If `every` is a trigger interval such as "1 minute", the query keeps running; otherwise it stops after processing
    the available input. The checkpoint is kept in the store, and committed batches replayed after a restart are not
    written again. Data that the query superseded several batches ago is expired, so stale copies do not accumulate.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        version_number = FIRST_BATCH_VERSION + batch_id
        if store.has_version(version_number):
            # Spark still has to compute the replayed batch to update its aggregation state.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived(store.spark), store.commit(version_number) as version:
            write_batch(batch, version)
        store.expire()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.foreachBatch(commit_batch).start()


def upsert(
    updates: DataFrame,
    key_cols: Sequence[str],
    table: Table,
    store: Store,
    version: Version,
    keep: Column | None = None,
) -> None:
    """Upsert `updates` into a partitioned table, matching on `key_cols`. Only affected partitions are rewritten.

    An update that fails the `keep` predicate deletes the stored row and is not inserted. `updates` is read more than
    once, so a micro-batch must be materialized first.
    """
    partitions = table.parts_of(updates)
    unchanged = store.read(table, partitions).join(updates, list(key_cols), "left_anti")
    version.write(
        table,
        unchanged.unionByName(updates if keep is None else updates.filter(keep)),
        partitions,
    )
