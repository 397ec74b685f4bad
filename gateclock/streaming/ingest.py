"""Ingest CSV files from a landing directory into the typed flights table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gateclock.functions.measures import cancelled_count, row_count
from gateclock.schema import FLIGHTS
from gateclock.sources.csv import parse_flights
from gateclock.sources.lines import Delivery, watch_paths
from gateclock.sources.records import Records
from gateclock.sources.store import Store, Table, Version
from gateclock.streaming.runner import start_stream

INGESTED = Table("flights", FLIGHTS, append=True)


def ingest_folder(
    landing_dir: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Watch a landing directory and append each CSV file's records to `INGESTED`. Files must be added atomically."""

    def append_batch(new_files: DataFrame, version: Version) -> None:
        # The batch contains only newly discovered file paths; their contents have not been read yet.
        if paths := [path for (path,) in new_files.collect()]:
            version.write(
                INGESTED,
                parse_flights(
                    Records.of_delivery(Delivery(store.spark, landing_dir, paths=paths))
                ),
            )

    return start_stream(
        watch_paths(store.spark, landing_dir), store, append_batch, every=every
    )


def daily_totals(store: Store) -> DataFrame:
    """Compute daily control totals for the ingested flights."""
    return (
        store.read(INGESTED)
        .groupBy("flightdate")
        .agg(
            row_count().alias("num_flights"),
            cancelled_count().alias("cancelled_flights"),
            F.sum("arrdelay").alias("total_arr_delay"),
        )
    )
