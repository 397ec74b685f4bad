"""Incrementally load new files from a delivery folder, deduplicating files by content.

Each run commits its records and ledger entries atomically, so after a failure at any point the next run sees either
both or neither. Files must be fully written by the time they appear in the folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, struct
from pyspark.sql.types import StringType

from gateclock.functions.measures import row_count
from gateclock.schema import FLIGHTS, struct_of, types_of
from gateclock.sources.csv import parse_flights_by_file
from gateclock.sources.digests import file_digests
from gateclock.sources.lines import Delivery, is_csv, list_files
from gateclock.sources.records import Records
from gateclock.sources.scratch import materialize, short_lived
from gateclock.sources.store import Store, Table

FILES_PER_RUN = 100_000

LOADED_FLIGHTS = Table(
    "flights", struct_of(**types_of(FLIGHTS), file_name=StringType()), append=True
)
LEDGER = Table(
    "ledger",
    "file_name string, load_run int, duplicate_of string, rows_loaded long, fingerprint string",
    append=True,
)


def _mark_duplicate_files(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add duplicate_of: the first file with the same content, by load run and then name. Null for that file itself."""
    id_columns = ["fingerprint", "load_run", "file_name"]
    originals = (
        new_files.select(*id_columns)
        .unionByName(ledger.select(*id_columns))
        .groupBy("fingerprint")
        .agg(F.min(struct("load_run", "file_name"))["file_name"].alias("original"))
    )
    matched = new_files.join(originals, "fingerprint")
    return matched.select(
        *id_columns, nullif("original", "file_name").alias("duplicate_of")
    )


def _load_batch(new_files: DataFrame, delivery: Delivery, store: Store) -> None:
    run_id = store.next_version()
    hashed_files = new_files.join(
        file_digests(delivery.lines()), "file_name", "left"
    ).fillna("", ["fingerprint"])
    entries = materialize(
        _mark_duplicate_files(
            hashed_files.withColumn("load_run", lit(run_id)), store.read(LEDGER)
        )
    )
    records = Records.of_delivery(delivery).without_files(
        entries.dropna(subset=["duplicate_of"])
    )
    with store.commit(run_id) as version:
        loaded = version.write(LOADED_FLIGHTS, parse_flights_by_file(records))
        counts = loaded.groupBy("file_name").agg(row_count().alias("rows_loaded"))
        version.write(
            LEDGER, entries.join(counts, "file_name", "left").fillna(0, ["rows_loaded"])
        )


def load_new_files(
    folder: str, store: Store, files_per_run: int = FILES_PER_RUN
) -> int:
    """Append new CSV files to `LOADED_FLIGHTS`, record them in `LEDGER`, and return the number of new files.

    A backlog is processed in file name order, in batches of `files_per_run` that are committed separately.
    """
    spark, num_processed = store.spark, 0
    csv_files = list_files(spark, folder).filter(is_csv())
    while True:
        with short_lived(spark):
            new_files = csv_files.join(store.read(LEDGER), "file_name", "left_anti")
            new_files = materialize(new_files.orderBy("file_name").limit(files_per_run))
            if paths := [row.path for row in new_files.collect()]:
                _load_batch(new_files, Delivery(spark, folder, paths=paths), store)
        num_processed += len(paths)
        if len(paths) < files_per_run:
            return num_processed
