"""Streaming jobs that process the correction feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from gateclock.functions.measures import (
    arrival_totals,
    has_flight_key,
    kpis_from_totals,
    total,
)
from gateclock.jobs.corrections import write_filed_flights, merge_into_flights
from gateclock.operators import corrections as rules
from gateclock.schema import (
    AIRLINE,
    FLIGHT_KEY,
    FLIGHTS,
    RAW_CORRECTIONS,
    struct_of,
    types_of,
)
from gateclock.sources.scratch import materialize
from gateclock.sources.store import (
    Store,
    Table,
    Version,
    by_month,
    month_partitioner,
    collect_date_partitions,
)
from gateclock.streaming.runner import FIRST_BATCH_VERSION, start_stream

_DISPOSITION_SCHEMA = struct_of(
    **types_of(RAW_CORRECTIONS), disposition=StringType(), lag_seconds=LongType()
)
ACCEPTED = Table(
    "accepted",
    _DISPOSITION_SCHEMA,
    append=True,
    divided_by=month_partitioner("received_at"),
)
REJECTED = Table(
    "rejected",
    _DISPOSITION_SCHEMA,
    append=True,
    divided_by=month_partitioner("received_at"),
)

AIRLINE_KPIS = Table(
    "airline_kpis",
    f"{AIRLINE} string, total_flights long, cancelled_flights long, avg_arr_delay double",
)
_AIRLINE_TOTALS = Table(
    "airline_totals",
    f"{AIRLINE} string, num_flights long, cancelled_flights long, timed_flights long, total_arr_delay long",
)

_FILED_DELAYS = Table(
    "filed_delays",
    struct_of(**types_of(FLIGHTS, [*FLIGHT_KEY, "arrdelay"])),
    append=True,
    divided_by=by_month,
    sorted_by=("flightdate",),
)
_RESTATEMENTS = Table(
    "restatements",
    struct_of(
        correction_id=LongType(),
        **types_of(FLIGHTS, FLIGHT_KEY),
        new_arr_delay=IntegerType(),
    ),
    append=True,
    divided_by=by_month,
)
_PAIRS = Table(
    "pairs", "correction_id long, filed_arr_delay int, new_arr_delay int", append=True
)


def read_dispositions(store: Store, months: Collection[str] | None = None) -> DataFrame:
    """Read the dispositions from `ingest_corrections`, optionally only for messages first received in `months`."""
    dispositions = store.read(ACCEPTED, months).unionByName(
        store.read(REJECTED, months)
    )
    return dispositions.select("correction_id", "disposition", "lag_seconds")


def ingest_corrections(
    corrections: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages and append each, with its disposition, to `ACCEPTED` or `REJECTED`.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state. They keep the
    original `received_at`, however, so a batch only needs to be checked against the stored IDs for those months.
    """

    def append_batch(batch: DataFrame, version: Version) -> None:
        deduplicated = materialize(batch.distinct(), store.spark)
        new_corrections = deduplicated.join(
            read_dispositions(store, ACCEPTED.parts_of(deduplicated)),
            "correction_id",
            "left_anti",
        )
        classified = rules.with_disposition(new_corrections)
        is_valid = rules.rejection_reason().isNull()
        version.write(ACCEPTED, classified.filter(is_valid))
        version.write(REJECTED, classified.filter(~is_valid))

    return start_stream(corrections, store, append_batch, every=every)


def _publish_airline_kpis(
    removed: DataFrame, added: DataFrame, store: Store, version: Version
) -> None:
    """Incrementally update the previous version's totals with the removed and added flights, then write the KPIs."""
    removed_totals, added_totals = (
        df.groupBy(AIRLINE).agg(*arrival_totals()) for df in (removed, added)
    )
    sum_cols = added_totals.columns[1:]
    combined = (
        store.read(_AIRLINE_TOTALS)
        .union(added_totals)
        .union(removed_totals.withColumns({name: -col(name) for name in sum_cols}))
    )
    updated_totals = (
        combined.groupBy(AIRLINE)
        .agg(*(total(name).alias(name) for name in sum_cols))
        .filter("num_flights > 0")
    )
    version.write(
        AIRLINE_KPIS,
        version.write(_AIRLINE_TOTALS, updated_totals)
        .groupBy(AIRLINE)
        .agg(*kpis_from_totals()),
    )


def track_corrected_kpis(
    flights: DataFrame, corrections: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of corrections into the stored flights, and publish `AIRLINE_KPIS` with every merge.

    The static `flights` DataFrame initializes a new store and is not read when the job resumes.
    """
    if store.is_new():
        with store.commit(FIRST_BATCH_VERSION - 1) as initial_version:
            _publish_airline_kpis(
                flights.limit(0),
                write_filed_flights(flights, initial_version),
                store,
                initial_version,
            )

    def merge_batch(batch: DataFrame, version: Version) -> None:
        _publish_airline_kpis(
            *merge_into_flights(batch, store, version), store, version
        )

    return start_stream(corrections.drop("remark"), store, merge_batch, every=every)


def read_restatement_matches(store: Store) -> DataFrame:
    """Read all restatements received by `join_restatement_streams`, with their matching filed flights, if any."""
    return rules.with_unmatched(store.read(_PAIRS), store.read(_RESTATEMENTS))


def join_restatement_streams(
    flights: DataFrame, corrections: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Join timely restatements to filed flights, regardless of arrival order. See `read_restatement_matches`.

    A stream-stream outer join requires a watermark and would keep every flight in state. Instead, both feeds are
    appended to tables and each batch appends only the matches involving its own rows, so nothing is rewritten.
    """
    filed_flights = flights.filter(has_flight_key()).select(*FLIGHT_KEY, "arrdelay")
    combined_stream = filed_flights.unionByName(
        rules.timely_restatements(corrections), allowMissingColumns=True
    )
    is_flight = col("correction_id").isNull()

    def join_batch(batch: DataFrame, version: Version) -> None:
        new_flights = version.write(
            _FILED_DELAYS, batch.filter(is_flight).select(*_FILED_DELAYS.schema.names)
        )
        restatements = materialize(
            batch.filter(~is_flight).select(*_RESTATEMENTS.schema.names).distinct(),
            store.spark,
        )
        date_partitions = collect_date_partitions(restatements)
        deduplicated = restatements.join(
            store.read_days(_RESTATEMENTS, date_partitions),
            "correction_id",
            "left_anti",
        )
        new_restatements = version.write(_RESTATEMENTS, deduplicated)
        candidates = store.read_days(
            _RESTATEMENTS, collect_date_partitions(new_flights)
        ).unionByName(new_restatements)
        stored_flight_matches = rules.join_restatements_to_flights(
            new_restatements, store.read_days(_FILED_DELAYS, date_partitions)
        )
        version.write(
            _PAIRS,
            rules.join_restatements_to_flights(candidates, new_flights).unionByName(
                stored_flight_matches
            ),
        )

    return start_stream(combined_stream, store, join_batch, every=every)
