"""Evaluate a log of search requests in batch.

Each request is normalized to a search form: a join key of two numbers and three codes, with a wildcard sentinel for
each omitted criterion. A flight matches exactly the forms produced by replacing a subset of its five values with
wildcards, so matching is an equi-join and never compares a request with a non-matching flight. Wildcards are expanded
in two stages. After each, unrequested forms are pruned and the rest are aggregated, so the 32 variants of a flight are
never all generated or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from gateclock.functions.measures import is_cancelled, is_late, row_count
from gateclock.functions.text import iso_date, normalize_code
from gateclock.operators.ranking import (
    PREVIEW_ROWS,
    ascending,
    top_k_per_group,
    group_window,
    top_k,
)
from gateclock.operators.search import RESULT_COLUMNS
from gateclock.operators.sieve import sieved
from gateclock.schema import AIRLINE, FLIGHT_KEY, FLIGHT_NUMBER
from gateclock.sources.scratch import materialize, small_tasks, shuffle_partitions_for

FORM = ["by_date", "by_origin", "by_dest", "by_airline", "by_flight_number"]

_DATE_AND_NUMBER = ["by_date", "by_flight_number"]
_CODES = ["by_origin", "by_dest", "by_airline"]
_OPEN = dict.fromkeys(_DATE_AND_NUMBER, -(2**63)) | dict.fromkeys(_CODES, "")
_REQUESTS_PER_SALT = 16


def _epoch_day(day: str) -> Column:
    return unix_date(col(day).cast("date")).cast("long")


def _normalized_search_codes() -> list[Column]:
    return [
        normalize_code(name)
        for name in ("search_origin", "search_dest", "search_airline")
    ]


def _to_search_forms(requests: DataFrame, *keep: str) -> DataFrame:
    """Normalize requests to search forms. A non-canonical flight number like '012' becomes null and never matches."""
    inputs = [_epoch_day("search_date"), *_normalized_search_codes()]
    criteria = [
        coalesce(value, lit(_OPEN[name])).alias(name)
        for name, value in zip(FORM, inputs)
    ]
    text = coalesce("search_flight_num", lit(""))
    wildcard = _OPEN["by_flight_number"]
    number = text.try_cast("long")
    number_key = when(text == "", wildcard).when(
        (number.cast("string") == text) & (number != wildcard), number
    )
    return requests.select(*keep, *criteria, number_key.alias("by_flight_number"))


def _is_supplied(criterion: str) -> Column:
    return ~col(criterion).eqNullSafe(_OPEN[criterion])


def _flight_form_columns() -> list[Column]:
    """Return a flight's five search form columns. Missing or empty values become null, which equals no criterion."""
    values = [
        _epoch_day("flightdate"),
        "origin",
        "dest",
        AIRLINE,
        col(FLIGHT_NUMBER).try_cast("long"),
    ]
    return [
        nullif(value, lit(_OPEN[name])).alias(name) for name, value in zip(FORM, values)
    ]


def _expand_wildcard_subsets(rows: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subset of `criteria`, with that subset replaced by wildcards."""
    subsets = rows.withColumn("_subset", explode(lit(list(range(2 ** len(criteria))))))
    wildcard_columns = {
        name: when(bit_get("_subset", lit(bit)) == 1, _OPEN[name]).otherwise(col(name))
        for bit, name in enumerate(criteria)
    }
    return subsets.withColumns(wildcard_columns).drop("_subset")


def _count_requested_variants(
    rows: DataFrame, request_forms: DataFrame, *extra_keys: str
) -> DataFrame:
    """Expand each row's search form to the requested forms it matches, and aggregate to partial `count` values.

    Grouping by flight number barely reduces the row count, so those variants are aggregated only after unrequested
    forms are pruned. The Bloom filters allow a few false positives, which the final exact join discards.
    """
    any_number_counts = (
        rows.withColumn("by_flight_number", lit(_OPEN["by_flight_number"]))
        .groupBy(*FORM, *extra_keys)
        .count()
    )

    def expand_and_prune(forms: DataFrame) -> DataFrame:
        date_variants = sieved(
            _expand_wildcard_subsets(forms, ["by_date"]),
            request_forms,
            _DATE_AND_NUMBER,
        )
        return sieved(
            _expand_wildcard_subsets(date_variants, _CODES), request_forms, FORM
        )

    return expand_and_prune(any_number_counts).unionByName(
        expand_and_prune(rows).groupBy(*FORM, *extra_keys).count()
    )


def _with_match_counts(request_forms: DataFrame, flights: DataFrame) -> DataFrame:
    variants = _count_requested_variants(
        flights.select(*_flight_form_columns()), request_forms
    )
    counts = materialize(
        variants.groupBy(*FORM).agg(F.sum("count").alias("num_matches"))
    )
    return request_forms.join(counts, FORM, "left").fillna(0, ["num_matches"])


def search_match_counts(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the number of supplied criteria and the number of matching flights for each request."""
    num_criteria = sum(_is_supplied(name).cast("int") for name in FORM)
    match_counts = _with_match_counts(_to_search_forms(requests, "request_id"), flights)
    return match_counts.select(
        "request_id", num_criteria.alias("num_criteria"), "num_matches"
    )


def search_previews(
    requests: DataFrame, flights: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` matches for each request, ordered by the result columns and numbered in row_no.

    A cell is a group of flights with the same leading sort keys: date, airline and route. Row counts alone determine
    which cells a preview needs, so only those cells are ranked, each once for all the forms that use it.
    Requests join directly to the ranked cells, so previews are never shuffled or materialized. Requests for a
    frequent form are salted to mitigate skew, and only that form's cells are replicated across the salts.
    """
    cell_keys = RESULT_COLUMNS[:4]
    sort_columns = RESULT_COLUMNS[4:]
    lookup_keys = ["by_flight_number", "cell"]
    request_forms = _to_search_forms(requests, "request_id")
    rows = flights.select(*_flight_form_columns(), *RESULT_COLUMNS)

    row_offset = F.sum("count").over(
        group_window(FORM).orderBy(*ascending(*cell_keys))
    ) - col("count")
    with small_tasks(flights):
        forms = materialize(
            request_forms.groupBy(*FORM).agg(
                ceil(row_count() / _REQUESTS_PER_SALT).alias("salts")
            )
        )
        salted = request_forms.join(forms, FORM).withColumn(
            "salt", pmod(xxhash64("request_id"), col("salts"))
        )
        request_cells = materialize(
            top_k_per_group(
                _count_requested_variants(rows, forms, *cell_keys),
                FORM,
                ascending(*cell_keys),
                limit,
            )
            .select(*FORM, struct(*cell_keys).alias("cell"), row_offset.alias("before"))
            .filter(col("before") < limit)
            .join(materialize(salted).hint("merge"), FORM)
            .select("request_id", *lookup_keys, "salt", "before")
        )
        cell_limits = request_cells.groupBy(*lookup_keys).agg(
            F.max("salt").alias("last_salt"), (limit - F.min("before")).alias("depth")
        )
        cell_rows = _expand_wildcard_subsets(rows, ["by_flight_number"]).withColumn(
            "cell", struct(*cell_keys)
        )
        candidates = sieved(
            cell_rows.select(*lookup_keys, *sort_columns), request_cells, lookup_keys
        )
        # Partition the window by the join keys so the join can reuse its shuffle and sort order.
        cell_rank = row_number().over(
            Window.partitionBy("slot", *lookup_keys).orderBy(*ascending(*sort_columns))
        )
        ranked = materialize(
            candidates.withColumn("slot", F.hash(*lookup_keys))
            .withColumn("place", cell_rank)
            .filter(col("place") <= limit)
            .join(
                cell_limits.withColumn("slot", F.hash(*lookup_keys)).hint("merge"),
                ["slot", *lookup_keys],
            )
            .filter(col("place") <= col("depth"))
            .select(
                *lookup_keys,
                "place",
                *sort_columns,
                explode(sequence(lit(0), "last_salt")).alias("salt")
            )
        )

    # Set the partition count explicitly, because adaptive query execution cannot anticipate the join's fan-out.
    num_partitions = max(
        shuffle_partitions_for(ranked), shuffle_partitions_for(request_cells)
    )
    join_keys = [*lookup_keys, "salt"]
    row_no = (col("before") + col("place")).cast("int")
    previews = (
        request_cells.repartition(num_partitions, *join_keys)
        .hint("shuffle_hash")
        .join(ranked.repartition(num_partitions, *join_keys), join_keys)
    )
    return previews.filter(row_no <= limit).select(
        "request_id", row_no.alias("row_no"), "cell.*", *sort_columns
    )


def relax_empty_searches(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """For each request with no matches, count the flights that would match with each criterion dropped in turn."""
    dropped = col("dropped")
    drop_options = array_compact(
        array(lit("nothing"), *(when(_is_supplied(name), name) for name in FORM))
    )
    variants = (
        _to_search_forms(requests, "request_id")
        .withColumn("dropped", explode(drop_options))
        .withColumns(
            {
                name: when(dropped == name, _OPEN[name]).otherwise(col(name))
                for name in FORM
            }
        )
    )
    # Dropping a criterion never removes a match, so the minimum per request is the original search's count.
    original_count = F.min("num_matches").over(Window.partitionBy("request_id"))
    return (
        _with_match_counts(variants, flights)
        .withColumn("as_typed", original_count)
        .filter((col("as_typed") == 0) & (dropped != "nothing"))
        .select(
            "request_id",
            regexp_replace(dropped, "^by_", "").alias("dropped_criterion"),
            "num_matches",
        )
    )


def popular_searches(requests: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent search forms, each with its latest submission time."""
    group_keys = ["date_text", "origin", "dest", "airline", "flight_number"]
    inputs = [iso_date("search_date"), *_normalized_search_codes(), "search_flight_num"]
    request_counts = (
        requests.select(
            "submitted_at",
            *(
                coalesce(text, lit("")).alias(name)
                for name, text in zip(group_keys, inputs)
            )
        )
        .groupBy(*group_keys)
        .agg(
            row_count().alias("num_requests"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
    return top_k(request_counts, "num_requests", k, group_keys, rank="popularity_rank")


def flight_subscriptions(requests: DataFrame) -> DataFrame:
    """Return the search forms of requests that specify a flight number."""
    return _to_search_forms(requests, "request_id").filter(
        col("by_flight_number") != _OPEN["by_flight_number"]
    )


def subscription_notifications(
    flights: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return one notification per late or cancelled flight and matching subscription from `flight_subscriptions`."""
    status = when(is_cancelled(), "cancelled").when(is_late(), "late")
    disrupted = flights.filter(status.isNotNull()).select(
        *FLIGHT_KEY, "arrdelay", status.alias("notice"), *_flight_form_columns()
    )
    candidates = sieved(
        _expand_wildcard_subsets(disrupted, ["by_date"]),
        subscriptions,
        _DATE_AND_NUMBER,
    )
    matched = sieved(
        _expand_wildcard_subsets(candidates, _CODES), subscriptions, FORM
    ).join(subscriptions, FORM)
    return matched.select("request_id", *FLIGHT_KEY, "arrdelay", "notice")
