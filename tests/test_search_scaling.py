"""Check the shuffle volume of search log previews."""

from gateclock.operators import search_log
from gateclock.sources.scratch import materialize
from tests.builders import day, make_flight, flights, make_dataframe
from tests.compare import assert_rows, rows_shuffled


def test_flights_shared_by_multiple_searches_are_shuffled_once(spark, monkeypatch):
    materialized_schemas = []
    monkeypatch.setattr(
        search_log,
        "materialize",
        lambda df: materialized_schemas.append(df.schema) or materialize(df),
    )
    criteria = {
        "search_date": day(1),
        "search_origin": "AAA",
        "search_dest": "BBB",
        "search_airline": "XA",
    }
    filter_sets = [
        dict(item for bit, item in enumerate(criteria.items()) if mask >> bit & 1)
        for mask in range(16)
    ]
    requests = make_dataframe(
        spark,
        "search_requests",
        [filters | {"request_id": n} for n, filters in enumerate(filter_sets)],
    )
    previews = search_log.search_previews(
        requests, flights(spark, [make_flight(depdelay=n) for n in range(150)])
    )
    assert rows_shuffled(previews) == 100 + 16
    assert not any("array" in schema.simpleString() for schema in materialized_schemas)
    expected = [
        (n, row_index + 1, row_index) for n in range(16) for row_index in range(100)
    ]
    assert_rows(previews.select("request_id", "row_no", "depdelay"), expected)
