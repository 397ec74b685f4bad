"""Test connection counts at busy hubs against brute force and check their shuffle volume."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from gateclock.operators import passengers
from tests.builders import make_flight, flights
from tests.compare import assert_rows, physical_plan, rows_shuffled


def brute_force_connection_stats(rows):
    missed_by_hub = defaultdict(list)
    for inbound in rows:
        for outbound in rows:
            departure_minutes = [
                row["crsdeptime"] // 100 * 60 + row["crsdeptime"] % 100
                for row in (inbound, outbound)
            ]
            layover = (
                departure_minutes[1] - departure_minutes[0] - inbound["crselapsedtime"]
            )
            is_onward = (
                inbound["dest"] == outbound["origin"]
                and inbound["origin"] != outbound["dest"]
            )
            in_connection_window = (
                inbound["flightdate"] == outbound["flightdate"] and 45 <= layover <= 180
            )
            if is_onward and in_connection_window and inbound["crselapsedtime"] > 0:
                delays = outbound["depdelay"], inbound["arrdelay"]
                is_layover_too_short = (
                    None not in delays and layover + delays[0] - delays[1] < 30
                )
                missed_by_hub[inbound["dest"]].append(
                    is_layover_too_short
                    or 1 in (inbound["cancelled"], outbound["cancelled"])
                )
    return [
        ("XA", hub, len(missed), sum(missed), sum(missed) / len(missed))
        for hub, missed in missed_by_hub.items()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_shuffles_each_flight_at_most_once_per_endpoint(spark):
    rng = random.Random(1)
    delays = [None, 2**31 - 1, -(2**31), *range(-20, 150, 5)]
    rows = [
        make_flight(
            *rng.choices(["AAA", "BBB", "CCC", ""], k=2),
            on=rng.randint(1, 2),
            crsdeptime=rng.randrange(24) * 100 + rng.choice([0, 1, 15, 30, 45, 59]),
            crselapsedtime=rng.choice([0, 30, 45, 60, 300, 2**31 - 1]),
            cancelled=rng.choice([None, 1, 2, *[0] * 10]),
            depdelay=rng.choice(delays),
            arrdelay=rng.choice(delays),
        )
        for _ in range(600)
    ]
    rows += rows[:50]
    connections_df = passengers.missed_connections(flights(spark, rows))
    assert "Join" not in physical_plan(connections_df) and rows_shuffled(
        connections_df
    ) <= 2 * len(rows)
    assert_rows(connections_df, brute_force_connection_stats(rows))


def test_rebatching_keeps_large_groups_intact_and_aggregates_duplicate_rows(
    monkeypatch,
):
    monkeypatch.setattr(passengers, "_ROWS_AT_ONCE", 10)
    table = pa.table({"slot": [1] * 7 + [2] * 1000 + [3] * 25, "flights": [1] * 1032})
    batches = list(passengers._rebatch_by_slot(table.to_batches(4)))
    assert max(map(len, batches)) < 20
    totals = pa.concat_tables(
        batch.group_by("slot").aggregate([("flights", "sum")]) for batch in batches
    )
    assert_rows(totals, [(1, 7), (2, 1000), (3, 25)])
