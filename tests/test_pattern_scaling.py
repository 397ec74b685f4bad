"""Check that driver memory usage does not grow with the number of mined patterns."""

from gateclock.operators.patterns import late_flight_patterns
from tests.builders import make_flight, flights
from tests.compare import assert_rows, physical_plan


def test_patterns_and_subpatterns_are_not_broadcast(spark):
    rows = [
        make_flight(airline="XA", arrdelay=20),
        make_flight(airline="XB", arrdelay=0),
    ] * 101
    patterns = late_flight_patterns(flights(spark, rows))
    plan = physical_plan(patterns)
    assert (
        "BroadcastHashJoin Inner" not in plan
        and "BroadcastHashJoin LeftAnti" not in plan
    )
    assert_rows(patterns, [("XA", None, None, None, None, None, 101, 101, 2.0)])
