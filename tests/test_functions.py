"""Edge case tests for column expressions."""

import csv
import datetime
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, transform

from gateclock.functions import fields
from gateclock.functions.clock import minute_to_timestamp, scheduled_departure
from gateclock.functions.geo import great_circle_miles
from gateclock.functions.rows import content_hash
from gateclock.functions.text import format_metric, normalize_code
from gateclock.operators.cleaning import cast_measures
from tests.builders import make_timestamp, make_flight, flights
from tests.compare import collect_tuples


def evaluate(spark, data_type, inputs, column_fn):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [value for (value,) in collect_tuples(df.select(column_fn(col("x"))))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "double",
            {
                -3.9: -3,
                0.9: 0,
                2147483647.9: 2**31 - 1,
                -2147483648.9: -(2**31),
                2.0**31: None,
                None: None,
            },
        ),
        (
            "double",
            {float("nan"): None, float("inf"): None, float("-inf"): None, -3e10: None},
        ),
        (
            "string",
            {"12.00": 12, " -3.90 ": -3, "0012": 12, "1e2": 100, "+.5": 0, "7.": 7},
        ),
        (
            "string",
            dict.fromkeys(
                [
                    "",
                    "NA",
                    "NaN",
                    "Infinity",
                    "1d",
                    "0x10",
                    "1,250.00",
                    "3e10",
                    "1e999",
                    "\t1",
                    ".",
                ]
            ),
        ),
    ],
)
def test_measures_truncate_toward_zero_or_become_null(
    spark, configure, ansi, kind, cases
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame(
        [(value, "kept") for value in cases], f"ArrDelay {kind}, other string"
    )
    assert collect_tuples(cast_measures(df)) == [
        (expected, "kept") for expected in cases.values()
    ]


def test_strict_cast_error_includes_column_and_value(spark):
    valid_df = spark.createDataFrame([("1",), ("",), (None,)], "depdelay string")
    assert collect_tuples(cast_measures(valid_df, strict=True)) == [
        (1,),
        (None,),
        (None,),
    ]
    with pytest.raises(
        PySparkException, match="depdelay cannot be read as a 32-bit number: NA"
    ):
        cast_measures(
            spark.createDataFrame([("NA",)], "depdelay string"), strict=True
        ).collect()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"\\ é ', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(400)
    ]
    records.append(['long "quoted", text ' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    parsed = evaluate(
        spark,
        "string",
        lines,
        lambda line: transform(fields.split_fields(line), fields.unescape),
    )
    assert parsed == records


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2012-02-29",
        "2013-02-29",
        "2013-1-5",
        "3/7/2013",
        "2013-01-05 x",
        "0000-01-01",
    ]
    assert (
        evaluate(spark, "string", date_strings, fields.parse_date)
        == [datetime.date(2012, 2, 29)] + [None] * 5
    )


def test_infers_narrowest_type_for_each_value(spark):
    cases = {
        " +007 ": "int",
        "-2147483648": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "1.0": "double",
        "NaN": "double",
        " 2013-01-01": "date",
        "2013-02-30": "string",
        " ": "string",
    }
    assert evaluate(spark, "string", cases, fields.narrowest_type) == list(
        cases.values()
    )


def test_scheduled_departure_requires_date_and_valid_time(spark):
    rows = [
        make_flight(crsdeptime=hhmm) for hhmm in (0, 905, 2359, 2400, 1275, -1, None)
    ] + [make_flight(on=None)]
    timestamps = collect_tuples(
        flights(spark, rows).select(minute_to_timestamp(scheduled_departure()))
    )
    assert (
        timestamps
        == [
            (make_timestamp(1),),
            (make_timestamp(1, 9, 5),),
            (make_timestamp(1, 23, 59),),
        ]
        + [(None,)] * 5
    )


@pytest.mark.parametrize("decimals", [1, 2])
def test_mean_formatting_matches_python(spark, decimals):
    means = [numerator / 400 for numerator in range(-1200, 1200)] + [-1e-9, 1234567.125]
    labels = evaluate(
        spark,
        "double",
        [*means, None],
        lambda mean: format_metric(mean, decimals, "min"),
    )
    assert labels == [f"{mean:.{decimals}f} min" for mean in means] + [None]


def test_counts_are_formatted_with_thousands_separators(spark):
    assert evaluate(spark, "long", [0, 999, 1234567], format_metric) == [
        "0",
        "999",
        "1,234,567",
    ]


def test_normalize_code_uppercases_unicode_without_trimming(spark):
    assert evaluate(spark, "string", [" jfk", "straße", None], normalize_code) == [
        " JFK",
        "STRASSE",
        None,
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    endpoints_df = spark.createDataFrame(
        [(0.0, 179.5, 0.0, -179.5), (10.0, 20.0, -10.0, -160.0)], ["a", "b", "c", "d"]
    )
    miles = [
        value
        for (value,) in collect_tuples(
            endpoints_df.select(great_circle_miles(*endpoints_df.columns))
        )
    ]
    assert miles == pytest.approx([69.094, 12436.937], abs=1e-3)


def test_content_hash_distinguishes_null_positions(spark):
    hashes_df = flights(
        spark, [make_flight("AAA", None), make_flight(None, "AAA")]
    ).select(content_hash("origin", "dest"))
    assert len(set(collect_tuples(hashes_df))) == 2
