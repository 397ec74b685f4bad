"""Build the data for every dashboard panel from a folder of CSV files and the airport lookup."""

import functools
import logging
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline_outer, lit, struct

from gateclock.errors import MissingColumnError, MissingInputError
from gateclock.operators.headline import count_flights, delay_causes, kpi_summary
from gateclock.operators.maps import departure_map
from gateclock.operators.ranking import ascending, preview
from gateclock.operators.routes import top_delayed_routes
from gateclock.operators.search import (
    RESULT_COLUMNS,
    Criterion,
    count_matches,
    export_matches,
)
from gateclock.schema import (
    AIRPORTS,
    CAUSES,
    FLIGHT_NUMBER,
    empty_dataframe,
    require_columns,
)
from gateclock.sources.csv import load_airports, load_flights
from gateclock.sources.scratch import materialize
from gateclock.sources.store import Table

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "panel string, item string, origin string, dest string, metric double, num_flights long, "
    "latitude double, longitude double"
)
PANELS = Table("panels", REPORT_SCHEMA)

# The airports DataFrame, the path to its CSV file, a function that loads it, or None.
Lookup = DataFrame | str | Callable[[], DataFrame] | None


def _try_load_lookup(spark: SparkSession, lookup: Lookup) -> DataFrame | None:
    """Load the lookup eagerly so that read errors cannot fail a panel later. Return None if it is unusable."""
    try:
        if lookup is None:
            raise MissingInputError("There is no airport lookup.")
        df = (
            load_airports(spark, lookup)
            if isinstance(lookup, str)
            else lookup() if callable(lookup) else lookup
        )
        require_columns(df.columns, AIRPORTS.names, "The airport lookup")
        return materialize(
            df.select(*(col(field.name).try_cast(field.dataType) for field in AIRPORTS))
        )
    except (
        MissingInputError,
        MissingColumnError,
        PySparkException,
        Py4JJavaError,
    ) as exc:
        log.warning("The map is left out. %s", " ".join(str(exc).splitlines()[:2]))
        return None


def panels(
    flights: DataFrame, airports: DataFrame | None, **criteria: Criterion
) -> DataFrame:
    """Union the 'kpi', 'route', 'cause', 'map' and 'search' panels. Columns a panel does not use are null."""
    kpis = kpi_summary(flights)
    panels_by_name = {
        "kpi": kpis.unpivot([], kpis.columns, "item", "metric"),
        "route": top_delayed_routes(flights).withColumnRenamed(
            "avg_arr_delay", "metric"
        ),
        "cause": delay_causes(flights).toDF("item", "metric"),
        "map": departure_map(flights, airports).drop("iata_code", "radius_scaled"),
        "search": count_matches(flights, **criteria).unpivot(
            [], "num_matches", "item", "metric"
        ),
    }
    labelled = (
        df.withColumn("panel", lit(name)) for name, df in panels_by_name.items()
    )
    empty = empty_dataframe(flights.sparkSession, REPORT_SCHEMA)
    return functools.reduce(
        lambda report, df: report.unionByName(df, allowMissingColumns=True),
        labelled,
        empty,
    )


class Dashboard:
    """Serves the panels and any number of searches from a delivery folder that is read and parsed once.

    If the lookup is missing, malformed or unreadable, only the map is omitted. A missing folder raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup: Lookup = None):
        flights = load_flights(spark, folder, cache=False)
        self.flights = materialize(
            flights.select(*RESULT_COLUMNS, FLIGHT_NUMBER, *CAUSES.values())
        )
        self.airports = _try_load_lookup(spark, lookup)

    def panels(self, **criteria: Criterion) -> DataFrame:
        """Return all `panels`, including the match count for the given search criteria."""
        return panels(self.flights, self.airports, **criteria)

    def search(self, **criteria: Criterion) -> DataFrame:
        """Return the first matches, each with a 1-based row_no, num_matches and the table's total_flights.

        A search with no matches returns a single row with row_no 0.
        """
        row_number = F.row_number().over(Window.orderBy(*ascending(*RESULT_COLUMNS)))
        top_matches = preview(export_matches(self.flights, **criteria)).select(
            row_number.alias("row_no"), "*"
        )
        results = top_matches.agg(collect_list(struct("*")).alias("rows")).select(
            inline_outer("rows")
        )
        counts = {
            "num_matches": count_matches(self.flights, **criteria),
            "total_flights": count_flights(self.flights),
        }
        return results.fillna(0, ["row_no"]).withColumns(
            {name: count.scalar() for name, count in counts.items()}
        )


def dashboard_report(
    spark: SparkSession, folder: str, lookup: Lookup, **criteria: Criterion
) -> DataFrame:
    """Build a `Dashboard` and return its panels."""
    return Dashboard(spark, folder, lookup).panels(**criteria)


class DashboardSession(NamedTuple):
    """The panels and search results of one dashboard session."""

    panels: DataFrame
    search_rows: DataFrame


def dashboard_session(
    spark: SparkSession,
    folder: str,
    lookup: Lookup,
    searches: Iterable[Mapping[str, Criterion]],
) -> DashboardSession:
    """Return the panels of a `Dashboard` and the results of each search, tagged with a 1-based search_no."""
    dashboard = Dashboard(spark, folder, lookup)

    def run_search(search_no: int, criteria: Mapping[str, Criterion]) -> DataFrame:
        return dashboard.search(**criteria).select(
            lit(search_no).alias("search_no"), "*"
        )

    results = [run_search(*args) for args in enumerate(searches, start=1)] or [
        run_search(0, {}).limit(0)
    ]
    return DashboardSession(
        dashboard.panels().filter("panel != 'search'"),
        functools.reduce(DataFrame.unionByName, results),
    )
