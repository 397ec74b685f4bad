"""Column names and schemas for the library's input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gateclock.errors import MissingColumnError

AIRLINE = "reporting_airline"
FLIGHT_NUMBER = "flight_number_reporting_airline"
ROUTE = ("origin", "dest")
SERVICE = (AIRLINE, FLIGHT_NUMBER, *ROUTE)
FLIGHT_KEY = ("flightdate", *SERVICE)

# The five delay causes in the US on-time reports, mapped from label to column name.
CAUSES = {
    "carrier": "carrierdelay",
    "weather": "weatherdelay",
    "nas": "nasdelay",
    "security": "securitydelay",
    "late_aircraft": "lateaircraftdelay",
}

# Columns that are doubles in the raw data and are cast to integers.
MEASURES = ("depdelay", "arrdelay", "cancelled", "distance", *CAUSES.values())


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(
    schema: StructType, names: Iterable[str] | None = None
) -> dict[str, DataType]:
    """Map the given column names (all by default) to their data types, for use with `struct_of`."""
    return {name: schema[name].dataType for name in names or schema.names}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer detect the empty relation and prune dependent work."""
    return spark.createDataFrame([], schema).limit(0)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnError` listing all required columns missing from `columns`, if any, ignoring case."""
    columns = list(columns)
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks {', '.join(missing)}; its columns are: {', '.join(columns) or 'none'}"
        )


RAW_FLIGHTS = struct_of(
    flightdate=DateType(),
    reporting_airline=StringType(),
    tail_number=StringType(),
    flight_number_reporting_airline=LongType(),
    origin=StringType(),
    origincityname=StringType(),
    dest=StringType(),
    crsdeptime=IntegerType(),
    depdelay=DoubleType(),
    taxiout=IntegerType(),
    arrdelay=DoubleType(),
    cancelled=DoubleType(),
    cancellationcode=StringType(),
    diverted=IntegerType(),
    crselapsedtime=IntegerType(),
    airtime=IntegerType(),
    distance=DoubleType(),
    **dict.fromkeys(CAUSES.values(), DoubleType()),
)

# The flights schema that operators expect: the raw schema with measures cast to integers.
FLIGHTS = struct_of(**(types_of(RAW_FLIGHTS) | dict.fromkeys(MEASURES, IntegerType())))

RAW_CORRECTIONS = struct_of(
    correction_id=LongType(),
    issued_at=TimestampType(),
    received_at=TimestampType(),
    change_kind=StringType(),
    **types_of(RAW_FLIGHTS, FLIGHT_KEY + MEASURES),
    remark=StringType(),
)

SEARCH_REQUESTS = struct_of(
    request_id=LongType(),
    submitted_at=TimestampType(),
    search_date=DateType(),
    search_origin=StringType(),
    search_dest=StringType(),
    search_airline=StringType(),
    search_flight_num=StringType(),
)

AIRPORTS = struct_of(
    iata_code=StringType(), latitude=DoubleType(), longitude=DoubleType()
)

LINES = struct_of(line_no=LongType(), line_text=StringType())
FILE_LINES = struct_of(file_name=StringType(), **types_of(LINES))
