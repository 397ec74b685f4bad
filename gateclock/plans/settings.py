"""Reporting dates and codes used by the query plans. Operators receive all of these as arguments."""

import datetime

REPORTING_YEAR = 2013
MAIN_HUB = "QHB"

# Default date in the search form; all other fields default to empty.
OPENING_DAY = datetime.date(REPORTING_YEAR, 1, 1)

# Unnormalized user input that matches the network's flagship service.
EXAMPLE_SEARCH = {
    "origin": "qhb",
    "dest": "Xlm",
    "airline": "zq",
    "flight_number": "1125",
}

# Searches in one user session, in order: the default date, the flagship route, and an airport outside the network.
SESSION_SEARCHES = (
    {"day": OPENING_DAY},
    {"origin": "qhb", "dest": "Xlm", "airline": "zq"},
    {"origin": "jfk"},
)

# Train/test split: models are trained on flights before this date and evaluated on the rest.
HOLD_OUT_DAY = datetime.date(REPORTING_YEAR, 11, 1)
FORECAST_START = datetime.date(REPORTING_YEAR, 12, 4)

# Metrics are restated on the first of each month, from February 1 through April 1 of the following year.
RESTATEMENT_DAYS = [
    datetime.date(REPORTING_YEAR + month // 12, month % 12 + 1, 1)
    for month in range(1, 16)
]
