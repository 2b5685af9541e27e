"""Column names and types of the two inputs: the request log and the monthly account snapshots."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = "epoch_sec"
USER = "user_id"
ROUTE = "route"
RECEIVED_AT = "received_at"

# Maps each column name to its header in the gateway CSV logs.
REQUEST_HEADERS = {TIME: "Timestamp", USER: "User", ROUTE: "Route"}

REQUEST_SCHEMA = StructType(
    [
        StructField(TIME, LongType()),
        StructField(USER, StringType()),
        StructField(ROUTE, StringType()),
    ]
)
RECEIVED_REQUEST_SCHEMA = StructType(
    [*REQUEST_SCHEMA, StructField(RECEIVED_AT, TimestampNTZType())]
)

ACCOUNT = "account_id"
DATE = "active_date"
EQUITY = "eom_equity"
NEXT_EQUITY = "next_eom_equity"
TARGET = "target"
ROW_NO = "row_no"
UPDATE_ID = "update_id"

# Headers for the descriptive columns and instruments in the snapshot CSV export.
_DESCRIPTIVE_HEADERS = {
    ACCOUNT: "ID",
    DATE: "ActiveDate",
    "ftd_date": "FTDdate",
    "last_pos_open_date": "LastPosOpenDate",
    "last_logged_in": "LastLoggedIn",
    "country": "Country",
    "channel": "Channel",
    "first_instrument": "FirstInstrument",
}
_INSTRUMENT_HEADERS = {
    "copy": "Copy",
    "real_stocks": "Real_Stocks",
    "cfd_stocks": "CFD_Stocks",
    "real_crypto": "Real_Crypto",
    "cfd_crypto": "CFD_Crypto",
    "fx_comm_ind": "FX/Comm/Ind",
}


def _per_instrument_headers(column_prefix: str, header_prefix: str) -> dict[str, str]:
    return {
        f"{column_prefix}_{name}": f"{header_prefix}_{header}"
        for name, header in _INSTRUMENT_HEADERS.items()
    }


# Headers for the measures in the export: four groups, each with six instruments and a total.
_MEASURE_HEADERS = {
    **_per_instrument_headers(EQUITY, "EOM_Equity"),
    EQUITY: "EOM_Equity",
    **_per_instrument_headers("amount_in_new_trades", "AmountIn_NewTrades"),
    "amount_in_new_trades_total": "AmountIn_NewTrades_Total",
    **_per_instrument_headers("new_trades", "NewTrades"),
    "new_trades_total": "NewTrades_Total",
    **_per_instrument_headers("revenue", "Revenue"),
    "revenue_total": "Revenue_Total",
}

SNAPSHOT_HEADERS = _DESCRIPTIVE_HEADERS | _MEASURE_HEADERS
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_HEADERS)
MEASURES = tuple(_MEASURE_HEADERS)
INSTRUMENTS = tuple(_INSTRUMENT_HEADERS)
HOLDINGS = tuple(f"{EQUITY}_{name}" for name in INSTRUMENTS)
ACTIVITY_DATES = ("last_pos_open_date", "last_logged_in")
REPORTED_DATES = ("ftd_date", *ACTIVITY_DATES)
DATE_COLUMNS = (DATE, *REPORTED_DATES)
CATEGORIES = ("country", "channel", "first_instrument")


def _snapshot_type(column: str) -> DataType:
    if column not in MEASURES:
        return StringType()
    return LongType() if column.startswith("new_trades_") else DoubleType()


SNAPSHOT_SCHEMA = StructType(
    [StructField(name, _snapshot_type(name)) for name in SNAPSHOT_COLUMNS]
)
UPDATE_SCHEMA = StructType(
    [
        StructField(UPDATE_ID, LongType()),
        StructField("delivered_at", TimestampNTZType()),
        *SNAPSHOT_SCHEMA,
    ]
)


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename columns from their raw CSV headers, such as ``EOM_Equity``, to the standard names."""
    return df.withColumnsRenamed(
        {header: name for name, header in (REQUEST_HEADERS | SNAPSHOT_HEADERS).items()}
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
