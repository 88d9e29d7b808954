"""Declared schemas of the six source tables.

Identifiers of people, cards, ZIP codes and phones are text so leading zeros
survive every read. Timestamps carry no zone (``TIMESTAMP_NTZ``).
"""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CARD_TXNS = _schema(
    ("txn_id", _L), ("trans_date_trans_time", _TS), ("cc_num", _S), ("merchant", _S),
    ("category", _S), ("amt", _D), ("first", _S), ("last", _S), ("gender", _S),
    ("street", _S), ("city", _S), ("state", _S), ("zip", _S), ("lat", _D), ("long", _D),
    ("city_pop", _I), ("job", _S), ("dob", _DATE), ("trans_num", _S), ("unix_time", _L),
    ("merch_lat", _D), ("merch_long", _D), ("is_fraud", _I),
)

CITY_DIRECTORY = _schema(
    ("city_id", _L), ("city", _S), ("city_ascii", _S), ("state_id", _S), ("state_name", _S),
    ("county_name", _S), ("lat", _D), ("lng", _D), ("population", _I), ("density", _D),
    ("timezone", _S), ("zips", _S),
)

STATE_RACE_SHARES = _schema(
    ("state", _S), ("white_total_perc", _D), ("black_total_perc", _D),
    ("indian_total_perc", _D), ("asian_total_perc", _D), ("hawaiian_total_perc", _D),
    ("other_total_perc", _D),
)

ROAD_WORKS = _schema(
    ("work_id", _S), ("severity", _I), ("start_time", _TS), ("end_time", _TS),
    ("start_lat", _D), ("start_lng", _D), ("end_lat", _D), ("end_lng", _D),
    ("distance_mi", _D), ("description", _S), ("street", _S), ("city", _S), ("county", _S),
    ("state", _S), ("zipcode", _S), ("timezone", _S), ("temperature_f", _D),
    ("weather_condition", _S),
)

IDENTITIES = _schema(
    ("number", _L), ("gender", _S), ("given_name", _S), ("surname", _S),
    ("street_address", _S), ("city", _S), ("zip_code", _S), ("email_address", _S),
    ("telephone_number", _S), ("birthday", _S), ("cc_type", _S), ("cc_number", _S),
    ("cvv2", _S), ("cc_expires", _S), ("national_id", _S), ("occupation", _S),
    ("kilograms", _D), ("centimeters", _I),
)

PEOPLE = _schema(
    ("record_id", _L), ("name", _S), ("address", _S), ("birth_date", _S), ("phone", _S),
    ("city", _S),
)

TABLES: dict[str, T.StructType] = {
    "card_txns": CARD_TXNS,
    "city_directory": CITY_DIRECTORY,
    "state_race_shares": STATE_RACE_SHARES,
    "road_works": ROAD_WORKS,
    "identities": IDENTITIES,
    "people": PEOPLE,
}

# The six race share columns, in the order reports show them, with the short
# race label each one becomes in head-count outputs.
RACE_SHARES: list[tuple[str, str]] = [
    ("white", "white_total_perc"),
    ("black", "black_total_perc"),
    ("indian", "indian_total_perc"),
    ("asian", "asian_total_perc"),
    ("hawaiian", "hawaiian_total_perc"),
    ("other", "other_total_perc"),
]
