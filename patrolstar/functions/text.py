"""Cleaning and typing of raw feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolstar.schemas import COORD

# A plain decimal: optional minus, digits, optional dot and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# yyyy-MM with a month from 01 to 12.
MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
# yyyy-MM-ddTHH:mm:ss, optionally followed by Z or an offset +HH:MM / -HH:MM.
LOCAL_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$"

# White-space characters trimmed from both ends of every value.
WHITE_SPACE = " \t\n\r\f\x0b"


def clean_text(col: Column | str) -> Column:
    """Trim white space at both ends; empty text becomes NULL; case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c, F.lit(WHITE_SPACE)), F.lit(""))


def parse_month(text: Column) -> Column:
    """'yyyy-MM' to the first day of that month, else NULL."""
    first_day = F.concat(text, F.lit("-01")).try_cast("date")
    return F.when(text.rlike(MONTH_TEXT), first_day)


def parse_local_timestamp(text: Column) -> Column:
    """Written local date and time with any zone suffix dropped.

    2024-07-01T00:30:00+01:00 stays 1 July 00:30 in any session time zone.
    Text of another shape, or an impossible day or time, gives NULL.
    """
    local = F.substring(text, 1, 19)
    return F.when(text.rlike(LOCAL_TIMESTAMP_TEXT), local.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """'true' or 'false' in any case to a boolean; anything else is NULL."""
    low = F.lower(text)
    return (F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_coordinates(lat_text: Column, lon_text: Column) -> tuple[Column, Column]:
    """Both coordinates as decimal(9,6) rounded half up, or both NULL.

    They are kept only when both are plain decimals, the latitude lies in
    [-90, 90] and the longitude in [-180, 180].
    """
    wide = "decimal(38,18)"
    lat_w, lon_w = lat_text.try_cast(wide), lon_text.try_cast(wide)
    ok = (lat_text.rlike(PLAIN_DECIMAL) & lon_text.rlike(PLAIN_DECIMAL)
          & lat_w.between(-90, 90) & lon_w.between(-180, 180))
    ok = F.coalesce(ok, F.lit(False))
    return (F.when(ok, lat_w.cast(COORD)), F.when(ok, lon_w.cast(COORD)))
