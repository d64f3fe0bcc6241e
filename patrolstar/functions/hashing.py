"""Repeatable record fingerprints.

A record's fingerprint is the lower-case hex MD5 of its values written as
text and joined with the unit separator U+001F.  Timestamps are written as
yyyy-MM-dd HH:mm:ss, decimals with their six places, booleans as true or
false, and NULL as empty text.  Spark and DuckDB produce the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT_SEPARATOR = "\x1f"


def text_of(col: Column, data_type: T.DataType) -> Column:
    """A value written as fingerprint text; NULL becomes ''."""
    if isinstance(data_type, T.TimestampNTZType):
        # Formatting would go through the session's time zone.
        text = F.substring(col.cast("string"), 1, 19)
    elif isinstance(data_type, T.TimestampType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def pack_hex(rows: DataFrame, column: str) -> DataFrame:
    """`rows` with the leading hex digits of a text column held as bytes, which
    halves what an identifier takes when rows are moved.  Any text survives;
    `unpack_hex` restores it."""
    digits = F.regexp_extract(column, "^(?:[0-9a-f]{2})*+", 0)
    return rows.withColumn("__digits", digits).withColumns({
        "__bytes": F.unhex("__digits"),
        "__rest": F.substring(F.col(column), F.length("__digits") + 1, F.length(column)),
    }).drop(column, "__digits")


def unpack_hex(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, F.concat(F.lower(F.hex("__bytes")), "__rest")).drop("__bytes", "__rest")


def record_hash(df_schema: T.StructType, columns: list[str]) -> Column:
    """MD5 fingerprint of `columns` in the given order."""
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = [text_of(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat_ws(UNIT_SEPARATOR, *parts))
