"""Column expressions that turn message text into typed values.

Every cast here is a ``try_cast`` or guarded by a pattern, so bad text gives
NULL instead of an error whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.columns import MESSAGE_FIELDS

# Declared schema of a trip message: the eight fields, all text.
MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])
# What follows a message in the text that is read: its checksum under this name.
_AFTER = "after"
_READ_SCHEMA = T.ArrayType(T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(_AFTER, T.StringType())]))

# Decimal text with optional sign and exponent, or the special float words
# Spark reads (NaN, Inf, Infinity), surrounded by optional white space.
_FLOAT_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$"
# Integer text with optional sign and surrounding white space.
_INT_TEXT = r"^\s*([+-]?\d+)\s*$"
# Integer text whose fraction, if any, is dropped.
_INT_WITH_FRACTION_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# A date, or a date and time with an optional fraction.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def payload_text(value: Column) -> Column:
    """The message bytes as UTF-8 text."""
    return value.cast("string")


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one complete JSON object.

    ``parsed`` is ``parse_payload(text)``.  NULL, empty text, truncated objects,
    arrays, bare words, single quotes and an object followed by more text are not;
    white space around the object is allowed.
    """
    return text.isNotNull() & parsed.isNotNull()


def parse_payload(text: Column) -> Column:
    """Parse message text into a struct of the eight text fields, or NULL.

    Keys match case-sensitively, other keys are ignored, JSON null gives
    NULL and an empty string stays empty.  The reader ignores what follows a
    complete value, so the text is read as the first of two elements: only if the
    second one is the text's own checksum was the text one object and no more.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    checksum = F.crc32(text.cast("binary")).cast("string")
    followed = F.concat(F.lit("["), text, F.lit(f'\n,{{"{_AFTER}":"'), checksum, F.lit('"}]'))
    elements = F.from_json(followed, _READ_SCHEMA, options)
    # The filter names the parse once, so that it runs once.
    whole = F.filter(F.array(elements), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))[_AFTER] == checksum))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def text_to_float(text: Column) -> Column:
    """Text as a 32-bit float: white space ignored, exponents and NaN kept.

    The text is rounded to 32 bits directly, so ``99.999999`` becomes 100.
    """
    return F.when(text.rlike(_FLOAT_TEXT), text.try_cast("float"))


def text_to_double(text: Column) -> Column:
    """Text as a double, NULL for anything that is not a number."""
    return F.when(text.rlike(_FLOAT_TEXT), text.try_cast("double"))


def text_to_timestamp(text: Column) -> Column:
    """Text as a naive timestamp (``yyyy-MM-dd HH:mm:ss``, a date alone or
    fractional seconds also parse); other text gives NULL."""
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def text_to_int(text: Column) -> Column:
    """Integer text (optional sign, white space ignored) as an int, else NULL."""
    return F.regexp_extract(text, _INT_TEXT, 1).try_cast("int")


def text_to_zone_id(text: Column) -> Column:
    """Zone id text as an int with any fraction dropped (``7.0`` is 7)."""
    return F.regexp_extract(text, _INT_WITH_FRACTION_TEXT, 1).try_cast("int")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a naive timestamp; no time zone applies."""
    return (ts - F.lit(_EPOCH_TEXT).cast("timestamp_ntz")).cast("long")


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds from pickup to dropoff divided by 60; may be negative."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(60.0)
