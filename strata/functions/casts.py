"""Column expressions that turn landed text into typed values.

Every function here maps a string Column to a typed Column and stays inside
Spark's expression engine (no Python per row).  Bad text never raises: it
becomes NULL, whatever ``spark.sql.ansi.enabled`` says, because each cast is a
``try_cast`` behind a shape check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
)

# Shapes of landed text, anchored with \z so that a trailing newline never
# matches.  These are the type-inference rules, in priority order.
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+([.,][0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
OFFSET_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+[+-][0-9]{2}:[0-9]{2}\z"
)

# Shapes accepted by the value casts (wider than the inference rules).
SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
LOCAL_TIMESTAMP_MICROS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
ISO_TIMESTAMP_ANY_OFFSET = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)?\z"
)
HAS_OFFSET = r"([+-][0-9]{2}:[0-9]{2}|Z)\z"
# Integer text: optional white space, an optional sign, digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"

MONEY_TYPE = "decimal(30,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint(c: Column | str) -> Column:
    """Integer text to bigint: surrounding white space, leading zeros and a
    sign are allowed; anything else, or a value outside 64 bits, is NULL.
    The shape check runs first, so free text never reaches the cast."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_money(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Money text to a fixed-point decimal.  A comma is read as the decimal
    point; the value is rounded half up; text that is not one signed decimal
    number (such as ``1.234,56``) or that overflows is NULL."""
    dotted = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(dotted.rlike(SIGNED_DECIMAL), dotted.try_cast(data_type))


def to_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates and other layouts are NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def to_local_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text read as UTC, whatever the session
    time zone is; the fraction is kept to the microsecond."""
    c = _col(c)
    return F.when(
        c.rlike(LOCAL_TIMESTAMP_MICROS), F.concat(c, F.lit("Z")).try_cast("timestamp")
    )


def to_iso_instant(c: Column | str) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff][offset]`` text to an instant.  The
    offset (``+HH:mm``, ``-HH:mm`` or ``Z``) is applied; text without one is
    read as UTC."""
    c = _col(c)
    zoned = F.when(c.rlike(HAS_OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIMESTAMP_ANY_OFFSET), zoned.try_cast("timestamp"))


def to_inferred(c: Column | str, data_type: str) -> Column:
    """Cast landed text to a type chosen by :mod:`strata.operators.typing`."""
    c = _col(c)
    if data_type == "bigint":
        return to_bigint(c)
    if data_type.startswith("decimal"):
        return to_money(c, data_type)
    if data_type == "date":
        return to_date(c)
    if data_type == "timestamp":
        # Either a local date-time or an ISO instant with an offset; try_cast
        # accepts both layouts and applies the offset, local text reads as UTC.
        zoned = F.when(c.rlike(HAS_OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
        return zoned.try_cast("timestamp")
    return c


def to_declared(c: Column | str, data_type: str) -> Column:
    """Cast landed text to a type that was declared for its column.  Times are
    ISO instants; text of any other shape is NULL."""
    return to_iso_instant(c) if data_type == "timestamp" else to_inferred(c, data_type)


def int_key(c: Column | str, data_type: DataType | None = None) -> Column:
    """The integer a key column denotes, for matching keys across tables
    whatever type each side was given: text goes through :func:`to_bigint`,
    integral columns are widened, integral decimals are narrowed, and
    everything else is NULL (never matches)."""
    c = _col(c)
    if data_type is None or isinstance(data_type, StringType):
        return to_bigint(c)
    if isinstance(data_type, IntegralType):
        return c.cast("bigint")
    if isinstance(data_type, DecimalType):
        return F.when(c == F.floor(c), c.try_cast("bigint"))
    return F.lit(None).cast("bigint")


def utc_hour(c: Column | str) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(hour)) * F.lit(hour))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86_400)).cast("int"))
