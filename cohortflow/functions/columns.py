"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one write interval of the store and of one live micro-batch.
BATCH_MICROS = 5_000_000
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

# The five optional action attributes, in the order the tracker sends them.
ACTION_FIELDS = ["category", "action", "label", "property", "value"]
# The seven text fields of an action, in the order rules and documents see them.
ACTION_STRUCT_FIELDS = ["user_id", "category", "action", "label", "property", "value", "tstamp"]
# History columns: the key, the five attributes, and the write's version.
HISTORY_COLUMNS = ["user_id", "tstamp", *ACTION_FIELDS, "batch_id", "seq"]

# A collector time the replay by event time accepts: date, 'T', time, an
# optional fraction of 1 to 6 digits and 'Z'.
STRICT_TSTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"

# A value that reads as a decimal number: optional '-', digits, optional
# fraction, optional exponent.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    return F.is_valid_utf8(binary.cast("string"))


def batch_id_of(ts: Column) -> Column:
    """The 5-second interval of a timestamp: floor(epoch micros / 5,000,000)."""
    return F.floor(F.unix_micros(ts) / F.lit(BATCH_MICROS)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS)
    return F.timestamp_micros(micros.cast("bigint"))


def strict_event_date(tstamp: Column) -> Column:
    """UTC date of a collector time in the strict ISO form, else NULL.

    The text must match :data:`STRICT_TSTAMP` and name a real calendar time
    (no 30 February, no second 60).
    """
    head = F.substring(tstamp, 1, 19)
    parsed = F.try_to_timestamp(head, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return F.when(tstamp.rlike(STRICT_TSTAMP) & parsed.isNotNull(), F.to_date(F.substring(tstamp, 1, 10)))


def reads_as_number(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def decimal_at_least(text: Column, bound: float) -> Column:
    """True when ``text`` reads as a decimal number that is at least ``bound``.

    The comparison is done in DOUBLE after a strict syntax check, so exponent
    forms work and text such as 'N/A' or ' 5' is simply false, never NULL.
    """
    num = text.try_cast("double")
    # DOUBLE rounding only matters right at the bound; there a wide DECIMAL
    # decides exactly.
    near = F.abs(num - F.lit(bound)) <= F.lit(1e-6 * max(1.0, abs(bound)))
    exact = text.try_cast("decimal(38,30)") >= F.lit(bound).cast("decimal(38,30)")
    cmp = F.when(near, F.coalesce(exact, num >= F.lit(bound))).otherwise(num >= F.lit(bound))
    return F.coalesce(reads_as_number(text) & cmp, F.lit(False))
