"""Scalar column expressions.

The feed is parsed with every leaf read as text (the JSON reader keeps a number as its literal text), and the
helpers below turn that text into typed values with the lenient rules of the loaded tables: an integer column
takes a number with zero fraction, a boolean column takes ``true`` or ``false``, and a timestamp column takes ISO
text honouring its offset. Anything else becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Plain integer text, optionally with a zero fraction such as "12.0".
_PLAIN_INTEGER = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"
# Scientific notation such as "1.2e1", taken only when the value is a whole number.
_SCIENTIFIC = r"^\s*[+-]?[0-9]*\.?[0-9]+[eE][+-]?[0-9]+\s*$"


def lenient_long(text: Column) -> Column:
    """Text of a JSON number (or numeric text) to bigint; null unless it is a whole number within 64 bits."""
    digits = F.regexp_extract(text, _PLAIN_INTEGER, 1)
    plain = F.when(digits != "", F.regexp_replace(digits, r"^\+", "").try_cast("bigint"))
    # 18 decimals keep any fraction a 64-bit whole number could hide; the double test catches fractions too
    # small even for that scale (such as 5e-37, which rounds to 0).
    sci = text.try_cast("decimal(38,18)")
    approx = text.try_cast("double")
    whole = (sci == F.floor(sci)) & (approx == F.floor(approx))
    scientific = F.when(text.rlike(_SCIENTIFIC) & whole, sci.try_cast("bigint"))
    return F.coalesce(plain, scientific)


def lenient_bool(text: Column) -> Column:
    """``true`` or ``false`` (the JSON literals) to boolean; anything else is null."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp, honouring an offset such as ``+02:00``; null when unparsable."""
    return text.try_cast("timestamp")


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone is.

    The instant is rebuilt as a zone-less timestamp from its epoch microseconds, so no session zone or
    daylight-saving rule is involved.
    """
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    rest = (micros - days.cast("bigint") * F.lit(MICROS_PER_DAY)).cast("decimal(20,0)") / F.lit(1_000_000)
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        days=days, secs=rest.cast("decimal(18,6)")
    )
    return F.date_format(wall, pattern)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down; calendar dates play no part."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def half_up_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two decimals with exact halves rounded up, in exact integer arithmetic.

    0.0 when ``whole`` is 0.
    """
    scaled = (F.lit(20000) * part + whole).cast("bigint")
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        F.floor(scaled / (F.lit(2) * whole)).cast("double") / F.lit(100.0)
    )


def is_blank_errors(errors_text: Column) -> Column:
    """True when the ``errors`` member, as compact JSON text, means "no error": absent, null, blank text, an empty
    list or an empty object."""
    blank = errors_text.rlike(r'^(null|\[\]|\{\}|"(\s|\\[tnrfb]|\\u00[01][0-9a-fA-F])*")$')
    return errors_text.isNull() | blank


def first_nonnull_key(*cols: Column) -> Column:
    """Sort key placing nulls first for each column in turn, for use inside min/max over structs."""
    parts = []
    for i, c in enumerate(cols):
        parts.append(c.isNotNull().alias(f"k{i}_set"))
        parts.append(c.alias(f"k{i}"))
    return F.struct(*parts)
