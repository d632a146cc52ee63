"""Column normalisers: typed values from the text that senders deliver.

Every function here takes and returns a ``Column`` and uses only built-in
expressions, so whole tables are typed inside whole-stage codegen with no
Python in the hot path. Parsing never goes through binary floating point:
numbers are read as decimals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from martforge.config import NULL_MARKER

# Words read as true and as false by normalize_bool, after trimming and lower-casing.
TRUE_WORDS = ["1", "t", "true", "yes", "y"]
FALSE_WORDS = ["0", "f", "false", "no", "n"]

# Day zero of spreadsheet day serials, and the largest serial magnitude accepted.
SERIAL_EPOCH = datetime(1899, 12, 30)
SERIAL_LIMIT = 100000

# Whole-text number grammars.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?$"
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_EIGHT_DIGITS = r"^\d{8}$"
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?$"
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
# Unicode white space at either end (Java regex; (?U) makes \s Unicode-aware).
_OUTER_SPACE = r"(?U)^\s+|\s+$"

_WIDE_DECIMAL = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: datetime) -> Column:
    """A timestamp_ntz literal with the given wall-clock value, whatever the session or process zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def strip_space(c) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def is_missing(c) -> Column:
    """True for null, '' or the null marker once surrounding white space is removed."""
    s = strip_space(c)
    return s.isNull() | (s == "") | (s == NULL_MARKER)


def is_plain_decimal(c) -> Column:
    """True for text that is a plain decimal number (optional minus, digits, optional fraction), trimmed."""
    return strip_space(c).rlike(_PLAIN_DECIMAL)


def parse_long(c) -> Column:
    """Text → bigint, truncating toward zero; null when it is not a number or does not fit 64 bits.

    A trailing '.0' and exponents are accepted ('12.0' → 12, '1e3' → 1000).
    The digits before the decimal point, moved by the exponent, are taken as
    written, so no digit of a long fraction can round them up.
    """
    s = strip_space(c)
    sign = F.regexp_extract(s, r"^([+-]?)", 1)
    digits = F.regexp_extract(s, r"^[+-]?(\d*)", 1)
    integer_part = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits)).try_cast("bigint")
    return F.when(s.rlike(_PLAIN_NUMBER), integer_part).when(s.rlike(_NUMBER), _with_exponent(s, sign, digits))


def _with_exponent(s: Column, sign: Column, digits: Column) -> Column:
    """The integer part of a number with an exponent; null when it does not fit 64 bits."""
    written = F.concat(digits, F.regexp_extract(s, r"\.(\d*)", 1))
    significant = F.regexp_replace(written, "^0+", "")
    exponent = F.regexp_extract(s, r"[eE]([+-]?\d+)$", 1)
    # A longer exponent than an int holds moves the point beyond any digit.
    moved = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -10**9).otherwise(10**9))
    point = F.length(digits) + moved.cast("bigint") - (F.length(written) - F.length(significant))
    shifted = F.substring(F.rpad(significant, 19, "0"), F.lit(1), point.cast("int"))
    return F.when((significant == "") | (point <= 0), F.lit(0).cast("bigint")) \
        .when(point <= 19, F.concat(sign, shifted).try_cast("bigint"))


def normalize_int(c, default: int | None = 0) -> Column:
    """Text id → bigint; null, '', the marker and junk become ``default`` (0 by default)."""
    parsed = parse_long(c)
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast("bigint"))


def normalize_bool_text(c) -> Column:
    """Text flag → boolean from the ten words; anything else is null."""
    s = F.lower(strip_space(c))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def normalize_bool_number(c) -> Column:
    """Numeric flag → boolean: true unless it truncates to 0; NaN and infinities are null."""
    x = _col(c).cast("double")
    finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(finite, F.abs(x) >= 1)


def normalize_bool(c, dtype=None) -> Column:
    """Boolean normaliser choosing the text or numeric rule by the column type."""
    if isinstance(dtype, BooleanType):
        return _col(c)
    if isinstance(dtype, NumericType):
        return normalize_bool_number(c)
    return normalize_bool_text(c)


def _serial_seconds(c) -> Column:
    """Seconds since the serial epoch, rounded to the microsecond; null beyond the limit."""
    serial = _col(c).try_cast(_WIDE_DECIMAL)
    seconds = F.round(serial * F.lit(86400), 6).cast("decimal(18,6)")
    return F.when(F.abs(serial) <= SERIAL_LIMIT, seconds)


def excel_serial_to_timestamp(c) -> Column:
    """Spreadsheet day serial (decimal or text) → timestamp_ntz.

    1899-12-30 plus the serial in days, the fraction being the time of day,
    rounded to the microsecond. Null when the magnitude exceeds 100000 days.
    """
    return wall_clock(SERIAL_EPOCH) + F.make_dt_interval(secs=_serial_seconds(c))


def _serial_whole_seconds(c) -> Column:
    whole = F.floor(_serial_seconds(c)).cast("decimal(18,6)")
    return wall_clock(SERIAL_EPOCH) + F.make_dt_interval(secs=whole)


def _yyyymmdd(s: Column) -> Column:
    text = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return text.try_cast("timestamp_ntz")


def _iso(s: Column) -> Column:
    day = F.regexp_extract(s, _ISO, 1)
    hm = F.regexp_extract(s, _ISO, 2)
    sec = F.regexp_extract(s, _ISO, 3)
    clock = F.when(hm == "", F.lit("00:00:00")).otherwise(
        F.concat(hm, F.when(sec == "", F.lit(":00")).otherwise(sec)))
    return F.concat_ws(" ", day, clock).try_cast("timestamp_ntz")


def _us_date(s: Column) -> Column:
    text = F.concat_ws("-", F.regexp_extract(s, _US_DATE, 3), F.regexp_extract(s, _US_DATE, 1),
                       F.regexp_extract(s, _US_DATE, 2))
    return text.try_cast("timestamp_ntz")


def normalize_timestamp(c, dtype=None) -> Column:
    """Mixed-format text time → wall-clock timestamp_ntz to the whole second.

    In order: a valid ``yyyyMMdd``; else a plain decimal number read as a day
    serial; else an ISO date or date-time (space or 'T', optional fraction and
    zone; the zone is dropped, keeping the written clock time); else
    ``MM/dd/yyyy``. Fractions of a second are truncated; anything else is null.
    Numeric input is a day serial; timestamps keep their wall-clock value.
    """
    if isinstance(dtype, NumericType):
        return _serial_whole_seconds(c)
    if dtype is not None and not isinstance(dtype, StringType):
        return truncate_to_second(_col(c).cast("timestamp_ntz"))
    s = strip_space(c)
    eight = F.when(s.rlike(_EIGHT_DIGITS), _yyyymmdd(s))
    serial = F.when(s.rlike(_PLAIN_DECIMAL), _serial_whole_seconds(s))
    iso = F.when(s.rlike(_ISO), _iso(s))
    us = F.when(s.rlike(_US_DATE), _us_date(s))
    return F.coalesce(eight, serial, iso, us)


def truncate_to_second(c) -> Column:
    """Drop fractional seconds of a timestamp_ntz without any time-zone shift."""
    ts = _col(c)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return ts - F.make_dt_interval(secs=(seconds - F.floor(seconds)).cast("decimal(8,6)"))


def normalize_decimal(c, dtype=None) -> Column:
    """Text amount → decimal(18,4), rounded half away from zero; junk and overflow are null."""
    if isinstance(dtype, NumericType):
        return _col(c).try_cast("decimal(18,4)")
    s = strip_space(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("decimal(18,4)"))


def null_from_marker(c) -> Column:
    """Interchange text → value: the exact marker '\\N' (and null) become null."""
    v = _col(c)
    return F.when(v.isNull() | (v == NULL_MARKER), F.lit(None).cast("string")).otherwise(v)


def null_to_marker(c) -> Column:
    """Value → interchange text: null becomes the marker, anything else is unchanged."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER))


def nan_to_null(c) -> Column:
    """Floating NaN → null, so it is loaded as a missing value."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def full_name(first, last) -> Column:
    """First name, a space and last name; a missing part counts as empty; outer white space stripped.

    Never null: two missing parts give ''.
    """
    joined = F.concat_ws(" ", F.coalesce(_col(first), F.lit("")), F.coalesce(_col(last), F.lit("")))
    return strip_space(joined)


def blank_as_empty(c) -> Column:
    """Comparison form: null read as ''."""
    return F.coalesce(_col(c), F.lit(""))


def blank_to_null(c) -> Column:
    """Stored form: '' stored as null. Only the empty string is blank; spaces are kept."""
    return F.nullif(_col(c), F.lit(""))


def date_key(c) -> Column:
    """Timestamp or date → integer yyyymmdd of its wall-clock day; null stays null."""
    ts = _col(c)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def iso_weekday(c) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + 1
