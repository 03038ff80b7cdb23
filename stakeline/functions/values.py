"""Column expressions for parsing raw text into keys, numbers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    upper,
    when,
)

from stakeline.functions.text import strip
from stakeline.home_health import HIGHEST_STAR, LOWEST_STAR

# Uppercased placeholders that source exports use for a missing identifier.
MISSING_IDENTIFIERS = ("", "NA", "NAN", "NONE")

_NUMBER_PATTERN = r"(?i)\A[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\z"
_US_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def clean_identifier(raw: Column | str, width: int = 6) -> Column:
    """Normalize a spreadsheet-formatted certification number: ``" 5120.0"`` becomes ``005120``.

    Trims, uppercases, removes one trailing ``.0`` and zero-pads to ``width``, after any leading
    sign. Longer values are never truncated. Only ``MISSING_IDENTIFIERS`` are converted to null.
    """
    raw = _as_text(raw)
    # Fast path: most values are already long enough and contain digits plus optional capitals.
    is_clean = raw.rlike(rf"\A(?=\D*+\d)[\dA-Z]{{{width},}}+\z")
    text = upper(strip(raw))
    return when(is_clean, raw).when(
        ~text.isin(*MISSING_IDENTIFIERS), _zero_fill(text, width)
    )


def parse_number(raw: Column | str) -> Column:
    """Parse a double, ignoring thousands separators; null for suppression markers and other text.

    The pattern rejects values that Spark's cast would accept (``3f``, ``0x1p3``, ``NaN``), since a
    single NaN would propagate to every maximum and mean computed from the column.
    """
    text = strip(replace(_as_text(raw), lit(","), lit("")))
    return when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


def parse_date(raw: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date; null for other formats and invalid dates."""
    iso_text = regexp_replace(strip(raw), _US_DATE_PATTERN, "$3-$1-$2")
    return regexp_substr(iso_text, lit(_ISO_DATE_PATTERN)).try_cast("date")


def load_time_literal(text: str | None) -> Column:
    """Build a literal for comparison with load timestamps, which have no time zone."""
    return lit(text).cast("timestamp_ntz")


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite: false for infinities and NaN, null for null input."""
    return F.abs(number) < float("inf")


def valid_star_or_null(column: str) -> Column:
    """Return the star rating if it is within the valid range, otherwise null."""
    return when(col(column).between(LOWEST_STAR, HIGHEST_STAR), col(column))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the inclusive bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def _zero_fill(text: Column, width: int) -> Column:
    """Drop a trailing ``.0``, then zero-pad by inserting ``width`` zeros and removing the excess.

    The expression references ``text`` only once. Branching on sign and length would duplicate it,
    making the scan's generated code too large for the JVM to compile.
    """
    padded = regexp_replace(text, r"(?s)\A([+-]?)(.*?)(?:\.0)?\z", f"$1{'0' * width}$2")
    zeros_pattern = f"0{{0,{width}}}"
    excess_pattern = rf"(?s)\A([+-]){zeros_pattern}(?=.{{{width - 1}}})|\A{zeros_pattern}(?=.{{{width}}})"
    return regexp_replace(padded, excess_pattern, "$1")


def _as_text(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("string")
