"""Column expressions that clean the export's text, numbers and dates.

Everything here is a built-in Spark expression, so a whole staging projection stays inside
one whole-stage-codegen span; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain signed decimal, optionally in exponent form, after commas are removed.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Number text without an exponent that has no fraction but zeros.
WHOLE_PATTERN = r"^[+-]?[0-9]*([.]0*)?\z"
# Day and month of one or two digits and a four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "d/M/yyyy"

# Wide enough for any bigint with room to test for a fractional part.
_WIDE_DECIMAL = "decimal(38,18)"


def as_text(col: Column, source_type: T.DataType | str) -> Column:
    """The value as text; a float becomes its shortest decimal text (12.0 -> '12.0')."""
    is_string = source_type == "string" or isinstance(source_type, T.StringType)
    return col if is_string else col.cast("string")


def clean_text(col: Column, upper: bool = False) -> Column:
    """Trim spaces at both ends (tabs stay), optionally upper-case, blank to NULL."""
    trimmed = F.trim(col)
    if upper:
        trimmed = F.upper(trimmed)
    return F.nullif(trimmed, F.lit(""))


def number_text(text: Column) -> Column:
    """Trimmed number text with every comma removed: ' 1,234.50 ' -> '1234.50'."""
    return F.replace(F.trim(text), F.lit(","), F.lit(""))


def parse_number(text: Column, target: str) -> Column:
    """Read number text as `target` (a decimal, int or bigint type name).

    Decimals round half away from zero to their scale. Integers must be whole: '12.0'
    gives 12 and '1.5' gives NULL. Junk, NaN, blanks and overflow give NULL.
    """
    cleaned = number_text(text)
    if target.startswith("decimal"):
        # The cast reads what NUMBER_PATTERN allows, and also digits of other scripts and control characters at the ends.
        ascii_only = F.char_length(cleaned) == F.octet_length(cleaned)
        return F.when(ascii_only & (cleaned >= "!") & (F.substring(cleaned, -1, 1) >= "!"), cleaned.try_cast(target))
    valid = cleaned.rlike(NUMBER_PATTERN)
    wide = cleaned.try_cast(_WIDE_DECIMAL)
    # With an exponent, a fraction can be too small for the decimal but not for a double.
    scaled = cleaned.rlike("[eE]") & (wide.cast("double") == cleaned.try_cast("double"))
    whole = (wide == F.floor(wide)) & (cleaned.rlike(WHOLE_PATTERN) | scaled)
    return F.when(valid & whole, wide.try_cast(target))


def parse_float(value: Column, target: str) -> Column:
    """Read a float as `target` through its shortest decimal text, see `parse_number`.

    Whole numbers below 2^24, which floats hold exactly, are cast without going through text.
    """
    text, whole = value.cast("string"), value.try_cast("int")
    # The text of a float has nothing to clean.
    read = text.try_cast(target) if target.startswith("decimal") else parse_number(text, target)
    return F.when((F.abs(value) < 2**24) & (value == whole), whole.try_cast(target)).otherwise(read)


def parse_date(text: Column) -> Column:
    """Trimmed day/month/four-digit-year text as a date; anything else is NULL.

    One- or two-digit day and month are accepted (8/5/2025 and 08/05/2025); an
    impossible day such as 31/06/2025 is NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DATE_PATTERN), F.try_to_date(trimmed, DATE_FORMAT))


def strict(value: Column, raw: Column, what: str) -> Column:
    """Raise on a present, non-blank raw value that failed to clean; pass the value otherwise."""
    present = raw.isNotNull() & (F.trim(raw) != "")
    return F.when(present & value.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), raw))).otherwise(
        value
    )
