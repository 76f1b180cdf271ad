"""Column expressions for cleaning exported text and parsing numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (those Python's str.strip removes):
# ASCII controls and space, next line, no-break space, ogham space, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def trim_unicode(col: Column) -> Column:
    """Strip surrounding white space of every kind (``trim`` only strips spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_region(col: Column) -> Column:
    """Region text without any digit and without surrounding white space."""
    return trim_unicode(F.translate(col, "0123456789", ""))


def clean_city(col: Column) -> Column:
    """City name trimmed and upper-cased with Unicode rules; inner spaces are kept."""
    return F.upper(trim_unicode(col))


def parse_decimal_comma(col: Column) -> Column:
    """Number written with a decimal comma, else NULL.

    The text is trimmed and every comma becomes a dot; only a plain decimal
    (optional sign, digits, optional fraction) is accepted, so ``<0,5``, ``,5``,
    ``1.234,5``, ``nan`` and words are NULL.
    """
    text = F.translate(trim_unicode(col), ",", ".")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


# Day-first dates: d/M/yyyy or d-M-yyyy, optionally followed by a time that is dropped.
_DATE_TEXT = r"^([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def parse_day_first_date(col: Column) -> Column:
    """Date of a day-first text, NULL for impossible dates and any other text.

    One pattern check, then the date part (before any time) with dashes made
    slashes is parsed strictly; no regex extraction per field.
    """
    day_part = F.substring_index(F.translate(col, "-", "/"), " ", 1)
    return F.when(col.rlike(_DATE_TEXT), F.try_to_date(day_part, "d/M/yyyy"))


_TIMESTAMP_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$"


def parse_day_first_timestamp(col: Column) -> Column:
    """Naive timestamp of ``d/M/yyyy H:mm:ss`` text; a missing time part gives NULL.

    The date is put in front of the time as year, month and day, which is read without a time
    zone, so hours that a zone skips stay as written.
    """
    day = F.try_to_date(F.substring_index(col, " ", 1), "d/M/yyyy").cast("string")
    text = F.concat(day, F.lit(" "), F.substring_index(col, " ", -1))
    return F.when(col.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates skip it."""
    return F.nanvl(col, F.lit(None).cast("double"))
