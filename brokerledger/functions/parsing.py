"""Column expressions for reading text fields of the feeds.

Every feed arrives as text. These helpers turn text into typed values without
ever failing a job: a value that does not read cleanly becomes NULL, and the
callers decide whether that is a reject or simply a missing value. All of them
are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date of the live version of a versioned row and of an open interval end.
OPEN_END_DATE = "2200-01-01"
LIVE_REMOVED_AT = "2200-01-01 00:00:00"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col_(c).rlike("^[0-9]+$")


def ymd_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; anything else (or an impossible date) is NULL."""
    c = col_(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def digits_int(c: str | Column) -> Column:
    """Text made only of digits to an int; anything else is NULL."""
    c = col_(c)
    return F.when(digits_only(c), c.try_cast("int"))


def digits_long(c: str | Column) -> Column:
    c = col_(c)
    return F.when(digits_only(c), c.try_cast("bigint"))


def trimmed_int(c: str | Column) -> Column:
    """Digits after trimming blanks to an int; anything else is NULL."""
    return digits_int(F.trim(col_(c)))


def guarded_int(c: str | Column, type_name: str = "int") -> Column:
    """Guarded whole-number cast of the portfolio feeds.

    The value is read only when it holds exactly one run of digits and nothing
    else but spaces and signs, so ``' 12'`` and ``'-3'`` read while ``'1.000'``
    or ``'12a'`` are NULL.
    """
    c = col_(c)
    ok = (F.regexp_count(c, F.lit("[0-9]+")) == 1) & c.rlike("^[ +-]*[0-9]+[ +-]*$")
    return F.when(ok, F.regexp_replace(c, " ", "").try_cast(type_name))


def guarded_decimal(c: str | Column, precision: int = 30, scale: int = 3) -> Column:
    """Guarded decimal cast: one run of digits and commas, comma as decimal mark.

    ``' 000,50'`` reads 0.50 and ``'-3,5'`` reads -3.5; ``'1.000,50'`` is NULL
    because the point breaks the run.
    """
    c = col_(c)
    ok = (F.regexp_count(c, F.lit("[0-9,]+")) == 1) & c.rlike("^[ +-]*[0-9,]+[ +-]*$")
    text = F.translate(F.regexp_replace(c, " ", ""), ",", ".")
    return F.when(ok, text.try_cast(f"decimal({precision},{scale})"))


def guarded_date(c: str | Column) -> Column:
    """Guarded date cast: one run of digits read as ``yyyyMMdd``."""
    c = col_(c)
    ok = (F.regexp_count(c, F.lit("[0-9]+")) == 1) & c.rlike("^[ +-]*[0-9]+[ +-]*$")
    return F.when(ok, F.try_to_date(F.trim(c), "yyyyMMdd"))


def comma_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Amount text such as ``' 000001250,50'`` to a decimal after trimming.

    The comma is the decimal mark; text that still does not read is NULL.
    """
    return F.translate(F.trim(col_(c)), ",", ".").try_cast(f"decimal({precision},{scale})")


def signed_amount(c: str | Column) -> Column:
    """An 18-character signed amount of the commission feed.

    The first 17 characters are digits with two implied decimals; the 18th is
    ``0`` for a positive and ``p`` for a negative value. Any other sign
    character, or non-digits, give NULL.
    """
    c = col_(c)
    digits = F.substring(c, 1, 17)
    sign = F.substring(c, 18, 1)
    value = F.concat(F.substring(c, 1, 15), F.lit("."), F.substring(c, 16, 2)).try_cast(
        "decimal(18,3)"
    )
    ok = digits.rlike("^[0-9]{17}$")
    return (
        F.when(ok & (sign == "0"), value)
        .when(ok & (sign == "p"), -value)
        .otherwise(F.lit(None).cast("decimal(18,3)"))
    )


def is_blank(c: str | Column) -> Column:
    """NULL or only blanks."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def pad4(c: str | Column) -> Column:
    """Left-pad a broker code or sub-code with zeros to 4 characters."""
    return F.lpad(col_(c), 4, "0")


def month_last_day(yyyymm: str | Column) -> Column:
    """Last day of a ``yyyyMM`` month; NULL when the text is not a month."""
    c = col_(yyyymm)
    first = F.when(c.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))
    return F.last_day(first)


def month_first_day(yyyymm: str | Column) -> Column:
    c = col_(yyyymm)
    return F.when(c.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))


def file_date(batch_name: str | Column) -> Column:
    """Date of a feed file: the 8 digits after ``_PRD_`` in its name."""
    digits = F.regexp_extract(col_(batch_name), "_PRD_([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def is_live(removed_at: str | Column = "removed_at") -> Column:
    """Live version of a versioned dimension row."""
    return col_(removed_at) == F.lit(LIVE_REMOVED_AT).cast("timestamp")
