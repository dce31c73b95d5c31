"""Column expressions that turn raw export text into typed values.

Registry exports arrive as text: dates are day-first, identifiers carry
leading zeros, flags mix ``0``/``1`` with ``TRUE``/``F`` and missing values
may be null, empty, blank or ``"?"``.  Every function here returns a Spark
``Column`` built from built-in expressions, so the cleaning stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-first date: day, month and year separated by any run of non-digits.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})[^0-9]+([0-9]{1,2})[^0-9]+([0-9]{4}|[0-9]{2})$"

# A plain decimal number such as 15, 03, -3.5 or .5 (no exponent).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Two-digit years from this value upwards belong to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

# Spellings of a logical flag that are accepted besides numbers.
TRUE_WORDS = ["TRUE", "True", "true", "T"]
FALSE_WORDS = ["FALSE", "False", "false", "F"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; empty text and ``?`` become null."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when((t == "") | (t == "?"), F.lit(None).cast("string")).otherwise(t)


def parse_day_first(text: Column | str) -> Column:
    """Parse already-cleaned day-month-year text into a date; anything invalid is null.

    The text is rewritten to year/month/day, two-digit years get their
    century (69-99 mean 19xx, 00-68 mean 20xx) and a strict parse rejects
    impossible days such as 31/02.  Callers clean the text in an earlier
    projection so the (non-trivial) cleaning runs once per value.
    """
    t = _col(text)
    ymd = F.regexp_replace(t, DAY_FIRST_PATTERN, "$3/$2/$1")
    ymd = F.regexp_replace(ymd, r"^(69|[7-9][0-9])/", "19$1/")
    ymd = F.regexp_replace(ymd, r"^([0-5][0-9]|6[0-8])/", "20$1/")
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(ymd, "yyyy/M/d"))


def day_first_date(c: Column | str) -> Column:
    """Parse raw day-month-year text into a date (cleaning included); invalid is null."""
    return parse_day_first(clean_text(c))


def is_missing_text(c: Column | str) -> Column:
    """True where the raw text counts as missing (null, blank, empty or ``?``)."""
    return clean_text(c).isNull()


def flag_to_bool(c: Column | str) -> Column:
    """Read a logical flag: numbers are true when non-zero, words by spelling."""
    t = clean_text(c)
    num = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return (
        F.when(num.isNotNull(), num != 0)
        .when(t.isin(TRUE_WORDS), F.lit(True))
        .when(t.isin(FALSE_WORDS), F.lit(False))
    )


def digits_identifier(c: Column | str) -> Column:
    """Keep identifiers made only of digits, without leading zeros ('000' gives '0')."""
    t = clean_text(c)
    return F.when(t.rlike(r"^[0-9]+$"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


def truncated_int(c: Column | str, kind: str = "int") -> Column:
    """Decimal text truncated toward zero as a whole number; other text is null.

    The fraction is cut off as text, however long it is, so nothing is rounded.
    """
    t = clean_text(c)
    whole = F.regexp_replace(t, r"^(?<sign>[+-]?)(?<digits>[0-9]*).*$", "${sign}0${digits}")
    return F.when(t.rlike(DECIMAL_PATTERN), whole.try_cast(kind))


# Disease course codes of the diagnosis export and the course each one names.
COURSE_CODES = {1: "RR", 2: "RR", 3: "SP-NR", 4: "SP-R", 5: "PP-NR", 6: "PP-R", 7: "PP-R"}

# Detailed courses collapsed to the three phases used by the cohort.
COURSE_PHASES = {"RR": "RR", "SP-R": "SP", "SP-NR": "SP", "PP-R": "PP", "PP-NR": "PP"}


def disease_course(c: Column | str) -> Column:
    """Recode a numeric course code to its detailed name; other values are null."""
    t = clean_text(c)
    num = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    out = None
    for code, name in COURSE_CODES.items():
        out = (F.when if out is None else out.when)(num == code, F.lit(name))
    return out


def course_phase(c: Column | str) -> Column:
    """Collapse a detailed course to RR, SP or PP; anything else is null."""
    col = _col(c)
    out = None
    for name, phase in COURSE_PHASES.items():
        out = (F.when if out is None else out.when)(col == name, F.lit(phase))
    return out
