"""Parsing rules for raw trip text, as JVM-side column expressions.

Everything here compiles into Catalyst expressions, so it stays inside
whole-stage code generation and never calls into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.schema import CASH_CODE

# ASCII white space, spelled out so Java and RE2 regular expressions agree.
_WS = r"[ \t\n\x0B\f\r]"

# A number: optional white space, optional sign, ASCII digits with an optional
# point (or a point followed by digits), an optional exponent, optional white
# space. Anything else (nan, inf, 1_000, 1.5d, 0x1p3, non-ASCII digits) is not a
# number. A run of digits matches in one way only, so long ones take linear time.
NUMBER_PATTERN = rf"^{_WS}*[+-]?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$"

# The hour inside a whole pickup stamp: the first space, padding, a
# non-negative integer (or a signed zero), padding, then a colon, a space or
# the end of the text.
_PAD = r"[\t\n\x0B\f\r]"
PICKUP_HOUR_PATTERN = rf"^[^ ]* {_PAD}*(\+?[0-9]+|-0+){_PAD}*(?::| |$)"

PICKUP_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_count(value) -> Column:
    """Number of comma-separated fields of a line: its commas plus one.

    Counting commas avoids materialising the split array for lines that are
    about to be dropped; a blank line has one field.
    """
    v = _col(value)
    return (F.length(v) - F.length(F.replace(v, F.lit(","), F.lit("")))).cast("int") + F.lit(1)


def parse_number(text) -> Column:
    """Text to DOUBLE under the number rule, else NULL.

    Values that overflow to infinity (1e999) are not finite and give NULL.
    """
    t = _col(text)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    # The pattern admits no NaN, so only overflow can make d non-finite.
    # x % +inf is x for every finite x (exactly) and NaN for an infinity, and
    # nanvl turns that NaN into NULL: d is referenced once, which keeps the
    # expression, and the code generated for every predicate using it, small.
    return F.nanvl(d % F.lit(float("inf")), F.lit(None).cast("double"))


def pickup_hour(pickup_text) -> Column:
    """Hour of day cut from a pickup stamp's text, or NULL.

    Takes the text between the first space and the next one, then the part
    before its first colon. That must be an optionally signed integer that fits
    an INT and is not negative. The hour has no upper bound and no time zone
    applies, so the text alone decides.

    One anchored pattern does all of it (the token can hold no space, so its
    padding is other white space), and a negative value can only be a signed
    zero, so the pattern admits exactly the valid hours and the cast is the
    only other step.
    """
    core = F.regexp_extract(_col(pickup_text), PICKUP_HOUR_PATTERN, 1)
    return core.try_cast("int")


def pickup_date_text(pickup_text) -> Column:
    """The pickup stamp's text before its first space, verbatim."""
    return F.split_part(_col(pickup_text), F.lit(" "), F.lit(1))


def pickup_date(pickup_text) -> Column:
    """The date that a pickup stamp starts with, or NULL.

    It must be a real date written YYYY-MM-DD, and the text must end there or go on with
    a space or a capital T. What follows does not matter.
    """
    t = _col(pickup_text)
    return F.when(t.rlike(PICKUP_DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def is_cash(payment_type) -> Column:
    """True exactly when the payment text is the cash code; NULL counts as card."""
    return F.coalesce(_col(payment_type) == F.lit(CASH_CODE), F.lit(False))


def round_half_even_2(x) -> Column:
    """Round a DOUBLE to two decimals, halves to even, on its exact binary value.

    This is how Python's round(x, 2) behaves; Spark's round() and bround() work
    on the decimal text and differ on values such as 90.625 or 99.825. Java's
    number formatting rounds the exact value half-to-even. Only for values
    below one thousand in magnitude (no grouping separators), such as
    percentages.
    """
    c = _col(x)
    return F.when(c.isNotNull(), F.format_number(c, 2).cast("double"))
