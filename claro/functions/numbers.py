"""Numbers written as text: Brazilian (``1.234,56``) or plain (``1234.56``) notation, and number formatting.

A stored base keeps every value as text, so a number is a parse, not a type. :func:`num` is the single rule used by
every sum, profile and reject count; it is a chain of anchored regular expressions and ``try_cast`` and never
raises, so it runs inside generated code with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claro.functions.text import _column, trim_ws

# Thousands with dots and an optional comma decimal part: 1.234, 1.234.567,89, -1.234,5.
BR_THOUSANDS = r"\A-?\d{1,3}(\.\d{3})+(,\d+)?\z"
# Comma decimal without thousands: 10,5, -0,25.
BR_DECIMAL = r"\A-?\d+,\d+\z"
# Plain decimal or exponent notation with optional single underscores between digits: 1_000, .5, 5., 1e3, +5.
PLAIN = r"\A[+-]?((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?\z"


def finite(x: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def num(c: Column | str) -> Column:
    """Read Brazilian or plain number text as a double; anything else, overflow, NaN and infinity give null.

    The text is trimmed of Unicode white space first. ``1.234`` reads as 1234 (thousands) while ``12.34`` reads as
    12.34; ``1,234.56``, ``R$ 10``, ``10%``, ``1d`` and ``0x10`` are not numbers. Digits are ASCII only.
    """
    t = trim_ws(c)
    canonical = (
        F.when(t.rlike(BR_THOUSANDS), F.translate(t, ",.", "."))
        .when(t.rlike(BR_DECIMAL), F.translate(t, ",", "."))
        .when(t.rlike(PLAIN), F.translate(t, "_", ""))
    )
    return finite(canonical.try_cast("double"))


def is_reject(c: Column | str) -> Column:
    """A filled value that is not a number: not null, not the empty string, and :func:`num` gives null.

    White space only counts as a reject, as do ``nan``, ``inf`` and ``1e400``.
    """
    v = _column(c)
    return v.isNotNull() & (v != "") & num(v).isNull()


def clean_number(x: Column) -> Column:
    """Numeric twin of :func:`clean_number_text`: the value rounded to 6 decimals (integral values unchanged)."""
    return F.when(F.floor(x) == x, x).otherwise(F.round(x, 6))


_SCALE = 2.0**62  # the fraction of a double of magnitude >= 2**-10 is an integer multiple of 2**-62


def _rounded_parts(x: Column, digits: int) -> tuple[Column, Column]:
    """(integer part, fraction in units of 10**-digits) of |x| rounded from its exact binary value, ties to even.

    ``frac * 2**62`` is an exact integer for every |x| >= 2**-10 (smaller values are far below the rounding point for
    the digits used here); the units and the remainder come from exact decimal integer arithmetic, so no shortest-text
    rounding of the double intervenes. The integer part is exact below 2**63.
    """
    a = F.abs(x)
    whole = F.floor(a)
    k = ((a - whole) * F.lit(_SCALE)).cast("bigint").cast("decimal(38,0)") * F.lit(10**digits).cast("decimal(38,0)")
    scale = F.lit(2**62).cast("decimal(38,0)")
    rem = k % scale
    units = ((k - rem) / scale).cast("bigint")
    half = F.lit(2**61).cast("decimal(38,0)")
    units = units + F.when(rem > half, 1).when(rem == half, units % 2).otherwise(0)
    carry = F.floor(units / F.lit(10**digits))
    return (whole + carry).cast("decimal(38,0)"), units % F.lit(10**digits)


def clean_number_text(x: Column) -> Column:
    """Text of a sum: integer digits when integral, otherwise rounded to 6 decimals without trailing zeros."""
    whole, micros = _rounded_parts(x, 6)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    integral = F.when(F.abs(x) < F.lit(9.2e18), x.cast("bigint").cast("string")).otherwise(F.format_string("%.0f", x))
    decimal = F.concat(sign, whole.cast("string"), F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), fraction)))
    return F.when(x.isNull(), F.lit(None)).when(F.floor(x) == x, integral).otherwise(decimal)


def format_br(x: Column) -> Column:
    """Brazilian notation with 2 decimals: ``2.500``, ``2.704,75``; a trailing ``,00`` is dropped.

    Rounded from the exact binary value of the double (as Python's ``format`` does), not from its shortest text.
    """
    whole, cents = _rounded_parts(x, 2)
    digits = F.translate(F.format_number(whole, 0), ",", ".")
    text = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        digits,
        F.when(cents == 0, F.lit("")).otherwise(F.concat(F.lit(","), F.lpad(cents.cast("string"), 2, "0"))),
    )
    return F.when(x.isNotNull(), text)
