"""Exact summation of doubles, unaffected by row order, grouping or cancellation.

Each finite double is split into integer digit columns, which Spark sums without rounding.
The digits cover 2**-72 up to the largest double; lower-order bits are rounded off each value.
Each digit column has enough headroom to sum 2**39 values without overflow.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from spend_outcomes.functions.numeric import double_sql

_DIGIT_BITS = 24
_EXPONENTS = range(-3 * _DIGIT_BITS, sys.float_info.max_exp, _DIGIT_BITS)
_UNITS = {f"digit_{index}": 2.0**exponent for index, exponent in enumerate(_EXPONENTS)}

# Digits are recombined at this scale so the mean is computable even if the sum overflows a double.
_SCALE = 2.0**-64

DIGITS_SCHEMA = ", ".join(f"{name} bigint" for name in _UNITS)


def split_into_digits(expr: str) -> list[Column]:
    """Split the value of a SQL expression into digit columns; a digit may be negative."""

    def digit_sql(unit: float) -> str:
        base = 2**_DIGIT_BITS
        quotient, carry = (
            f"rint(({expr}) / {double_sql(scale)})" for scale in (unit, unit * base)
        )
        # Values at or above this limit have no significant bits in this digit.
        limit = double_sql(unit * base * 2**sys.float_info.mant_dig)
        return f"IF(abs({expr}) < {limit}, bigint({quotient} - {base} * {carry}), 0L)"

    return [F.expr(f"{digit_sql(unit)} AS {name}") for name, unit in _UNITS.items()]


def sum_digits() -> list[Column]:
    """Return a sum aggregate for each digit column."""
    return [F.expr(f"sum({name}) AS {name}") for name in _UNITS]


def digits_to_double(divisor: str = "1") -> Column:
    """Recombine the digit columns, divide by a SQL expression and clamp to a finite double.

    The most significant digits are added first, so cancellation happens before any rounding.
    """
    terms = (
        f"{name} * {double_sql(_UNITS[name] * _SCALE)}" for name in reversed(_UNITS)
    )
    value = f"({' + '.join(terms)}) / {divisor} / {double_sql(_SCALE)}"
    max_double = double_sql(sys.float_info.max)
    return F.expr(f"greatest(-{max_double}, least({max_double}, {value}))")
