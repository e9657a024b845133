"""The standard normal quantile function (inverse CDF), which Spark lacks."""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.functions.numeric import double_sql

# Probabilities are clipped this far from 0 and 1, bounding scores to about 5.2 standard deviations.
PROBABILITY_CLIP = 1e-7

# Values within this tolerance of a feature's minimum or maximum get probability 0 or 1.
EDGE_TOLERANCE = 1e-7

# Constants from Wichura, "Algorithm AS 241", Applied Statistics 37 (1988), followed by the
# numerator and denominator coefficients of each rational approximation, constant term first. The
# paper's far-tail region is outside the clipped range and is not needed.
_CENTRE_THRESHOLD = 0.425
_CENTRE_SHIFT = 0.180625
_TAIL_SHIFT = 1.6
_CENTRE_COEFFICIENTS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        0.241780725177450611770,
        0.0227238449892691845833,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        0.689767334985100004550,
        0.148103976427480074590,
        0.0151986665636164571966,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)


def with_normal_score(df: DataFrame, prob_col: str, output_col: str) -> DataFrame:
    """Add the standard normal quantile of a clipped probability column.

    The polynomial argument is stored in a temporary column so it is computed only once per row.
    """
    offset = f"({prob_col} - 0.5D)"
    is_central = f"abs({offset}) <= {_CENTRE_THRESHOLD}D"
    tail_mass = (
        f"greatest(least({prob_col}, 1 - {prob_col}), {double_sql(PROBABILITY_CLIP)})"
    )
    argument_sql = f"""IF({is_central},
        {_CENTRE_SHIFT}D - {offset} * {offset}, sqrt(-ln({tail_mass})) - {_TAIL_SHIFT}D)"""
    centre, tail = (
        " / ".join(
            _polynomial_sql(coefficients, "argument") for coefficients in polynomials
        )
        for polynomials in (_CENTRE_COEFFICIENTS, _TAIL_COEFFICIENTS)
    )
    return (
        df.withColumn("argument", F.expr(argument_sql))
        .withColumn(
            output_col,
            F.expr(f"IF({is_central}, {offset} * {centre}, sign{offset} * {tail})"),
        )
        .drop("argument")
    )


def make_normal_score_function() -> Callable[[np.ndarray], np.ndarray]:
    """Return a NumPy normal quantile function, as a closure so executors don't need the package."""

    def eval_rational(
        polynomials: Sequence[Sequence[float]], x: np.ndarray
    ) -> np.ndarray:
        return polyval(x, polynomials[0]) / polyval(x, polynomials[1])

    def normal_score(probability: np.ndarray) -> np.ndarray:
        offset = probability - 0.5
        tail_mass = np.maximum(
            np.minimum(probability, 1 - probability), PROBABILITY_CLIP
        )
        return np.where(
            np.abs(offset) <= _CENTRE_THRESHOLD,
            offset * eval_rational(_CENTRE_COEFFICIENTS, _CENTRE_SHIFT - offset**2),
            np.sign(offset)
            * eval_rational(
                _TAIL_COEFFICIENTS, np.sqrt(-np.log(tail_mass)) - _TAIL_SHIFT
            ),
        )

    return normal_score


def _polynomial_sql(coefficients: Sequence[float], argument: str) -> str:
    constant, *higher_order = coefficients
    if not higher_order:
        return double_sql(constant)
    return f"({double_sql(constant)} + {argument} * {_polynomial_sql(higher_order, argument)})"
