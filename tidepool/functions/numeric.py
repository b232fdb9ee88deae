"""Numeric column expressions: unit conversion and primality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(c: Column | str) -> Column:
    """``(f - 32) * 5 / 9`` in double precision; NULL stays NULL."""
    f = (F.col(c) if isinstance(c, str) else c).cast("double")
    return (f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


#: Enough bases for a Miller-Rabin test to be exact for every 64-bit number.
BASES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)
#: Enough below 4,759,123,141.
FEW_BASES = (2, 7, 61)
#: Up to here the square of a number is a 64-bit number, too.
SQUARE_FITS = 3_037_000_499


def _passes_all(value: Column, bases: tuple[int, ...], kind: str) -> Column:
    """Whether an odd value passes the Miller-Rabin test for each base, computed in type ``kind``.

    The powers are built from the value's highest binary digit on, so small values take few steps.
    """
    n, one = value.cast(kind), F.lit(1).cast(kind)
    digits = F.sequence(F.length(F.bin(value - 1)) - 1, F.lit(0), F.lit(-1))

    def passes(base: Column) -> Column:
        def step(state: Column, digit: Column) -> Column:
            x = state["x"]
            square = ((x * x) % n).cast(kind)
            grown = ((square * base) % n).cast(kind)
            return F.struct(
                F.when(F.getbit(value - 1, digit) == 1, grown).otherwise(square).alias("x"),
                # In a prime's field only 1 and -1 have the square 1.
                (state["ok"] & ((square != 1) | (x == 1) | (x == n - 1))).alias("ok"),
            )

        return F.aggregate(
            digits, F.struct(one.alias("x"), F.lit(True).alias("ok")), step,
            lambda state: state["ok"] & (state["x"] == 1),
        )

    return F.forall(F.array(*(F.lit(b).cast(kind) for b in bases)), passes)


def is_prime(c: Column | str) -> Column:
    """True when the integer value is prime (1, 0 and negatives are not); NULL stays NULL.

    Division by small primes settles most values. The others take a Miller-Rabin test with
    fixed bases, exact for 64 bits. The products of two remainders need up to 126 bits for the
    largest values, which 38 decimal digits just hold; most fit into plain integers.
    """
    value = (F.col(c) if isinstance(c, str) else c).cast("long")
    small = value.isin(*BASES, *FEW_BASES)
    divisible = F.lit(False)
    for p in BASES:
        divisible = divisible | (value % p == 0)
    return (
        F.when(value < 2, False).when(small, True).when(divisible, False)
        .when(value < 41 * 41, True)
        .when(value <= SQUARE_FITS, _passes_all(value, FEW_BASES, "long"))
        .when(value.isNotNull(), _passes_all(value, BASES, "decimal(38,0)"))
    )
