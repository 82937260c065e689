"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A-Z, for lower-casing ASCII letters alone.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though ``use`` names it in a lambda or many times."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    """Sum of an array; 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def totals_before(numbers: Column, block: int = 64) -> Column:
    """For every element of an array the sum of those before it.

    Whole blocks are summed first, so that long arrays don't cost the square of their length.
    """
    def within(all_numbers: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(all_numbers) / block).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(all_numbers, b * block + 1, block)))
        firsts = let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, 1, b))))
        return let(firsts, lambda f: F.transform(all_numbers, lambda _, i: F.get(f, F.floor(i / block).cast("int"))
                   + total(F.slice(all_numbers, F.floor(i / block).cast("int") * block + 1, i % block))))

    return F.when(F.size(numbers) == 0, F.array().cast("array<bigint>")).otherwise(let(numbers, within))
