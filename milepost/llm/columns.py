"""Column expressions for text and arrays that run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression each time a lambda references it, and the optimizer may inline a named
    column into a lambda. For the words of a long text, that would take quadratic time.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, char_class: str) -> Column:
    """Extract all runs of the regex character class `char_class`. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{char_class}+"), 0)


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join key. Null text is treated as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def index_range(count: Column) -> Column:
    """Return the array `0, 1, ..., count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply `combine(start, elements)` to each sliding window of `width` values. Bind `values` with `let` first."""
    starts = index_range(F.size(values) - (width - 1))
    return F.transform(
        starts,
        lambda start: combine(
            start, [values[start + offset] for offset in range(width)]
        ),
    )


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0. Intended for short arrays."""
    zero = F.array(F.lit(0)).cast("array<long>")
    return F.aggregate(
        values, zero, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )
