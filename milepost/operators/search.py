"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, name: str, sorted_array: Column, value: Column, max_size: int
) -> DataFrame:
    """Add column `name` with the number of elements <= `value` in `sorted_array` (ascending, at most `max_size` long).

    Each search step is a separate projection, so the search stays in generated code and never copies the array.
    """
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        next_rank = F.col(name) + 2**bit
        df = df.withColumn(
            name,
            F.when(F.get(sorted_array, next_rank - 1) <= value, next_rank).otherwise(
                F.col(name)
            ),
        )
    # The generator blocks predicate pushdown, which would otherwise inline every search step into the next.
    return df.withColumn(name, F.explode(F.array(name)))
