"""Strict parsing and validation of report lines.

A line is valid if its first eight comma-separated fields are 32-bit integers: an optional sign and
ASCII digits, without padding or quotes. Extra fields are ignored. Spark's CSV reader cannot
enforce this: it accepts quotes and empty fields, and prunes columns that a query does not use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import all_of
from milepost.schema import REPORT_FIELDS

_INTEGER = "[+-]?[0-9]++"
_PLAIN_INTEGER = r"\d{1,9}"


def split_fields(line: Column) -> Column:
    """Split a line into its first eight fields, followed by any remainder as a single element."""
    return F.split(line, ",", len(REPORT_FIELDS) + 1)


def cast_fields(fields: Column) -> list[Column]:
    """Cast the `split_fields` output of a valid line to eight named integer columns."""
    return [
        F.get(fields, index).try_cast("int").alias(name)
        for index, name in enumerate(REPORT_FIELDS)
    ]


def is_valid(line: Column) -> Column:
    """Check whether the line is a valid report. Nine digits always fit in 32 bits, so most need one regex match."""
    in_range = all_of(value.isNotNull() for value in cast_fields(split_fields(line)))
    return (
        F.when(_starts_with_fields(line, _PLAIN_INTEGER), True)
        .when(_starts_with_fields(line, _INTEGER), in_range)
        .otherwise(False)
    )


def first_field_error(fields: Column) -> Column:
    """Return a struct of `field_no` (1-based) and `reason` for the first invalid `split_fields` element, or null."""
    errors = []
    for index in range(len(REPORT_FIELDS)):
        raw_value = F.get(fields, index)
        reason = (
            F.when(raw_value.isNull(), "missing")
            .when(raw_value == "", "empty")
            .when(~raw_value.rlike(rf"^{_INTEGER}\z"), "not_integer")
            .when(raw_value.try_cast("int").isNull(), "out_of_range")
        )
        errors.append(
            F.when(
                reason.isNotNull(),
                F.struct(F.lit(index + 1).alias("field_no"), reason.alias("reason")),
            )
        )
    return F.coalesce(*errors)


def _starts_with_fields(line: Column, field_pattern: str) -> Column:
    return line.rlike(
        "^" + ",".join([field_pattern] * len(REPORT_FIELDS)) + r"(?:,|\z)"
    )
