"""Column expressions. All are built-in Spark expressions, so they stay inside codegen."""

from starforge.functions.casts import align_key, to_bigint, to_int, to_whole_decimal
from starforge.functions.days import (
    EPOCH,
    calendar_parts,
    date_key,
    epoch_days_to_date,
    whole_days,
)
from starforge.functions.text import fill_unknown, trim_spaces, trim_strings
from starforge.functions.ratios import percentage

__all__ = [
    "EPOCH",
    "align_key",
    "calendar_parts",
    "date_key",
    "epoch_days_to_date",
    "fill_unknown",
    "percentage",
    "to_bigint",
    "to_int",
    "to_whole_decimal",
    "trim_spaces",
    "trim_strings",
    "whole_days",
]
