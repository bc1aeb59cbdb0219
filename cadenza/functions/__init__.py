"""Column expressions: lenient casts, list parsing, dates, exact means, text."""

from cadenza.functions.casts import lenient_double, lenient_integer
from cadenza.functions.dates import decade, delivery_date, release_year
from cadenza.functions.lists import parse_list
from cadenza.functions.means import exact_mean_parts, mean_columns, rounded_mean

__all__ = [
    "lenient_integer",
    "lenient_double",
    "release_year",
    "decade",
    "delivery_date",
    "parse_list",
    "exact_mean_parts",
    "rounded_mean",
    "mean_columns",
]
