"""Column functions of the search report.

Every function maps Columns to a Column built from Spark's own expressions, so
it runs inside the JVM on the executors; none is a Python UDF.
"""

from searchlens.functions.arrays import let, null_sum, null_sum_of
from searchlens.functions.text import (
    config_sku,
    is_search_url,
    remove_accents,
    slugify,
)

__all__ = [
    "config_sku",
    "is_search_url",
    "let",
    "null_sum",
    "null_sum_of",
    "remove_accents",
    "slugify",
]
