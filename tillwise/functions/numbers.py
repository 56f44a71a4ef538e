"""Strict validation of numeric strings, and aggregates that are exact for constant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StringType

from tillwise.functions.identifiers import quoted

# ASCII digits with optional sign, decimal point, exponent and surrounding spaces. A plain cast would also accept '1d'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite_number(value: Column, data_type: DataType) -> Column:
    """Check whether the value is, or parses as, a finite double. The result is never null."""
    is_finite = F.abs(value.try_cast("double")) < float("inf")
    if isinstance(data_type, StringType):
        is_finite = value.rlike(_DECIMAL_PATTERN) & is_finite
    return value.isNotNull() & is_finite


def exact_mean(col_name: str) -> Column:
    """Return a mean aggregate that keeps monetary values decimal and is exact when all values are equal."""
    quoted_col = quoted(col_name)
    return expr(
        f"if(min({quoted_col}) = max({quoted_col}), min({quoted_col}), sum({quoted_col}) / count({quoted_col}))"
    )


def exact_variance(col_name: str) -> Column:
    """Return a population variance aggregate that is exactly 0 when all values are equal."""
    quoted_col = quoted(col_name)
    return expr(f"if(min({quoted_col}) = max({quoted_col}), 0, var_pop({quoted_col}))")
