"""Business rule that maps spend and purchase frequency to a segment name."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The segment names, from most to least valuable.
HIGH_VALUE = "High-value loyal customers"
REGULAR = "Regular customers"
INACTIVE = "Inactive customers"


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds on spend and purchase frequency for each segment."""

    loyal_spend: float = 20000
    loyal_frequency: float = 5
    regular_spend: float = 10000
    repeat_spend: float = 5000
    repeat_frequency: float = 3


def segment_name(thresholds: Thresholds = Thresholds()) -> Column:
    """Return the segment name for a row's ``frequency`` and ``monetary_value``. Recency is not used."""
    frequency = col("frequency")
    spend = col("monetary_value")
    is_loyal = (spend >= thresholds.loyal_spend) & (
        frequency >= thresholds.loyal_frequency
    )
    is_repeat_buyer = (spend >= thresholds.repeat_spend) & (
        frequency >= thresholds.repeat_frequency
    )
    is_regular = (spend >= thresholds.regular_spend) | is_repeat_buyer
    return when(is_loyal, HIGH_VALUE).when(is_regular, REGULAR).otherwise(INACTIVE)
