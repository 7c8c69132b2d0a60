"""The scatter gate: a reading is valid when both scatter areas lie in range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid forward- and side-scatter area range, both ends inclusive.
DEFAULT_LOW = 0
DEFAULT_HIGH = 150000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_reading(
    fsc: str | Column = "fsc_a",
    ssc: str | Column = "ssc_a",
    low: int = DEFAULT_LOW,
    high: int = DEFAULT_HIGH,
) -> Column:
    """True when both values are non-NULL and in [low, high]; never NULL.

    Written as plain comparisons so that, used as a filter, every term
    reaches the Parquet reader as a pushed filter.
    """
    fsc, ssc = _col(fsc), _col(ssc)
    return (
        fsc.isNotNull() & ssc.isNotNull()
        & (fsc >= low) & (fsc <= high) & (ssc >= low) & (ssc <= high)
    )


def valid_flag(
    fsc: str | Column = "fsc_a",
    ssc: str | Column = "ssc_a",
    low: int = DEFAULT_LOW,
    high: int = DEFAULT_HIGH,
) -> Column:
    """The gate as an integer 1/0 column; NULL scatter gives 0."""
    return F.when(valid_reading(fsc, ssc, low, high), 1).otherwise(0).cast("int")


def gate_failures(
    fsc: str | Column = "fsc_a",
    ssc: str | Column = "ssc_a",
    low: int = DEFAULT_LOW,
    high: int = DEFAULT_HIGH,
) -> dict[str, Column]:
    """Boolean columns for each way a reading can fail the gate.

    A NULL value meets none of the four range conditions, so each of those
    is coalesced to false; ``null`` catches the missing values instead.
    """
    fsc, ssc = _col(fsc), _col(ssc)
    no = F.lit(False)
    return {
        "null": fsc.isNull() | ssc.isNull(),
        "fsc_low": F.coalesce(fsc < low, no),
        "fsc_high": F.coalesce(fsc > high, no),
        "ssc_low": F.coalesce(ssc < low, no),
        "ssc_high": F.coalesce(ssc > high, no),
    }
