"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from gatecraft.functions.gate import (
    DEFAULT_HIGH,
    DEFAULT_LOW,
    gate_failures,
    valid_flag,
    valid_reading,
)
from gatecraft.functions.nearest import (
    euclidean,
    nearest_centre,
    squared_distance,
)

__all__ = [
    "DEFAULT_HIGH",
    "DEFAULT_LOW",
    "euclidean",
    "gate_failures",
    "nearest_centre",
    "squared_distance",
    "valid_flag",
    "valid_reading",
]
