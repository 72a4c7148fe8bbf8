"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fleetlife.functions.columns import (
    alert_level, health_stage, life_bucket, mean_rounded, nan_to_null, round_half_even, round_half_up,
)

__all__ = [
    "alert_level", "health_stage", "life_bucket", "mean_rounded", "nan_to_null",
    "round_half_even", "round_half_up",
]
