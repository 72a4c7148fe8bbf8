"""Fleet-wide parameters with their standard defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


def _sensor(n: int) -> str:
    return f"sensor_{n:02d}"


# Column names of the raw 26-field log, in log order.
KEY_COLUMNS = ("engine_id", "cycle")
SETTING_COLUMNS = ("op_setting_1", "op_setting_2", "op_setting_3")
ALL_SENSORS = tuple(_sensor(i) for i in range(1, 22))
RAW_COLUMNS = KEY_COLUMNS + SETTING_COLUMNS + ALL_SENSORS


@dataclass(frozen=True)
class FleetConfig:
    """Parameters of the cleaning, labelling and reporting rules.

    The defaults are the fleet's standard values: 14 informative sensors, 7 flat
    ones, 5 that fall with wear, rolling windows of 5, 10 and 20 readings, a
    remaining-life cap of 125 cycles and the stage, alert and priority edges.
    """

    # Sensors that carry wear signal.
    informative: tuple[str, ...] = tuple(
        _sensor(i) for i in (2, 3, 4, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21)
    )
    # Sensors that are flat or nearly so and are always dropped.
    always_dropped: tuple[str, ...] = tuple(_sensor(i) for i in (1, 5, 6, 10, 16, 18, 19))
    # Sensors whose values fall as the engine wears (inverted in the health index).
    decreasing: tuple[str, ...] = tuple(_sensor(i) for i in (7, 8, 9, 11, 15))
    rolling_windows: tuple[int, ...] = (5, 10, 20)
    rul_cap: int = 125
    variation_threshold: float = 0.001
    iqr_factor: float = 3.0
    # Health stages by capped remaining life: Critical below 25, Severe below 50,
    # Moderate below 100, Early below the cap, Healthy at the cap.
    stage_edges: tuple[int, ...] = (25, 50, 100)
    stage_labels: tuple[str, ...] = ("Critical", "Severe", "Moderate", "Early", "Healthy")
    # Rapid degradation: rise of health over exactly `rapid_lag` cycles.
    rapid_lag: int = 5
    rapid_warn: float = 0.10
    rapid_crit: float = 0.20
    critical_rul: int = 25
    # Alert bands on health: Healthy < 0.30, Degrading < 0.55, Alert < 0.75, else Critical.
    alert_edges: tuple[float, ...] = (0.30, 0.55, 0.75)
    # Maintenance priority on final health: > 0.80, > 0.60, > 0.40, else scheduled.
    priority_edges: tuple[float, ...] = (0.80, 0.60, 0.40)
    at_risk_health: float = 0.50
    alert_line: float = 0.60
    projection_health: float = 0.75
    projection_lookback: int = 20
    degradation_lag: int = 10
    life_buckets: int = 20
    # Cycles per segment for per-engine ordered work.  Bounds the rows one task
    # handles for any single engine, however long it runs.
    segment_cycles: int = 65536
    # Global medians and quartiles: exact (interpolated, in a few passes) or
    # approximate in one, with rank error below n / quantile_accuracy.
    approx_quantiles: bool = False
    quantile_accuracy: int = 10000
    sensor_stat_columns: tuple[str, ...] = field(
        default=tuple(_sensor(i) for i in (2, 4, 7, 11, 15))
    )
    degradation_view_sensors: tuple[str, ...] = field(
        default=tuple(_sensor(i) for i in (2, 3, 4, 7, 11, 12, 15))
    )

    def __post_init__(self) -> None:
        if self.rul_cap <= max(self.stage_edges):
            raise ValueError("rul_cap must lie above the last stage edge")
        if len(self.stage_labels) != len(self.stage_edges) + 2:
            raise ValueError("stage_labels needs one label per bin plus one for the cap")


DEFAULT_CONFIG = FleetConfig()

# Columns of the reporting store's fact table, in declared order.
FACT_COLUMNS = (
    "engine_id", "cycle", "cycle_pct", "rul", "rul_capped", "health_index",
    "health_stage", "op_regime",
) + SETTING_COLUMNS + DEFAULT_CONFIG.informative

# Columns of the engine dimension.
SUMMARY_COLUMNS = (
    "engine_id", "max_cycle", "total_rul", "final_health", "min_health",
    "mean_health", "primary_regime", "failure_stage",
)

ANOMALY_COLUMNS = (
    "anomaly_id", "engine_id", "cycle", "anomaly_type", "severity", "detected_at", "detail",
)
