"""fleetlife: predictive-maintenance analytics for fleets of sensor-equipped engines.

Every operator is a plain ``DataFrame -> DataFrame`` function, built from Spark
built-ins where they suffice; rolling features run NumPy over Arrow batches.  Work that
must follow an engine's cycle order is split into bounded cycle segments (see
:mod:`fleetlife.plans.segments`), so one very long-lived engine never lands in a
single task.
"""

from fleetlife.config import FleetConfig, DEFAULT_CONFIG

__all__ = ["FleetConfig", "DEFAULT_CONFIG"]
