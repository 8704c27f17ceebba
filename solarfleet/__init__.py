"""Fleet solar-yield analytics on Spark.

Every operator takes and returns DataFrames keyed by ``site_id`` or ``array_id``:
weather cleaning and typical years, hourly plane-of-array power for every array,
daily and seasonal metrics, LiDAR skylines and shading, and an append-only history
of assessments. Jobs in :mod:`solarfleet.plans.jobs` wire the operators to a folder
of landed Parquet tables.
"""

from __future__ import annotations

__version__ = "0.2.0"

STATE_VERSION = 3
"""Part of the path of everything jobs store. Raise it only when stored data changes its meaning."""
