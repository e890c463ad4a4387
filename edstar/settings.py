"""Run settings shared by every operator.

``as_of`` replaces the wall clock everywhere, so a run is reproducible: the
same inputs and the same ``as_of`` give the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)

# Address written on the second record a patient migration created.
DEFAULT_SENTINEL_ADDRESS = "999 Duplicate Street"

# The seven source extracts, in load order.
SOURCE_TABLES = (
    "patients",
    "encounters",
    "encounters_schema_change_batch",
    "conditions",
    "medications",
    "observations",
    "clinical_notes",
)


@dataclass(frozen=True)
class Settings:
    """Parameters of one warehouse run."""

    as_of: dt.datetime = DEFAULT_AS_OF
    ed_classes: tuple[str, ...] = ("emergency",)
    max_stay_days: int = 5
    window_months: int = 12
    min_visits: int = 3
    sentinel_address: str = DEFAULT_SENTINEL_ADDRESS
    freshness_hours: int = 24
    source_tables: tuple[str, ...] = field(default=SOURCE_TABLES)
