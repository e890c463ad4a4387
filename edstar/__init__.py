"""edstar: an emergency-department analytics engine on Spark.

Raw hospital extracts (patients, encounters, a legacy encounter batch,
conditions, medications, observations, triage notes) are staged with
data-quality flags, merged into a star schema (encounter fact, encounter to
condition bridge, patient and condition dimensions), and reported as marts:
average length of stay per presenting condition and frequent attenders.
Profiling, data tests, ingestion with a version ledger, feed reconciliation
and triage-note extraction are built from the same DataFrame operators.
"""

from edstar.settings import DEFAULT_AS_OF, Settings

__all__ = ["DEFAULT_AS_OF", "Settings"]
