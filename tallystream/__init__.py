"""tallystream: keyed event logs and changelog tables as Spark DataFrame jobs.

The package covers double-entry ledgers, overdraft-safe settlement, stream-to-table
enrichment with as-of joins, hopping-window counts, continuously updated charts and
dead-letter routing. Every function takes and returns DataFrames; planning, shuffles
and state are left to Spark.
"""

__all__ = ["session"]
