"""wattlens: smart-meter analytics on Spark DataFrames.

The package turns head-end meter feeds and raw meter export files into a clean,
gap-repaired readings table, and derives from it the profiles, quality checks,
tariff comparisons, monthly reports and dashboard datasets a utility analytics
team needs. Every operator is a function from DataFrame to DataFrame keyed by
``meter_id``, so one job serves a single household or a whole fleet.

Layout:

- ``wattlens.sources``: table readers with explicit schemas, the export-line
  parser and the writers.
- ``wattlens.functions``: column helpers (rounding, calendar keys, tariff bands).
- ``wattlens.operators``: the analytics operators.
- ``wattlens.plans``: end-to-end jobs over a folder of tables.
- ``wattlens.streaming``: incremental, checkpointed versions of the feeds.
"""

__version__ = "0.1.0"
