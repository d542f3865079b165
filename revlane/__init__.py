"""Recurring-revenue analytics for subscription ledgers, built on Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions (dates, reproducible draws, money).
* ``sources``   - typed table loading, CSV booking exports and table sinks.
* ``operators`` - DataFrame-in / DataFrame-out building blocks (revenue,
  terms, cohorts, pricing, sampling, ledger upkeep, curve fitting, models).
* ``plans``     - named jobs that read stored tables, compose operators and
  return (and where required, publish) a result.
* ``streaming`` - Structured Streaming jobs over order requests and
  landing booking files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
