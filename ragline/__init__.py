"""ragline: a rule-driven data-quality monitor built on Spark.

Rules live in a catalog table. Each rule carries SQL that yields one number and
two thresholds; ragline runs the rules as Spark jobs, grades every number Red,
Amber or Green, keeps the run history, rolls grades up to column and table
health, and audits its own outputs.

Packages:

* ``functions``  - column expressions shared by every job (trimming, grading,
  rounding, UTC dates).
* ``sources``    - reading the catalog and history with declared schemas, and
  the run store that appends outputs and records finished runs.
* ``operators``  - DataFrame-to-DataFrame building blocks: catalog checks,
  metrics, grading, variance, latest flags, health roll-ups, summaries,
  audits and profiles of monitored tables.
* ``plans``      - whole runs composed from the operators: the scheduled run,
  forced reruns, resuming a stopped run, and the end-of-day reports.
* ``streaming``  - refresh events read as a stream, driving one run per table
  and day.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
