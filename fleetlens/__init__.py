"""fleetlens: Spark analytics over landed database-fleet telemetry, inventory and access captures.

The package turns snapshots collected from many database servers into wait and I/O deltas,
blocking chains and alerts, space and index health, job history, data dictionaries, access
listings with change reports, and policy-compliance scorecards. Every operator is a
``DataFrame -> DataFrame`` function; every loop over servers, databases or samples of a
collector becomes a key column, so one plan covers the whole fleet.

Layout:

* ``sources``   - declared table schemas, readers and writers (Parquet, CSV, XML, JDBC).
* ``functions`` - column-level helpers (packed dates, globs, name keys, code tables).
* ``operators`` - reusable relational operators per subject area.
* ``plans``     - end-to-end jobs: read the landed tables, run operators, store results.
* ``streaming`` - Structured Streaming versions of the sampling jobs.
"""

__version__ = "0.1.0"
