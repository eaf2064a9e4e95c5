"""wardlens: clinical measures over a hospital billing warehouse, on Spark.

The package reads a star-schema warehouse of encounters, patients, coded
diagnoses and procedures, and computes per-encounter measures (length of
stay, procedure counts, diagnosis flags), warehouse extracts and feeds,
data-quality checks and summaries, as plain DataFrame plans that Catalyst
can optimise.

Layout:

* ``sources``   - warehouse tables, pipe-delimited feeds, catalog tables, JDBC.
* ``functions`` - Column expressions (stay lengths, dates, names, code sets).
* ``operators`` - DataFrame building blocks (nesting, lookups, cohorts,
  schema binding, per-record user functions, interval logic).
* ``plans``     - the jobs and queries, each taking a session and a path.
* ``streaming`` - Structured Streaming versions of the measures.
"""

__version__ = "0.1.0"
