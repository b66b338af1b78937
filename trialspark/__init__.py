"""trialspark: Spark operators that turn two-phase vaccine-trial tables into analysis-ready data.

The package is organised by role:

* ``sources``   - declared schemas, readers for the trial tables, writers and versioned publishing.
* ``functions`` - column expressions: three-valued logic helpers, keyed random draws, labels.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cohort, endpoints, design, markers,
  ranking and moments, imputation, batch correction, checks, risk model).
* ``plans``     - whole jobs over a folder of tables, one function per job taking ``(spark, root)``.
* ``streaming`` - Structured Streaming form of the laboratory ingest.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
