"""Court docket analytics on Spark.

The package turns raw court-docket extracts and stored docket tables into
typed, de-identified tables, sentencing and case analyses, catalog profiles
and a statute hierarchy.  Everything is a DataFrame transformation that Spark
plans and distributes; nothing pulls fact rows to the driver.

Layout:

* ``sources``   -- readers and writers (Parquet tables, raw pipe-delimited
  extracts, CSV/JSON sinks, partitioned stores).
* ``functions`` -- column expressions (name cleaning, durations, money,
  pseudonyms, text rendering).
* ``operators`` -- reusable multi-step DataFrame operators (box statistics,
  connected components, unpivot, top-k, bounded broadcast).
* ``plans``     -- the analyses and jobs, one module per domain.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
