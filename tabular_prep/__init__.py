"""PySpark operators that profile, clean, label, balance, join and model tables.

The package is organised by what a piece of code works on:

* ``functions`` - column expressions (missing-value tests, ratios, bands, keyed
  random draws) that stay inside Spark's generated code.
* ``sources`` - reading and writing Parquet and CSV, and parsing raw CSV lines
  that arrive as text.
* ``operators`` - DataFrame-to-DataFrame building blocks: relational steps,
  profiling, cleaning, sampling, versioning, features, models and metrics.
* ``plans`` - the school-district panel jobs built from those operators.
* ``streaming`` - Structured Streaming versions of the ingest and audit jobs.

Every operator returns a lazy DataFrame (or an MLlib model); only results whose
size is bounded by the number of columns, classes or model parameters are ever
brought to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
