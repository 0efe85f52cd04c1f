"""starforge: a PySpark library that turns delivered athlete-result files into a star schema.

The library is a set of schema-agnostic ``DataFrame -> DataFrame`` operators (cleansing,
imputation, entity extraction, surrogate keys, slowly changing dimensions of types 0, 1
and 2, fact assembly, audits and reports) plus stage jobs that compose them into a
Bronze, Silver and Gold batch load over Parquet, and Structured Streaming jobs for
continuous ingestion.  Everything runs as Spark plans; nothing passes whole through the
driver.
"""

__version__ = "0.1.0"
