"""rowgate: validate, clean and quarantine tabular data with Spark.

Named rules become ordinary Spark column expressions that split a raw table
into a clean table and a quarantine table recording why and when each row was
rejected.  The package also lands CSV text, writes tables with overwrite,
append, backup and per-partition replace semantics, profiles raw data, and
audits a table of PySpark source files for anti-patterns.
"""

__version__ = "0.1.0"
