"""tickerpulse: relate news headlines, prices, reviews and plays at Spark scale.

The package is a set of plain functions from DataFrames to DataFrames (``operators``)
and from Columns to Columns (``functions``), readers and writers for the raw feeds
(``sources``), end-to-end jobs that take a folder of tables (``plans``) and
Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
