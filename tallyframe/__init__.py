"""tallyframe: batch and streaming analytics on raw logs, text and delimited records, on Spark.

The library is a set of lazy DataFrame operators (``operators``), column helpers
(``functions``), readers and writers (``sources``), complete batch jobs (``plans``) and
Structured Streaming jobs (``streaming``). Every job is declared with Spark's DataFrame API so
that Catalyst plans it and the work runs distributed; nothing is collected to the driver.
"""

__version__ = "0.1.0"
