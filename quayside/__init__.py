"""quayside: port-visit and weekly export analytics on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
readers and writers (``sources``), column helpers (``functions``), end-to-end
jobs over a folder of tables (``plans``) and Structured Streaming jobs
(``streaming``).
"""

__version__ = "0.1.0"
