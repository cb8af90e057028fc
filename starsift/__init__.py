"""Review and product catalogue analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles reads and writes, and ``plans`` and ``streaming`` compose them into jobs.
"""
