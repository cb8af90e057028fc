"""Batch jobs.

Each job takes a SparkSession and the location of the input tables, and returns its main result.
Jobs that write data take an ``output`` folder; if it is omitted, they use a new folder under
``spark.checkpoint.dir`` and log its path.

Each file in ``sql`` is a DuckDB reference query for the result of the job with the same name.
"""
