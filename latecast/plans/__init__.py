"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns its main result.

Jobs that write tables take `store_dir`, the root of a `TableStore`. If it is omitted, the output goes to
a new directory under `spark.checkpoint.dir`.
"""
