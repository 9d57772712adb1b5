"""Entry points for all jobs and reports, with the signature `(spark, data_dir) -> DataFrame`.

`data_dir` is a directory of input tables, read by `chainloom.sources.inputs`. Queries that write
tables create a new lake in the cluster's shared directory and return the data read back from it.
"""
