"""Jobs: read a source folder of tables, run operators, return or write results.

Every job takes the session and the folder holding the source tables
(``<name>.parquet``).  Jobs that persist data write under the shared
working folder named by ``spark.checkpoint.dir`` unless output paths are
given.
"""
