"""Jobs: each reads tables, calls the operators and writes or returns the result.

A job named ``<name>_job(spark, snapshot_dir)`` reads a snapshot folder of the
shop's tables; the functions without the suffix take DataFrames and do no I/O.
"""
