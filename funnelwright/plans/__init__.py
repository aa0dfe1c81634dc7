"""Batch jobs that read a directory of input tables, apply operators and write or return the result.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take ``target``, the warehouse root; if it is omitted, they write to a new temporary directory.
"""
