"""Batch jobs, one function per table the engine produces.

Each public job takes ``(spark, folder)``, where ``folder`` holds the input
Parquet tables, and returns a DataFrame; building blocks take DataFrames.
"""
