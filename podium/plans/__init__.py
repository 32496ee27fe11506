"""End-to-end plans: medalist tables, reports, audits and file jobs.

Functions named after a result take DataFrames and return a lazy DataFrame.
Functions prefixed ``run_`` take a SparkSession and a season folder, read the
tables they need and return the result; they are the entry points a
scheduler calls. SQL constants beside them state the same results in
portable SQL over the raw tables, for cross-checking with another engine.
"""
