"""Rental-ledger analytics on Spark.

``sources`` reads and lays out ledger tables, ``functions`` holds the business rules as
column expressions and plan helpers, ``operators`` the jobs, ``plans`` composite runs
(monthly workbench, month close) and ``streaming`` the Structured Streaming jobs.
"""
