"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables, and returns the job's result as a DataFrame.

Jobs that store tables write under a fresh folder inside the session's
checkpoint folder (see ``marketlake.session``); the library functions they
call take every path as an argument.
"""
