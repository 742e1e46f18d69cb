"""Runnable jobs: each takes (spark, folder) and returns the job's result DataFrame.

A folder holds one Parquet file per raw table. Jobs build the layers they need lazily through
``Warehouse`` and return an unexecuted DataFrame, except jobs that must write (loads, exports,
refresh, streams), which do their writes and return a report.
"""
