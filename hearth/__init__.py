"""Spark jobs for a home-operations data platform.

``sources`` read the landed tables, ``functions`` hold column helpers,
``operators`` are the DataFrame transformations, ``plans`` are the jobs that
read tables and write their outputs, ``streaming`` holds the Structured
Streaming jobs and ``sinks`` the writers.
"""
