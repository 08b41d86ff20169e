"""The jobs and reports, each a function from DataFrames to a DataFrame.

Every module also offers ``run_*`` functions that take ``(spark, root)`` and
read the input tables stored under ``root``.
"""
