"""Named jobs over the warehouse tables.

Each job is a function ``(spark, base_dir, **params)`` that reads the raw
tables under ``base_dir``, composes operators, writes whatever tables the job
maintains under the shared workspace and returns its result as a lazy
DataFrame.
"""
