"""Reports and jobs, each composed from the operators.

Every report has a function over DataFrames (``customer_journey(subs, plans)``)
for reuse in jobs and tests, and a ``run_<report>(spark, base_dir)`` wrapper
that reads the input tables under ``base_dir``.
"""
