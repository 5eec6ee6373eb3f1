"""Retention jobs and reports over the stored tables.

Each public function takes ``(spark, root, ...)``: a session and the folder
holding the tables, plus policy parameters with the production defaults of
:mod:`ebbtide.plans.settings`. Functions return lazy DataFrames and write
nothing unless their name starts with ``run_`` (or the docstring says so).
"""
