"""Predefined pipelines over a directory of shop tables: `function(spark, data_dir) -> DataFrame`.

A plan connects tables to jobs and reports using the shop's default settings. Streaming plans
replay historical data through a job, restarting it from its checkpoint for every batch, and
return the job's output. Plans write to shared scratch space, which is retained for the lifetime
of the application.

Where a plan can be expressed in SQL, `sql/<plan>.sql` provides a DuckDB query as a cross-check.
"""
