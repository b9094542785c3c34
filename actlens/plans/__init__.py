"""Ready-to-run jobs over a folder of tables: each takes ``(spark, base_dir)``.

Each module also holds, beside the job, the SQL that states the same
result for an independent engine over the same tables (views named after
the tables); the tests compare the two.
"""
