"""Jobs composed from the operators: cleansing, star-schema loading and reports.

Where a job's result can be stated in SQL, its module holds that statement in DuckDB's
dialect as a top-level ``*_SQL`` constant; the tests run it over the same tables and
compare it with the Spark job.
"""
