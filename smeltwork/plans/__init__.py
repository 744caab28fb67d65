"""The jobs, by subject.

In each subject, `queries` runs the jobs on the tables of one data folder, and `sql` states their
results independently in DuckDB's SQL for the tests to compare with.
"""
