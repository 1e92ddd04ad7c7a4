"""Entry points that run each job and report against the recorded datasets.

A plan is a function that takes a SparkSession and a data directory and returns a DataFrame. A plan
that wraps a job runs it end to end in an isolated workspace and returns the job's output.
"""
