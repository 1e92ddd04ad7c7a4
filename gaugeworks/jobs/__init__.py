"""Batch jobs that write to tables, directories or topics and can be rerun after a failure."""
