"""Batch jobs that read from a source folder and write tables to a target folder.

Jobs are idempotent: every table is derived from the sources, or from tables written earlier in
the same run, and is fully overwritten. To recover from a failure at any point, rerun the job.
"""
