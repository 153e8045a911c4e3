"""Batch jobs, one module per subject area.

Each module has DataFrame-level transforms (lines in, table out) and ``run_*``
functions that read the named tables under a base folder and return the
result DataFrame.
"""
