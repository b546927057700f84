"""Debugging jobs for tracing an unexpected staged value to the pipeline step that produced it.

Each job runs a feed up to a given step and returns every row with its source file position. Steps
that transform a value return it in `before` and `after` columns.
"""
