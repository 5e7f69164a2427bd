"""Batch pipelines, organized by domain.

Each module defines DataFrame transformations, then jobs that read and write paths, then queries
over a directory of the standard tables. Each query has a SQL definition of the same name alongside it.
"""
