"""Spark jobs, organized into one package per domain.

In each package, the topic modules transform DataFrames into DataFrames or stored tables, and
``queries`` runs them on a data directory through functions that take ``(spark, data_dir)``.
"""
