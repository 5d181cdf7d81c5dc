"""Analytic queries and whole jobs, one module per data domain.

Every query has a DataFrame-level core (tables in, result out) and a wrapper taking
``(spark, root)``, where ``root`` is a folder of Parquet tables named ``<table>.parquet``.
"""
