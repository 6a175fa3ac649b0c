"""Warehouse-logistics data jobs on PySpark.

``functions``  column expressions: timestamps, sentinels, strict parsing, JSON payloads
``operators``  domain-independent DataFrame transformations
``sources``    sources and sinks: tables, topics, databases and receivers
``streaming``  restartable micro-batch jobs, write buffers and insert-triggered views
``plans``      jobs and reports, grouped by domain
"""

__version__ = "0.1.0"
