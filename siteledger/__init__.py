"""Spark-native analytics and batch jobs for construction-company ERP data.

Subpackages: ``sources`` (schemas, table reads and writes, paste parsing,
validation), ``functions`` (column helpers, ranking, lookups), ``operators``
(BOQ, task trees, mirrors, edits, job cards, postings, attendance),
``plans`` (dashboards and the schedule) and ``streaming`` (stream jobs).
"""
