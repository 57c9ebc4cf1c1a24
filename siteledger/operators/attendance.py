"""Attendance feed merge.

The attendance feed is re-delivered: a record may arrive several times,
always identical, under one ``name``. Two records of one employee on one
day are different records and both stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.sources.tables import Tables, apply_changes


def merge_attendance(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per attendance ``name``, upserted into ``stored`` when given.

    Merging is idempotent: merging the result again, or the feed with any
    of its rows repeated, gives the same rows.
    """
    once = feed.dropDuplicates(["name"])
    if stored is None:
        return once
    return apply_changes(stored.dropDuplicates(["name"]), once, ["name"])


def run_attendance_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge_attendance(Tables(spark, root).attendance)


ATTENDANCE_MERGE_SQL = """
SELECT DISTINCT name, employee, employee_name, attendance_date, status, in_time, out_time, working_hours, docstatus, creation
FROM attendance"""
