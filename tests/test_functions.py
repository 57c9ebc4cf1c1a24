from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import add_months, decimal_or_zero, number_prefix
from siteledger.functions.ranking import number_all, ranked


def test_number_prefix_rounding_past_the_type_gives_zero(spark):
    texts = ["99999999999999.99996", "99999999999999.9999", "-99999999999999.99996", "1e30", "1.00005"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_prefix("t")).collect()]
    assert got == [D(0), D("99999999999999.9999"), D(0), D(0), D("1.0001")]


def test_number_all_is_dense_and_ordered(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000)
        rows = number_all(df, [F.col("k").desc(), F.col("id")]).collect()
        assert sorted(r.position for r in rows) == list(range(1, 1001))
        by_pos = [r.k for r in sorted(rows, key=lambda r: r.position)]
        assert by_pos == sorted(by_pos, reverse=True)
        assert number_all(df.limit(0), [F.col("id")]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ranked_caps_and_numbers(spark):
    df = spark.range(50)
    got = [(r.position, r.id) for r in ranked(df, [F.col("id").desc()], 3).collect()]
    assert sorted(got) == [(1, 49), (2, 48), (3, 47)]


def test_one_row_folds_aggregates(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(5).agg(F.sum("id").alias("s"))
    row = one_row(a, b).collect()
    assert [r.asDict() for r in row] == [{"n": 5, "s": 10}]


def test_number_parsing(spark):
    # Odd inputs a pasted sheet may hold.
    texts = ["12abc", "$5", "1e3", "1,200.50", "Infinity", "-.5", "+7", "", None, "1e400", "123456789012345"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(number_prefix("t").alias("v")).collect()]
    assert got == [D("12.0000"), D("0.0000"), D("1000.0000"), D("1200.5000"), D("0.0000"), D("-0.5000"),
                   D("7.0000"), D("0.0000"), D("0.0000"), D("0.0000"), D("0.0000")]
    whole = [r.v for r in df.select(decimal_or_zero("t").alias("v")).collect()]
    assert whole[0] == 0 and whole[3] == D("1200.5000") and whole[2] == D("1000.0000")


def test_add_months_clamps():
    assert add_months(dt.date(2024, 8, 31), -6) == dt.date(2024, 2, 29)
    assert add_months(dt.date(2026, 3, 20), -6) == dt.date(2025, 9, 20)
    assert add_months(dt.date(2025, 1, 31), 1) == dt.date(2025, 2, 28)


def test_pasted_numbers_are_rounded_once(spark):
    from siteledger.functions.exprs import number_prefix

    texts = {"0.00004999999999999": "0.0000", "0.00005": "0.0001", "12abc": "12.0000", "1e3": "1000.0000", "99999999999999.99999": "0.0000", "$5": "0.0000", "1e99": "0.0000"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number_prefix("t").cast("string").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
