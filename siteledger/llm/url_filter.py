"""Which pages to take by their URL: rules on hosts and paths, and two character models for what no rule covers.

URLs that a rule allows and URLs that a rule blocks each train a Markov model
over characters. Its order varies: a context of up to three characters counts
as far as it was seen, and shares its probability with the next shorter one by
the number of different characters that followed (Witten-Bell smoothing). Other
URLs are judged by the difference of both log-likelihoods per character. The
limit is the one that tells held-out URLs of the rules apart best.

Characters are read as 32 symbols, so both models together are one table of
2**20 differences whatever the size of the corpus. It reaches the pages as a
scalar subquery; they are never shuffled, and of the pages only URLs are read.
All work is done by Spark's own functions.

A NULL URL, or one without ``://``, has an empty host and path, which fit no
rule. Where there is nothing to judge, or no example of either kind to learn
from, the verdict is allow. Every row gets a row; repeated ones get equal
verdicts. Columns named like a result are replaced, others are kept.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.storage import stored

BITS, ORDER = 5, 3
#: Symbols: 0 stands for the start and the end, 1 to 26 for letters, 27 for digits, then these signs, then all others.
DIGIT, SIGNS, OTHER = 27, "/.-", 31
#: One URL in so many is kept from the models and sets the limit.
HELD_OUT = 5
#: Steps of the difference in which the limit is looked for.
STEP = 0.01
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    found = lambda i: F.coalesce(F.regexp_extract(url, AFTER_SCHEME, i), F.lit(""))
    return F.translate(found(1), string.ascii_uppercase, string.ascii_lowercase), found(2)


def ruled(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path: allow or block) that fits, and its verdict; of equally long ones that with the longer host."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        of, _, under = r.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{under}")
        rule, verdict = F.when(fits, r).otherwise(rule), F.when(fits, rules[r]).otherwise(verdict)
    return rule, verdict


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def grams(url: Column) -> Column:
    """For each character of a URL and for its end: its symbol in the lowest bits, those before it above."""

    def symbol(c: Column) -> Column:
        a = F.ascii(c)
        sign = reduce(lambda other, s: F.when(c == s, DIGIT + 1 + SIGNS.index(s)).otherwise(other), SIGNS, F.lit(OTHER))
        return F.when(a.between(97, 122), a - 96).when(a.between(65, 90), a - 64).when(a.between(48, 57), DIGIT).otherwise(sign)

    edge = lambda n: F.array_repeat(F.lit(0), n)
    symbols = F.concat(edge(ORDER), F.transform(F.filter(F.split(url, ""), lambda c: c != ""), symbol), edge(1))
    at = lambda all_, i, back: F.shiftleft(F.get(all_, i + ORDER - back), BITS * back)
    return _once(symbols, lambda s: F.transform(F.sequence(F.lit(0), F.size(s) - ORDER - 1), lambda i: sum((at(s, i, k) for k in range(1, ORDER + 1)), at(s, i, 0))))


def differences(urls: DataFrame) -> DataFrame:
    """log P(symbol | symbols before) under the model of allowed URLs less that under the one of blocked URLs.

    ``urls`` has url and allowed. The result has one row: ``table``, whose entry for a gram stands in the list of its upper bits.
    """
    kinds = {"a": F.col("allowed"), "b": ~F.col("allowed")}
    seen = urls.select("allowed", F.explode(grams(F.col("url"))).alias("gram")).groupBy("gram").agg(*(F.count_if(is_kind).alias(f"n_{k}") for k, is_kind in kinds.items()))
    seen = stored(seen, "url-grams")
    shares = None
    for order in range(ORDER + 1):
        size = BITS * (order + 1)
        counted = seen.groupBy((F.col("gram") % (1 << size)).alias("gram")).agg(*(F.sum(f"n_{k}").alias(f"n_{k}") for k in kinds))
        before = counted.groupBy(F.shiftright("gram", BITS).alias("context")).agg(
            *(F.sum(f"n_{k}").alias(f"all_{k}") for k in kinds), *(F.count_if(F.col(f"n_{k}") > 0).alias(f"kinds_{k}") for k in kinds)
        )
        every = urls.sparkSession.range(1 << size).select(F.col("id").cast("int").alias("gram"))
        every = every.join(counted, "gram", "left").withColumn("context", F.shiftright("gram", BITS)).join(before, "context", "left")
        if shares is None:
            every = every.select("*", *(F.lit(2.0**-BITS).alias(f"p_{k}") for k in kinds))
        else:
            every = every.withColumn("shorter", F.col("gram") % (1 << size - BITS)).join(shares.withColumnRenamed("gram", "shorter"), "shorter")
        n = lambda c: F.coalesce(c, F.lit(0))
        share = lambda k: (n(f"n_{k}") + n(f"kinds_{k}") * F.col(f"p_{k}")) / (n(f"all_{k}") + n(f"kinds_{k}"))
        shares = every.select("gram", *(F.when(F.col(f"all_{k}") > 0, share(k)).otherwise(F.col(f"p_{k}")).alias(f"p_{k}") for k in kinds))
    upper, lower = F.shiftright("gram", 2 * BITS), F.struct("gram", (F.log("p_a") - F.log("p_b")).cast("float").alias("d"))
    listed = shares.groupBy(upper.alias("upper")).agg(F.transform(F.array_sort(F.collect_list(lower)), lambda x: x["d"]).alias("d"))
    return listed.agg(F.transform(F.array_sort(F.collect_list(F.struct("upper", "d"))), lambda x: x["d"]).alias("table"))


def difference(url: Column, table: Column) -> Column:
    """The mean of the table's entries for a URL."""
    found = F.transform(grams(url), lambda g: F.get(F.get(table, F.shiftright(g, 2 * BITS)), g % (1 << 2 * BITS)))
    return _once(found, lambda d: F.aggregate(d, F.lit(0.0), lambda total, x: total + x) / F.size(d))


def limit(scored: DataFrame) -> DataFrame:
    """The difference from which on URLs are allowed; ``scored`` has difference and allowed. NULL unless there are URLs of both kinds.

    It gives the largest share of allowed ones above it and of blocked ones below it; of equally good limits it is the one nearest to 0.
    """
    step = F.floor(F.col("difference") / STEP).cast("int")
    # A few hundred rows: differences of smoothed log-likelihoods are small numbers.
    bins = scored.groupBy(step.alias("step")).agg(F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b"))
    all_ = bins.agg(F.array_sort(F.collect_list(F.struct("step", "a", "b"))).alias("bins"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    total = lambda kind, is_side: F.aggregate(F.filter("bins", is_side), F.lit(0).cast("long"), lambda n, y: n + y[kind]) / F.col(kind)

    def candidate(x: Column, i: Column) -> Column:
        """Any limit after the step before and up to this one parts the same URLs."""
        before = F.coalesce(F.get("bins", i - 1)["step"] + 1, x["step"])
        near = F.greatest(before, F.least(x["step"], F.lit(0)))
        return F.struct((total("a", lambda y: y["step"] >= x["step"]) + total("b", lambda y: y["step"] < x["step"])).alias("told"), (-F.abs(near)).alias("nearness"), near.alias("step"))

    best = F.array_max(F.transform("bins", candidate))
    return all_.select(F.when((F.col("a") > 0) & (F.col("b") > 0), best["step"] * STEP).alias("limit"))


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` (url) with ``host``, ``path``, ``rule``, ``difference`` and ``verdict`` (allow or block)."""
    host, path = parts(F.col("url"))
    rule, by_rule = ruled(F.col("host"), F.col("path"), rules)
    split = pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": by_rule})
    known = split.where("verdict IS NOT NULL").select("url", (F.col("verdict") == "allow").alias("allowed"), (F.xxhash64("url") % HELD_OUT == 0).alias("held_out"))
    table = stored(differences(known.where("NOT held_out")), "url-model")
    # Analysis keeps subqueries out of lambda functions, so the table is a column of its own; it is read in place, not copied to the rows.
    by_model = lambda rows: rows.withColumn("__table", table.scalar()).withColumn("difference", difference(F.col("url"), F.col("__table"))).drop("__table")
    at = stored(limit(by_model(known.where("held_out"))), "url-limit")
    found = by_model(split)
    refused = F.col("difference") < at.scalar()
    return found.withColumn("verdict", F.coalesce("verdict", F.when(refused, "block").otherwise("allow")))
