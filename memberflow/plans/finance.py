"""What the gym earns: prepaid memberships spread over their months, monthly profit, and how long payers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberflow.functions.parsing import day_first_date, plain_decimal
from memberflow.operators import billing as B
from memberflow.operators.sizing import small
from memberflow.plans import REPORT_DAY
from memberflow.plans import sqlparts as S
from memberflow.plans.attendance import staff_payroll
from memberflow.plans.common import t, to_day
from memberflow.plans.sales import shop_margin
from memberflow.schemas import MONEY
from memberflow.sources.sinks import publish


def _memberships(spark: SparkSession, root: str) -> DataFrame:
    """Dated payments with the day after the last one they cover (``until``), NULL without a known duration of a month or more."""
    terms = small(B.package_terms(t(spark, root, "packages")).select(F.col("name").alias("package"), "duration"))
    paid = t(spark, root, "payments").withColumn("paid", day_first_date("date")).where(F.col("paid").isNotNull())
    return paid.join(terms, "package", "left").withColumn("until", F.when(F.col("duration") >= 1, F.add_months("paid", F.col("duration"))))


def _months(first: F.Column, last: F.Column) -> F.Column:
    return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))


def earned_revenue(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Per month, what was billed, what was earned, and what is still owed in service (``deferred``).

    A payment is earned evenly over the days it covers, or on its date if that
    is not known.  What is earned by a month's end is rounded to cents, and a
    month earns the difference, so the months of a payment add up to its total.
    """
    until = F.coalesce("until", F.date_add("paid", 1))
    cents = (B.stored_total("amount") * 100).cast("bigint")
    spread = _memberships(spark, root).select("paid", until.alias("until"), cents.alias("cents"), _months(F.col("paid"), F.date_sub(until, 1)).alias("month"))

    def earned_by(day: str) -> str:
        # Whole numbers, so that halves are exact; they round away from zero.
        passed = f"greatest(0, datediff(least({day}, until), paid))"
        return f"((abs(cents) * {passed} * 2 + datediff(until, paid)) div (2 * datediff(until, paid)))"

    earned = F.expr(f"if(cents < 0, -1, 1) * ({earned_by('add_months(month, 1)')} - {earned_by('month')})")
    months = spread.groupBy("month").agg(
        F.sum(F.when(F.trunc("paid", "month") == F.col("month"), F.col("cents")).otherwise(0)).alias("billed"),
        F.sum(earned).alias("earned"))
    # One row a month, so one task can carry the balance forward.
    owed = F.sum(F.col("billed") - F.col("earned")).over(Window.orderBy("month"))
    money = {"billed": F.col("billed"), "earned": F.col("earned"), "deferred": owed}
    out = months.select("month", *((c.cast("decimal(20,0)") / 100).cast(MONEY).alias(name) for name, c in money.items()))
    if output_root:
        publish(out, output_root, "earned_revenue")
    return out


def profit_and_loss(spark: SparkSession, root: str, full_hours: int = 160, output_root: str | None = None) -> DataFrame:
    """Per month, membership and shop revenue less the purchase cost of goods and staff pay.

    Goods without a known cost add nothing to it; their revenue is also given as
    ``uncosted_revenue``.
    """
    month = F.trunc(day_first_date("date"), "month").alias("month")
    dues = t(spark, root, "payments").select(month, plain_decimal("total").alias("v")).where("month is not null").groupBy("month").agg(
        F.sum("v").alias("membership_revenue"))
    shop = shop_margin(spark, root).groupBy("month").agg(
        F.sum("revenue").alias("shop_revenue"), F.sum("cost").alias("goods_cost"), F.sum(F.when(F.col("cost").isNull(), F.col("revenue"))).alias("uncosted_revenue"))
    open_months = t(spark, root, "sale_headers").select(F.trunc("ts", "month").alias("month")).distinct()
    pay = staff_payroll(spark, root, full_hours).groupBy("month").agg(F.sum("pay").alias("payroll"))
    joined = dues.join(open_months, "month", "full").join(shop, "month", "full").join(pay, "month", "full")
    names = ("membership_revenue", "shop_revenue", "goods_cost", "uncosted_revenue", "payroll")
    out = joined.select("month", *(F.coalesce(n, F.lit(0)).cast(MONEY).alias(n) for n in names))
    out = out.withColumn("profit", F.expr("membership_revenue + shop_revenue - goods_cost - payroll").cast(MONEY))
    if output_root:
        publish(out, output_root, "profit_and_loss")
    return out


def retention_cohorts(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """For each month's new payers, how many hold a paid membership in every month up to ``as_of``."""
    day = F.lit(to_day(as_of))
    covered = _memberships(spark, root).where(F.col("until").isNotNull() & (F.col("paid") <= day)).select(
        "member_id", _months(F.col("paid"), F.least(F.date_sub("until", 1), day)).alias("month"))
    # A member's months are bounded by the calendar.
    members = covered.groupBy("member_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    active = members.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    grid = sizes.select("cohort", "members", _months(F.col("cohort"), day).alias("month"))
    held = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "members", held.alias("active"), (held / F.col("members")).alias("retention"))


# Reference SQL (DuckDB, tables as views under their names); tests compare the jobs with it.

_COVERED = f"""
  SELECT p.member_id, {S.day_first('p.date')} AS paid, CAST({S.day_first('p.date')} + to_months(k.duration) AS DATE) AS until,
         (coalesce(p.amount, 0) - coalesce(p.package_discount, 0)) + (coalesce(p.additional_cost, 0) - coalesce(p.additional_discount, 0)) AS total
  FROM payments p LEFT JOIN (SELECT * FROM ({S.PACKAGE_TERMS}) WHERE duration >= 1) k ON k.name = p.package"""

RETENTION_COHORTS_SQL = f"""
WITH c AS (SELECT member_id, paid, until FROM ({_COVERED}) WHERE paid <= DATE '2025-12-31' AND until IS NOT NULL),
f AS (SELECT member_id, CAST(date_trunc('month', min(paid)) AS DATE) AS cohort FROM c GROUP BY 1),
g AS (SELECT cohort, count(*) AS members FROM f GROUP BY 1),
m AS (SELECT cohort, members, CAST(unnest(generate_series(cohort, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM g),
a AS (SELECT f.cohort, m.month, count(DISTINCT c.member_id) AS active FROM c JOIN f USING (member_id) JOIN m ON m.cohort = f.cohort
      AND c.until > m.month AND c.paid < m.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT m.cohort, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since, m.members, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / m.members AS retention FROM m LEFT JOIN a ON a.cohort = m.cohort AND a.month = m.month"""

EARNED_REVENUE_SQL = f"""
WITH c AS (SELECT paid, coalesce(until, paid + 1) AS until, CAST(total * 100 AS BIGINT) AS cents FROM ({_COVERED}) WHERE paid IS NOT NULL),
m AS (SELECT *, CAST(unnest(generate_series(date_trunc('month', paid), date_trunc('month', until - 1), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
d AS (SELECT *, until - paid AS days, greatest(0, month - paid) AS before, least(CAST(month + INTERVAL 1 MONTH AS DATE), until) - paid AS after FROM m),
e AS (SELECT month, CASE WHEN before = 0 THEN cents ELSE 0 END AS billed, sign(cents) * (((abs(cents) * after * 2 + days) // (2 * days)) - ((abs(cents) * before * 2 + days) // (2 * days))) AS earned
      FROM d),
s AS (SELECT month, sum(billed) AS billed, sum(earned) AS earned FROM e GROUP BY 1)
SELECT month, CAST(billed * 0.01 AS DECIMAL(18,2)) AS billed, CAST(earned * 0.01 AS DECIMAL(18,2)) AS earned,
       CAST(sum(billed - earned) OVER (ORDER BY month) * 0.01 AS DECIMAL(18,2)) AS deferred FROM s"""
