"""Billing jobs: membership status, dues, receipts and the payments ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberflow.functions.parsing import day_first_date, is_blank, iso_or_day_first_date, plain_decimal
from memberflow.functions.text import money_text
from memberflow.operators import billing as B
from memberflow.operators import visits as V
from memberflow.operators.sequences import number_rows
from memberflow.operators.tables import append_rows, delete_by_key, update_by_key
from memberflow.plans import REPORT_CLOCK, REPORT_MONTH
from memberflow.plans import sqlparts as S
from memberflow.plans.common import attach_row, month_bounds, month_calendar, t, to_day
from memberflow.schemas import MONEY
from memberflow.sources.ledger import latest_payments, payments_between
from memberflow.sources.sinks import append, publish, read_appended


def membership_status(spark: SparkSession, root: str, as_of=REPORT_CLOCK,
                      output_root: str | None = None, store: str | None = None) -> DataFrame:
    """Paid or Pending, expiry and days left for every member at the clock ``as_of``.

    With ``output_root``, writes the ``membership_status`` table for that clock.
    With a refreshed ledger ``store``, reads one payment a member and those
    appended since, not the whole ledger.
    """
    out = B.membership_status(t(spark, root, "members"), latest_payments(spark, root, store),
                              t(spark, root, "packages"), as_of)
    if output_root:
        publish(out, output_root, "membership_status")
    return out


def pending_dues(spark: SparkSession, root: str, as_of=REPORT_CLOCK) -> DataFrame:
    """Pending members with the amount due at their package's current price."""
    status = membership_status(spark, root, as_of)
    prices = B.package_terms(t(spark, root, "packages")).select(
        F.col("name").alias("package"), F.col("price").alias("amount_due"))
    return (status.where(F.col("status") == "Pending").join(prices, "package", "left")
            .select("member_id", "member_name", "package", "amount_due"))


def dues_aging(spark: SparkSession, root: str, as_of=REPORT_CLOCK) -> DataFrame:
    """Pending members counted by days since expiry; never-paid members apart."""
    as_of_day = to_day(as_of)
    status = membership_status(spark, root, as_of).where(F.col("status") == "Pending")
    overdue = F.greatest(F.lit(0), F.datediff(F.lit(as_of_day), F.col("expiry_date")))
    bucket = (F.when(F.col("expiry_date").isNull(), F.lit("never_paid"))
              .when(overdue <= 30, F.lit("0-30")).when(overdue <= 60, F.lit("31-60"))
              .when(overdue <= 90, F.lit("61-90")).when(overdue <= 365, F.lit("91-365"))
              .otherwise(F.lit("over_365")))
    return (status.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("member_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount_sum")))


def expiring_soon(spark: SparkSession, root: str, as_of=REPORT_CLOCK, days: int = 7) -> DataFrame:
    """Paid members with 1 to ``days`` days left, with their current phone."""
    status = membership_status(spark, root, as_of)
    phones = t(spark, root, "members").select("member_id", "phone")
    return (status.where((F.col("status") == "Paid") & F.col("remaining_days").between(1, days))
            .join(phones, "member_id", "left")
            .select("member_id", "member_name", "phone", "package", "expiry_date", "remaining_days"))


def member_roster(spark: SparkSession, root: str) -> DataFrame:
    """The member list's display columns with the package's current price."""
    prices = B.package_terms(t(spark, root, "packages")).select(
        F.col("name").alias("package"), F.col("price").alias("package_price"))
    return (t(spark, root, "members").join(prices, "package", "left")
            .select("member_id", "name", "phone", "package", "join_date", "status", "package_price"))


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Receipt figures of every payment: net package, net extras, receipt and stored totals."""
    return B.receipt_figures(t(spark, root, "payments")).select(
        "_seq", "net_package", "net_extras", "receipt_total", "stored_total")


def percent_discount_totals(requests: DataFrame) -> DataFrame:
    """Pricing with a percentage discount: (package + extras) x (1 - pct / 100),
    rounded half away from zero to cents.

    ``requests`` has ``request_id, package_amount, additional_cost, pct``;
    missing amounts and percentages count as 0, and a percentage above 100
    gives a negative total.
    """
    base = B.money0("package_amount") + B.money0("additional_cost")
    total = F.round(base * (F.lit(1) - B.money0("pct") / F.lit(100)), 2).cast(MONEY)
    return requests.select("request_id", total.alias("total"))


def payment_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One plain-text receipt per payment, ten 'Label: value' lines."""
    p = B.receipt_figures(t(spark, root, "payments"))

    def txt(c):
        return F.coalesce(F.col(c), F.lit(""))

    lines = [F.concat(F.lit("Date: "), txt("date")),
             F.concat(F.lit("Member: "), txt("member_name")),
             F.concat(F.lit("Package: "), txt("package")),
             F.concat(F.lit("Amount: "), money_text("amount")),
             F.concat(F.lit("Package discount: "), money_text("package_discount")),
             F.concat(F.lit("Additional cost: "), money_text("additional_cost")),
             F.concat(F.lit("Additional discount: "), money_text("additional_discount")),
             F.concat(F.lit("Total: "), money_text("receipt_total")),
             F.concat(F.lit("Status: "), txt("status")),
             F.concat(F.lit("Comments: "), txt("comments"))]
    return p.select("_seq", F.concat_ws("\n", *lines).alias("receipt_text"))


def first_payment_matches(keys: DataFrame, payments: DataFrame) -> DataFrame:
    """For each key row (``request_id, member_id, pay_date``), the smallest ledger
    ``_seq`` with that member and that day-first date, as a receipt reprint finds
    it; NULL when nothing matches.  The ledger is reduced to one row per
    (member, date) before the join."""
    firsts = (payments.select("member_id", day_first_date("date").alias("pay_date"), "_seq")
              .where(F.col("pay_date").isNotNull())
              .groupBy("member_id", "pay_date").agg(F.min("_seq").alias("payment_seq")))
    return keys.join(firsts, ["member_id", "pay_date"], "left").select("request_id", "payment_seq")


def member_payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Per member id in the ledger: payments, dated payments, first and last dates,
    the sum of readable stored totals and the last ``_seq``."""
    p = t(spark, root, "payments").select(
        "member_id", "_seq", day_first_date("date").alias("d"), plain_decimal("total").alias("v"))
    return p.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.count("d").alias("dated_count"),
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("total_paid"),
        F.max("_seq").alias("last_seq"))


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ledger rows equal in every stored field but ``_seq``."""
    p = t(spark, root, "payments")
    fields = [c for c in p.columns if c != "_seq"]
    amount0 = B.money0("amount")
    return (p.groupBy(*fields)
            .agg(F.min("_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
                 F.sum(amount0).alias("_all"), F.min_by(amount0, "_seq").alias("_first"))
            .where(F.col("copies") >= 2)
            .select("first_seq", "member_id", "copies",
                    (F.col("_all") - F.col("_first")).cast(MONEY).alias("extra_amount")))


def revenue_audit(spark: SparkSession, root: str, month: str = "2025-02",
                  output_root: str | None = None, store: str | None = None) -> DataFrame:
    """Reconcile a month's membership revenue: all rows, month rows, unreadable
    totals among them and the sum of the rest.  With ``output_root``, writes the
    month's rows with an ``is_nan`` flag.  ``store`` is a refreshed ledger store,
    of which only the month is read."""
    rows = payments_between(spark, root, *month_bounds(month), store).withColumns(
        {"pay_date": day_first_date("date"), "total_value": plain_decimal("total")})
    if output_root:
        publish(rows.withColumn("is_nan", F.col("total_value").isNull()), output_root, "revenue_audit_rows")
    # Counting all rows reads no column.
    return attach_row(t(spark, root, "payments").agg(F.count(F.lit(1)).alias("all_rows")), rows.agg(
        F.count(F.lit(1)).alias("month_rows"), F.count(F.when(F.col("total_value").isNull(), F.lit(1))).alias("bad_totals"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(MONEY).alias("total_sum")))


def verify_payments(spark: SparkSession, root: str, month: str = "2025-02") -> DataFrame:
    """Payments whose raw date text ends in the month's ``-MM-yyyy`` suffix."""
    start, _ = month_bounds(month)
    suffix = f"-{start.month:02d}-{start.year:04d}"
    return (t(spark, root, "payments").where(F.col("date").endswith(suffix))
            .select("_seq", "member_id", "date", "total"))


def revenue_trend(spark: SparkSession, root: str, as_of=REPORT_CLOCK, months: int = 6,
                  step: str = "month", store: str | None = None) -> DataFrame:
    """Net membership revenue for each of the last ``months`` calendar months,
    oldest first, zero-filled.

    ``step='30d'`` instead steps back 30 days at a time from ``as_of`` and
    reports the month of each step, as the original dashboard did; that
    repeats or skips a month when 30 days do not match the calendar.
    ``store`` is a refreshed ledger store, of which only these months are read.
    """
    last = to_day(as_of).replace(day=1)
    # No calendar month is shorter than 28 days, so this reaches the first month reported.
    first = (last - dt.timedelta(days=31 * months)).replace(day=1)
    if step == "month":
        cal = month_calendar(spark, last, months)
    else:
        day = to_day(as_of)
        cal = spark.range(months).select(
            F.trunc(F.date_sub(F.lit(day), (F.lit(months - 1) - F.col("id")).cast("int") * 30), "month")
            .alias("month"), F.col("id").alias("_i"))
    p = payments_between(spark, root, first, month_bounds(f"{last:%Y-%m}")[1], store).select(
        F.trunc(day_first_date("date"), "month").alias("month"), plain_decimal("total").alias("v"))
    sums = p.groupBy("month").agg(F.sum("v").alias("revenue"))
    return (cal.join(sums, "month", "left")
            .select("month", F.date_format("month", "MMMM").alias("month_name"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")))


def member_growth(spark: SparkSession, root: str, as_of=REPORT_CLOCK, months: int = 6) -> DataFrame:
    """New members per joining month over the last ``months`` months, zero-filled."""
    last = to_day(as_of).replace(day=1)
    cal = month_calendar(spark, last, months)
    joins = (t(spark, root, "members").select(F.trunc(day_first_date("join_date"), "month").alias("month"))
             .where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("n")))
    return cal.join(joins, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("new_members"))


def package_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Members per package name (exact match), in the package list's order."""
    terms = B.package_terms(t(spark, root, "packages")).select(
        F.col("name").alias("package"), "package_order")
    counts = (t(spark, root, "members").where(F.col("package").isNotNull())
              .groupBy("package").agg(F.count(F.lit(1)).alias("members")))
    return counts.join(terms, "package").select("package", "members", "package_order")


def revenue_by_package_month(spark: SparkSession, root: str) -> DataFrame:
    """Payments, gross amount and net total per calendar month and package."""
    p = t(spark, root, "payments").select(
        "package", "amount", F.trunc(day_first_date("date"), "month").alias("month"),
        plain_decimal("total").alias("v")).where(F.col("month").isNotNull())
    return p.groupBy("month", "package").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("gross"),
        F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("net"))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue by year and package, by year, and overall, in one result; an empty ledger still has its overall row."""
    p = t(spark, root, "payments").select(
        "package", F.year(day_first_date("date")).alias("year"), plain_decimal("total").alias("v")
    ).where(F.col("year").isNotNull())
    figures = [F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("net")]
    level = F.when(F.grouping_id("year", "package") == 0, F.lit("year_package")).otherwise(F.lit("year")).alias("level")
    parts = p.groupingSets([("year", "package"), ("year",)], "year", "package").agg(level, *figures)
    overall = p.agg(*figures).select(F.lit("all").alias("level"), F.lit(None).cast("int").alias("year"),
                                     F.lit(None).cast("string").alias("package"), "payments", "net")
    return parts.select("level", "year", "package", "payments", "net").union(overall)


def staff_kpis(spark: SparkSession, root: str, month: str = REPORT_MONTH, store: str | None = None) -> DataFrame:
    """Staff dashboard: member and package counts, the month's gross dues (from a refreshed ledger ``store``, if given)."""
    members = t(spark, root, "members").agg(F.count(F.lit(1)).alias("total_members"))
    packages = t(spark, root, "packages").agg(F.count(F.lit(1)).alias("total_packages"))
    p = payments_between(spark, root, *month_bounds(month), store)
    revenue = p.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("monthly_revenue"))
    return attach_row(attach_row(members, packages), revenue)


def payment_preview(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` appended payments' date and total texts, ranked by ``_seq``."""
    head = t(spark, root, "payments").select("_seq", "date", "total").orderBy("_seq").limit(k)
    return head.select(F.row_number().over(Window.orderBy("_seq")).cast("int").alias("rank"),
                       "_seq", "date", "total")


def judge_payment_requests(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Payment requests as ledger entries with the member's current name and package, or a ``reject_reason``.

    Refused are requests of unknown members (``member``) and those with an
    unreadable date (``date``); a missing date is the request's own day.
    """
    known = members.select("member_id", F.col("name").alias("member_name"), F.col("package").alias("package"),
                           F.lit(True).alias("_known"))
    parsed = iso_or_day_first_date("payment_date")
    reason = (F.when(F.col("member_id").isNull() | F.col("_known").isNull(), F.lit("member"))
              .when(~is_blank("payment_date") & parsed.isNull(), F.lit("date")))
    judged = requests.join(known, "member_id", "left").withColumn("reject_reason", reason)
    entry = {"member_name": F.col("member_name"), "package": F.col("package"), "amount": B.money0("package_amount").cast(MONEY),
             **{c: B.money0(c).cast(MONEY) for c in ("additional_cost", "package_discount", "additional_discount")},
             "date": F.coalesce(parsed, F.to_date("requested_at")), "comments": F.col("comments"),
             "total": B.stored_total("package_amount"), "status": F.lit("Paid"), "remaining_days": F.lit(30)}
    return judged.select("request_id", "member_id", *(F.when(F.col("reject_reason").isNull(), value).alias(name) for name, value in entry.items()),
                         "reject_reason")


def number_payments(accepted: DataFrame, top: int) -> DataFrame:
    """Accepted requests as ledger rows after row ``top``, in request order, each with its ``request_id``."""
    rows = number_rows(accepted, "request_id", start=top + 1, out="_seq")
    return rows.select("member_id", "member_name", "package", "amount", "additional_cost", "package_discount", "additional_discount",
                       F.date_format("date", "dd-MM-yyyy").alias("date"), "comments", "status", "remaining_days",
                       F.col("total").cast("string").alias("total"), "_seq", "request_id")


def record_payments(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Record the payment requests, as :func:`judge_payment_requests` judges them.

    With ``output_root``, appends accepted requests to the ledger additions
    there with ``_seq`` after the current maximum, in request order, each with
    its ``request_id``; requests already recorded are not recorded again.
    """
    out = judge_payment_requests(t(spark, root, "payment_requests"), t(spark, root, "members"))
    if output_root:
        recorded = read_appended(spark, output_root, "payments")
        accepted = out.where(F.col("reject_reason").isNull())
        top = t(spark, root, "payments").agg(F.max("_seq")).collect()[0][0] or 0
        if recorded is not None:
            accepted = accepted.join(recorded.select("request_id"), "request_id", "left_anti")
            top = max(top, recorded.agg(F.max("_seq")).collect()[0][0] or 0)
        append(number_payments(accepted, top), output_root, "payments")
        publish(out.where(F.col("reject_reason").isNotNull()).drop("comments"), output_root, "payment_request_rejects")
    return out.drop("comments")


def member_360(spark: SparkSession, root: str, as_of=REPORT_CLOCK, recent_days: int = 30) -> DataFrame:
    """One profile row per member: status, last visit, recent visits and lifetime dues."""
    as_of_day = to_day(as_of)
    members = t(spark, root, "members").select("member_id")
    status = membership_status(spark, root, as_of).select("member_id", "status", "remaining_days")
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    first_recent = as_of_day - dt.timedelta(days=recent_days - 1)
    v = visits.groupBy("member_id").agg(
        F.max("visit_date").alias("last_visit"),
        F.count(F.when(F.col("visit_date").between(F.lit(first_recent), F.lit(as_of_day)), F.lit(1))).alias("visits_30d"))
    p = (t(spark, root, "payments").select("member_id", plain_decimal("total").alias("v"))
         .groupBy("member_id").agg(F.count(F.lit(1)).alias("payments"),
                                   F.sum("v").alias("lifetime_paid")))
    return (members.join(status, "member_id", "left").join(v, "member_id", "left")
            .join(p, "member_id", "left")
            .select("member_id", "status", "remaining_days", "last_visit",
                    F.coalesce("visits_30d", F.lit(0)).cast("bigint").alias("visits_30d"),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("lifetime_paid", F.lit(0)).cast(MONEY).alias("lifetime_paid")))


def update_package_list(packages: DataFrame, additions: DataFrame, edits: DataFrame, deletions: DataFrame,
                        output_root: str | None = None) -> DataFrame:
    """Edit, delete and add packages, matching names exactly.

    ``edits`` have name, form_id and the columns they set, on every row of that
    name; ``deletions`` have the name; ``additions`` follow the rows that are
    left, in ``_seq`` order.  With ``output_root``, writes a new version of the list.
    """
    fields = [c for c in packages.columns if c in edits.columns and c not in ("name", "_seq")]
    edited = update_by_key(packages, edits, "name", fields, "form_id").select(*packages.columns)
    out = append_rows(delete_by_key(edited, deletions, "name"), additions).select(*packages.columns)
    if output_root:
        publish(out, output_root, "packages")
    return out


def member_churn_report(spark: SparkSession, root: str, as_of=REPORT_CLOCK, renewal_days: int = 30) -> DataFrame:
    """Members whose membership lapsed and who did not renew within ``renewal_days``, by month.

    A membership lapses on a payment's expiry if no payment made by the end of
    the renewal days reaches beyond it.  Expiries that could still be renewed at
    ``as_of`` do not count.
    """
    terms = B.package_terms(t(spark, root, "packages")).select(F.col("name").alias("package"), "duration", "package_order")
    paid = (t(spark, root, "payments").select("member_id", "package", "_seq", day_first_date("date").alias("day"))
            .join(terms, "package").join(t(spark, root, "members").select("member_id").distinct(), "member_id", "left_semi")
            .withColumn("expiry", F.add_months("day", F.col("duration"))).where("expiry is not null")
            .select("member_id", "day", "expiry", "package_order", "_seq").repartition("member_id"))
    # One row per member and day or expiry: the calendar bounds a member's window.
    # Hardly two payments fall together, so they are dealt out by member before they are grouped:
    # a task then holds its share of the members, not all groups of an input file.  Packages go by
    # number until the end, as Spark would sort the payments to keep the last of their names.
    days = paid.groupBy("member_id", "day").agg(F.max("expiry").alias("reach")).select(
        "member_id", "day", "reach", F.lit(None).cast("date").alias("expiry"), F.lit(None).cast("bigint").alias("package_order"))
    expiries = paid.groupBy("member_id", "expiry").agg(F.max_by("package_order", "_seq").alias("package_order")).select(
        "member_id", F.date_add("expiry", renewal_days).alias("day"), F.lit(None).cast("date").alias("reach"), "expiry", "package_order")
    so_far = Window.partitionBy("member_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lapsed = (days.union(expiries).withColumn("reached", F.max("reach").over(so_far))
              .where((F.col("reached") <= F.col("expiry")) & (F.date_add("expiry", renewal_days) < F.lit(to_day(as_of))))
              .select(F.trunc("expiry", "month").alias("month"), "member_id", F.col("expiry").alias("lapsed_on"), "package_order"))
    per_month = lapsed.groupBy("month").agg(F.count(F.lit(1)).alias("lapsed_in_month"))
    return lapsed.join(F.broadcast(per_month), "month").join(terms, "package_order").select(
        "month", "member_id", "lapsed_on", F.col("package").alias("last_package"), "lapsed_in_month")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above
# at their default clocks; tests compare each job with it.

MEMBERSHIP_STATUS_SQL = S.membership_status()

PENDING_DUES_SQL = f"""
WITH status AS ({S.membership_status()}), terms AS ({S.PACKAGE_TERMS})
SELECT s.member_id, s.member_name, s.package, t.price AS amount_due
FROM status s LEFT JOIN terms t ON t.name = s.package WHERE s.status = 'Pending'"""

DUES_AGING_SQL = f"""
WITH status AS ({S.membership_status()}),
b AS (SELECT *, greatest(0, date_diff('day', expiry_date, DATE '2025-12-31')) AS od FROM status WHERE status = 'Pending')
SELECT CASE WHEN expiry_date IS NULL THEN 'never_paid' WHEN od <= 30 THEN '0-30' WHEN od <= 60 THEN '31-60'
            WHEN od <= 90 THEN '61-90' WHEN od <= 365 THEN '91-365' ELSE 'over_365' END AS bucket,
       count(*) AS member_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount_sum
FROM b GROUP BY 1"""

EXPIRING_SOON_SQL = f"""
WITH status AS ({S.membership_status()})
SELECT s.member_id, s.member_name, m.phone, s.package, s.expiry_date, s.remaining_days
FROM status s JOIN members m ON m.member_id = s.member_id
WHERE s.status = 'Paid' AND s.remaining_days BETWEEN 1 AND 7"""

MEMBER_ROSTER_SQL = f"""
WITH terms AS ({S.PACKAGE_TERMS})
SELECT m.member_id, m.name, m.phone, m.package, m.join_date, m.status, t.price AS package_price
FROM members m LEFT JOIN terms t ON t.name = m.package"""

PAYMENT_BREAKDOWN_SQL = """
SELECT _seq,
       CAST(coalesce(amount, 0) - coalesce(package_discount, 0) AS DECIMAL(18,2)) AS net_package,
       CAST(CASE WHEN coalesce(additional_cost, 0) > 0 THEN coalesce(additional_cost, 0) - coalesce(additional_discount, 0)
                 ELSE 0 END AS DECIMAL(18,2)) AS net_extras,
       CAST(coalesce(amount, 0) - coalesce(package_discount, 0)
            + CASE WHEN coalesce(additional_cost, 0) > 0 THEN coalesce(additional_cost, 0) - coalesce(additional_discount, 0)
                   ELSE 0 END AS DECIMAL(18,2)) AS receipt_total,
       CAST(coalesce(amount, 0) - coalesce(package_discount, 0) + coalesce(additional_cost, 0)
            - coalesce(additional_discount, 0) AS DECIMAL(18,2)) AS stored_total
FROM payments"""

MEMBER_PAYMENT_HISTORY_SQL = f"""
SELECT member_id, count(*) AS payment_count, count({S.day_first('date')}) AS dated_count,
       min({S.day_first('date')}) AS first_date, max({S.day_first('date')}) AS last_date,
       CAST(coalesce(sum({S.plain_money('total')}), 0) AS DECIMAL(18,2)) AS total_paid, max(_seq) AS last_seq
FROM payments GROUP BY member_id"""

DUPLICATE_PAYMENTS_SQL = """
WITH g AS (
  SELECT *, count(*) OVER w AS copies, min(_seq) OVER w AS first_seq
  FROM payments
  WINDOW w AS (PARTITION BY member_id, member_name, package, amount, additional_cost, package_discount,
               additional_discount, date, comments, status, remaining_days, total))
SELECT first_seq, any_value(member_id) AS member_id, any_value(copies) AS copies,
       CAST(sum(CASE WHEN _seq <> first_seq THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(18,2)) AS extra_amount
FROM g WHERE copies >= 2 GROUP BY first_seq"""

REVENUE_AUDIT_SQL = f"""
WITH p AS (SELECT {S.day_first('date')} AS d, {S.plain_money('total')} AS v FROM payments),
m AS (SELECT *, d >= DATE '2025-02-01' AND d < DATE '2025-03-01' AS in_month FROM p)
SELECT count(*) AS all_rows, count(*) FILTER (WHERE in_month) AS month_rows,
       count(*) FILTER (WHERE in_month AND v IS NULL) AS bad_totals,
       CAST(coalesce(sum(v) FILTER (WHERE in_month), 0) AS DECIMAL(18,2)) AS total_sum
FROM m"""

VERIFY_PAYMENTS_SQL = """
SELECT _seq, member_id, date, total FROM payments WHERE suffix(date, '-02-2025')"""

REVENUE_TREND_SQL = f"""
WITH months AS (SELECT CAST(DATE '2025-07-01' + to_months(i) AS DATE) AS month FROM range(6) t(i)),
p AS (SELECT CAST(date_trunc('month', {S.day_first('date')}) AS DATE) AS month, {S.plain_money('total')} AS v FROM payments)
SELECT m.month, strftime(m.month, '%B') AS month_name,
       CAST(coalesce((SELECT sum(v) FROM p WHERE p.month = m.month), 0) AS DECIMAL(18,2)) AS revenue
FROM months m"""

MEMBER_GROWTH_SQL = f"""
WITH months AS (SELECT CAST(DATE '2025-07-01' + to_months(i) AS DATE) AS month FROM range(6) t(i)),
j AS (SELECT CAST(date_trunc('month', {S.day_first('join_date')}) AS DATE) AS month FROM members)
SELECT m.month, (SELECT count(*) FROM j WHERE j.month = m.month) AS new_members FROM months m"""

PACKAGE_DISTRIBUTION_SQL = f"""
WITH terms AS ({S.PACKAGE_TERMS})
SELECT m.package, count(*) AS members, any_value(t.package_order) AS package_order
FROM members m JOIN terms t ON t.name = m.package GROUP BY m.package"""

REVENUE_BY_PACKAGE_MONTH_SQL = f"""
WITH p AS (SELECT package, amount, CAST(date_trunc('month', {S.day_first('date')}) AS DATE) AS month,
                  {S.plain_money('total')} AS v FROM payments)
SELECT month, package, count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS gross,
       CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS net
FROM p WHERE month IS NOT NULL GROUP BY month, package"""

REVENUE_ROLLUP_SQL = f"""
WITH p AS (SELECT package, year({S.day_first('date')}) AS y, {S.plain_money('total')} AS v FROM payments),
q AS (SELECT * FROM p WHERE y IS NOT NULL)
SELECT 'year_package' AS level, CAST(y AS INTEGER) AS year, package, count(*) AS payments,
       CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS net FROM q GROUP BY y, package
UNION ALL
SELECT 'year', CAST(y AS INTEGER), NULL, count(*), CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) FROM q GROUP BY y
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) FROM q"""

STAFF_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM members) AS total_members, (SELECT count(*) FROM packages) AS total_packages,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM payments
        WHERE {S.day_first('date')} >= DATE '2025-11-01' AND {S.day_first('date')} < DATE '2025-12-01')
       AS monthly_revenue"""

PAYMENT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _seq) AS INTEGER) AS rank, _seq, date, total
FROM payments ORDER BY _seq LIMIT 10"""

PAYMENT_RECEIPTS_SQL = """
SELECT _seq, concat_ws(chr(10),
  'Date: ' || coalesce(date, ''), 'Member: ' || coalesce(member_name, ''), 'Package: ' || coalesce(package, ''),
  'Amount: ' || CAST(CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS VARCHAR),
  'Package discount: ' || CAST(CAST(coalesce(package_discount, 0) AS DECIMAL(18,2)) AS VARCHAR),
  'Additional cost: ' || CAST(CAST(coalesce(additional_cost, 0) AS DECIMAL(18,2)) AS VARCHAR),
  'Additional discount: ' || CAST(CAST(coalesce(additional_discount, 0) AS DECIMAL(18,2)) AS VARCHAR),
  'Total: ' || CAST(CAST(coalesce(amount, 0) - coalesce(package_discount, 0)
      + CASE WHEN coalesce(additional_cost, 0) > 0 THEN coalesce(additional_cost, 0) - coalesce(additional_discount, 0)
             ELSE 0 END AS DECIMAL(18,2)) AS VARCHAR),
  'Status: ' || coalesce(status, ''), 'Comments: ' || coalesce(comments, '')) AS receipt_text
FROM payments"""

MEMBER_360_SQL = f"""
WITH status AS ({S.membership_status()}), v AS ({S.member_visits()}),
vv AS (SELECT member_id, max(visit_date) AS last_visit,
              count(*) FILTER (WHERE visit_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31') AS n30
       FROM v GROUP BY member_id),
pp AS (SELECT member_id, count(*) AS n, sum({S.plain_money('total')}) AS s FROM payments GROUP BY member_id)
SELECT m.member_id, s.status, s.remaining_days, vv.last_visit, coalesce(vv.n30, 0) AS visits_30d,
       coalesce(pp.n, 0) AS payments, CAST(coalesce(pp.s, 0) AS DECIMAL(18,2)) AS lifetime_paid
FROM members m LEFT JOIN status s USING (member_id) LEFT JOIN vv USING (member_id) LEFT JOIN pp USING (member_id)"""

MEMBER_CHURN_REPORT_SQL = f"""
WITH terms AS ({S.PACKAGE_TERMS}),
p AS (SELECT p.member_id, p.package, p._seq, {S.day_first('p.date')} AS day,
             CAST({S.day_first('p.date')} + to_months(t.duration) AS DATE) AS expiry
      FROM payments p JOIN terms t ON t.name = p.package WHERE p.member_id IN (SELECT member_id FROM members)),
e AS (SELECT member_id, expiry, arg_max(package, _seq) AS last_package FROM p WHERE expiry IS NOT NULL GROUP BY 1, 2),
r AS (SELECT * FROM e WHERE expiry < DATE '2025-12-01' AND NOT EXISTS (
        SELECT 1 FROM p WHERE p.member_id = e.member_id AND p.day <= e.expiry + 30 AND p.expiry > e.expiry))
SELECT CAST(date_trunc('month', expiry) AS DATE) AS month, member_id, expiry AS lapsed_on, last_package,
       count(*) OVER (PARTITION BY date_trunc('month', expiry)) AS lapsed_in_month FROM r"""
