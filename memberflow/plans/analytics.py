"""Behaviour segments, forecasts, lapse scores and payment anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberflow.functions.parsing import day_first_date, plain_decimal
from memberflow.operators import billing as B
from memberflow.operators import carts as C
from memberflow.operators import stock as K
from memberflow.operators import visits as V
from memberflow.operators.quality import failed_checks
from memberflow.operators.sequences import number_rows, running
from memberflow.plans import REPORT_CLOCK
from memberflow.plans.common import t, to_day, ts_range
from memberflow.schemas import MONEY, QTY
from memberflow.session import materialize


def _nearest(centres, x1="z1", x2="z2"):
    """Index of the nearest centre by squared distance, ties to the lower index."""
    dist = [(F.col(x1) - F.lit(a)) ** 2 + (F.col(x2) - F.lit(b)) ** 2 for a, b in centres]
    expr = None
    for j in range(len(centres) - 1):
        cond = None
        for k in range(j + 1, len(centres)):
            c = dist[j] <= dist[k]
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(j)) if expr is None else expr.when(cond, F.lit(j))
    return expr.otherwise(F.lit(len(centres) - 1))


def member_segments(spark: SparkSession, root: str, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Four behaviour segments of visiting members by visit count and mean visit
    length, with a fully specified k-means.

    Features: ``x1`` visits, ``x2`` mean minutes of completed visits (0 if
    none), each standardised by its mean and population deviation.  The
    initial centre ``j`` is the member at position ``floor((2j + 1) n / 2k)``
    in (x1, member_id) order.  Lloyd rounds assign each member to its nearest
    centre (ties to the lower index) and move each centre to its members' mean
    (an empty cluster keeps its centre) until no assignment changes or
    ``max_rounds`` is reached.  Only the k centres travel to the driver.
    """
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    minutes = F.expr("timestampdiff(MICROSECOND, check_in, check_out)") / F.lit(60_000_000.0)
    feats = visits.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("double").alias("x1"),
        F.coalesce(F.avg(minutes), F.lit(0.0)).alias("x2"))
    feats = materialize(feats, "segment-features")
    s = feats.agg(F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.stddev_pop("x1").alias("s1"),
                  F.avg("x2").alias("m2"), F.stddev_pop("x2").alias("s2"),
                  F.max("member_id").alias("top")).collect()[0]
    n = s["n"]
    if not n:
        return feats.select("member_id", F.lit(None).cast("int").alias("cluster"))

    def z(col, m, sd):
        return (F.col(col) - F.lit(m)) / F.lit(sd) if sd else F.lit(0.0)

    pts = feats.select("member_id", "x1", z("x1", s["m1"], s["s1"]).alias("z1"),
                       z("x2", s["m2"], s["s2"]).alias("z2"))
    span = int(s["top"]) + 1
    ordered = number_rows(pts.withColumn("_o", F.col("x1").cast("bigint") * F.lit(span) + F.col("member_id")),
                          "_o", start=0, out="pos")
    wanted = [((2 * j + 1) * n) // (2 * k) for j in range(k)]
    found = {r["pos"]: (r["z1"], r["z2"]) for r in ordered.where(F.col("pos").isin(wanted)).collect()}
    centres = [found[p] for p in wanted]
    previous = used = None
    for _ in range(max_rounds):
        used = centres
        assigned = pts.withColumn("c", _nearest(centres))
        moved_col = F.lit(1)
        if previous is not None:
            moved_col = (_nearest(previous) != F.col("c")).cast("int")
        stats = assigned.groupBy("c").agg(F.avg("z1").alias("a"), F.avg("z2").alias("b"),
                                          F.sum(moved_col).alias("moved")).collect()
        if previous is not None and sum(r["moved"] for r in stats) == 0:
            break
        means = {r["c"]: (r["a"], r["b"]) for r in stats}
        previous, centres = centres, [means.get(j, centres[j]) for j in range(k)]
    return pts.select("member_id", _nearest(used).cast("int").alias("cluster"))


def _day_no(col):
    return F.datediff(col, F.lit(dt.date(1970, 1, 1)))


def membership_periods(payments: DataFrame, packages: DataFrame) -> DataFrame:
    """One row per payment with a readable date and a package duration:
    ``member_id, _seq, start, end, duration, amount, prior_payments, next_start``.

    ``prior_payments`` counts the member's payments on earlier days and
    ``next_start`` is the member's next payment day.  Both come from windows
    over one row per member and payment day, so a member with a huge ledger
    is bounded by the calendar, not by its number of payments.
    """
    terms = B.package_terms(packages).select(F.col("name").alias("package"), "duration")
    p = (payments.select("member_id", "_seq", "package", "amount", day_first_date("date").alias("start"))
         .where(F.col("start").isNotNull()).join(terms, "package")
         .where(F.col("duration").isNotNull()))
    days = p.groupBy("member_id", "start").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("member_id").orderBy("start")
    days = days.select("member_id", "start",
                       F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       .alias("prior_payments"),
                       F.lead("start").over(w).alias("next_start"))
    return p.withColumn("end", F.add_months("start", F.col("duration"))).join(days, ["member_id", "start"])


def _visits_between(periods: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits of each period's member inside [start, end), by a running count per
    member in day order instead of pairing periods with visits."""
    marks = (visits.select("member_id", (_day_no("visit_date") * 2 + 1).alias("o"), F.lit(1).alias("d"),
                           F.lit(None).cast("bigint").alias("_seq"), F.lit(None).cast("string").alias("at"))
             .unionByName(periods.select("member_id", (_day_no("start") * 2).alias("o"), F.lit(0).alias("d"),
                                         "_seq", F.lit("start").alias("at")))
             .unionByName(periods.select("member_id", (_day_no("end") * 2).alias("o"), F.lit(0).alias("d"),
                                         "_seq", F.lit("end").alias("at"))))
    swept = running(marks, ["member_id"], "o", {"cum": ("sum", "d")}).where(F.col("at").isNotNull())
    counts = swept.groupBy("member_id", "_seq").agg(
        (F.max(F.when(F.col("at") == "end", F.col("cum"))) - F.max(F.when(F.col("at") == "start", F.col("cum"))))
        .alias("visits_in_period"))
    return periods.join(counts, ["member_id", "_seq"], "left")


LAPSE_FEATURES = ["f_duration", "f_amount", "f_prior", "f_rate"]


def lapse_periods(spark: SparkSession, root: str, as_of=REPORT_CLOCK) -> DataFrame:
    """Membership periods with their model features and, via ``next_start``,
    what happened after them: ``member_id, _seq, start, end, next_start`` and
    the ``LAPSE_FEATURES`` (package months, amount, earlier payment days and
    visits per day of the period, as far as it has passed at ``as_of``)."""
    members, payments, packages = t(spark, root, "members"), t(spark, root, "payments"), t(spark, root, "packages")
    today = F.lit(to_day(as_of))
    visits = V.member_visits(t(spark, root, "attendance_events"), members).where(F.col("visit_date") <= today)
    periods = _visits_between(membership_periods(payments, packages), visits)
    days = F.greatest(F.datediff(F.least("end", F.date_add(today, 1)), "start"), F.lit(1))
    return periods.select(
        "member_id", "_seq", "start", "end", "next_start",
        F.col("duration").cast("double").alias("f_duration"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("f_amount"),
        F.col("prior_payments").cast("double").alias("f_prior"),
        (F.coalesce(F.col("visits_in_period"), F.lit(0)) / days).cast("double").alias("f_rate"))


def lapse_labels(periods: DataFrame, known_by, horizon_days: int = 60) -> DataFrame:
    """Periods whose outcome is known by ``known_by``, labelled 1 when no next
    payment came within ``horizon_days`` after the period's end."""
    horizon_end = F.date_add("end", horizon_days)
    return periods.where(horizon_end <= F.lit(to_day(known_by))).withColumn(
        "label", (F.col("next_start").isNull() | (F.col("next_start") > horizon_end)).cast("double"))


def fit_lapse_model(train: DataFrame):
    """Scaled features and a logistic regression, fitted with Spark ML."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)


def lapse_prediction(spark: SparkSession, root: str, as_of=REPORT_CLOCK, horizon_days: int = 60) -> DataFrame:
    """Chance that each paid-up member does not renew within ``horizon_days`` of
    expiry.

    Past membership periods whose outcome is known by ``as_of`` are labelled
    (no next payment within the horizon after the period's end) and a logistic
    regression (Spark ML, distributed) learns from the package length, amount,
    number of earlier payment days and visits per day during the period.
    Members who are Paid at ``as_of`` are scored on their current period.
    """
    from pyspark.ml.functions import vector_to_array

    members, payments, packages = t(spark, root, "members"), t(spark, root, "payments"), t(spark, root, "packages")
    feats = materialize(lapse_periods(spark, root, as_of), "lapse-features")
    model = fit_lapse_model(lapse_labels(feats, as_of, horizon_days))
    status = B.membership_status(members, payments, packages, as_of).where(F.col("status") == "Paid")
    last = payments.groupBy("member_id").agg(F.max("_seq").alias("_seq"))
    current = feats.join(last, ["member_id", "_seq"]).join(status.select("member_id", "package", "expiry_date"),
                                                           "member_id")
    scored = model.transform(current)
    return scored.select("member_id", "package", "expiry_date",
                         vector_to_array("probability")[1].alias("lapse_probability"),
                         F.col("f_rate").alias("visits_per_day"), F.col("f_prior").cast("int").alias("prior_payments"))


def checkin_forecast(spark: SparkSession, root: str, days: int = 14, recent_days: int = 28,
                     history_until=None) -> DataFrame:
    """Daily check-ins for the ``days`` days after the feed's last day.

    The level is the mean of the last ``recent_days`` days; each weekday's
    factor is its mean over the whole history divided by the overall mean, so
    a weekly pattern shows only as far as the history supports it.  The series
    is one row per day, so the work after the aggregation is small.
    ``history_until`` ends the history early, to check forecasts against the
    days that followed.
    """
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    daily = visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("n"))
    if history_until is not None:
        daily = daily.where(F.col("visit_date") <= F.lit(to_day(history_until)))
    bounds = daily.agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last")).collect()[0]
    if bounds["last"] is None:
        return spark.createDataFrame([], "forecast_date date, weekday int, forecast double, recent_average double")
    first, last = bounds["first"], bounds["last"]
    span = (last - first).days + 1
    cal = spark.range(span).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("visit_date"))
    series = (cal.join(daily, "visit_date", "left")
              .select("visit_date", F.coalesce("n", F.lit(0)).cast("double").alias("n"),
                      (F.weekday("visit_date") + 1).alias("weekday")))
    recent_start = last - dt.timedelta(days=recent_days - 1)
    level = series.agg(F.avg(F.when(F.col("visit_date") >= F.lit(recent_start), F.col("n"))).alias("level"),
                       F.avg("n").alias("overall"))
    profile = series.groupBy("weekday").agg(F.avg("n").alias("weekday_mean"))
    ahead = spark.range(1, days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date"))
    factor = F.when(F.col("overall") > 0, F.col("weekday_mean") / F.col("overall")).otherwise(F.lit(1.0))
    return (ahead.withColumn("weekday", (F.weekday("forecast_date") + 1).cast("int"))
            .join(profile, "weekday").join(F.broadcast(level), how="cross")
            .select("forecast_date", "weekday", (F.col("level") * factor).alias("forecast"),
                    F.col("level").alias("recent_average")))


def item_demand_forecast(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Servings each stock item will need next week: the mean weekly need of
    accepted sales over the last ``weeks`` complete weeks, beside the stock left
    after settlement and whether it falls short."""
    h, ce = t(spark, root, "sale_headers"), t(spark, root, "cart_events")
    inv, prod = t(spark, root, "inventory"), t(spark, root, "custom_products")
    last_week = h.agg(F.date_trunc("week", F.max("ts")).cast("date")).first()[0]
    if last_week is None:
        return spark.createDataFrame([], "item_id long, stock_type string, forecast_servings decimal(18,3), "
                                         "closing decimal(18,3), short boolean")
    verdicts, closing = K.settle_sales(h, C.resolve_carts(ce), inv, prod)
    # All sales settle, but only those of the last weeks count towards the mean.
    counted = (h.where(ts_range("ts", last_week - dt.timedelta(weeks=weeks), last_week)).select("sale_id")
               .join(verdicts.where("accepted"), "sale_id", "left_semi"))
    lines = C.resolve_carts(ce.join(counted, "sale_id", "left_semi"))
    recent = K.line_needs(lines, prod).groupBy("item_id").agg(
        (F.sum("need") / F.lit(weeks)).cast(QTY).alias("forecast_servings"))
    names = inv.select(F.col("id").alias("item_id"), "stock_type")
    return (closing.join(names, "item_id").join(recent, "item_id", "left")
            .select("item_id", "stock_type",
                    F.coalesce("forecast_servings", F.lit(0).cast(QTY)).alias("forecast_servings"),
                    F.col("stock").alias("closing"))
            .withColumn("short", F.col("forecast_servings") > F.col("closing")))


def payment_anomalies(spark: SparkSession, root: str, as_of=REPORT_CLOCK, z_limit: float = 5.0) -> DataFrame:
    """Ledger payments that look wrong, each with the list of reasons:
    unknown member or package, an amount far from its package's median (robust
    z-score above ``z_limit``) or more than half away from the median of at
    least four other payments of the member for it, discounts above what they discount, a stored
    total that is unreadable or disagrees with its parts, a future date, or a
    repeated submission of an earlier row."""
    p = t(spark, root, "payments")
    members = t(spark, root, "members").select("member_id", F.lit(True).alias("_m"))
    terms = B.package_terms(t(spark, root, "packages")).select(F.col("name").alias("package"),
                                                               F.lit(True).alias("_p"))
    med = (p.where(F.col("amount").isNotNull()).groupBy("package")
           .agg(F.percentile_approx("amount", 0.5, 10_000).cast("double").alias("med")))
    mad = (p.join(med, "package").groupBy("package")
           .agg(F.percentile_approx(F.abs(F.col("amount").cast("double") - F.col("med")), 0.5, 10_000).alias("mad")))
    own = (p.where(F.col("amount").isNotNull()).groupBy("member_id", "package")
           .agg(F.percentile_approx("amount", 0.5, 10_000).cast("double").alias("own_med"), F.count(F.lit(1)).alias("own_n")))
    fields = [c for c in p.columns if c != "_seq"]
    # Copies are equal in every stored field, NULLs included, so the join back
    # to each group's first row compares NULL-safely.
    firsts = p.groupBy(*fields).agg(F.min("_seq").alias("_first"))
    firsts = firsts.select(*[F.col(c).alias(f"_g_{c}") for c in fields], "_first")
    same = None
    for c in fields:
        cond = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        same = cond if same is None else same & cond
    j = (p.join(firsts, same, "left").drop(*[f"_g_{c}" for c in fields])
         .join(members, "member_id", "left").join(terms, "package", "left").join(med, "package", "left")
         .join(mad, "package", "left").join(own, ["member_id", "package"], "left"))
    stored = plain_decimal("total")
    dev = F.abs(F.col("amount").cast("double") - F.col("med"))
    # A package whose amounts barely vary has a MAD of 0; a floor of 5% of the
    # median keeps ordinary price changes from being flagged there.
    scale = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(0.05) * F.abs(F.col("med")), F.lit(0.01))
    outlier = dev / scale > z_limit
    flags = failed_checks([
        ("unknown_member", F.col("_m").isNull()),
        ("unknown_package", F.col("_p").isNull()),
        ("amount_outlier", outlier),
        ("unlike_own_history", (F.col("own_n") > 4) & (
            F.abs(F.col("amount").cast("double") - F.col("own_med")) > 0.5 * F.abs(F.col("own_med")))),
        ("discount_exceeds_amount", (B.money0("package_discount") > B.money0("amount"))
         | (B.money0("additional_discount") > B.money0("additional_cost"))),
        ("unreadable_total", stored.isNull()),
        ("total_mismatch", stored != B.stored_total()),
        ("future_date", day_first_date("date") > F.lit(to_day(as_of))),
        ("repeat_submission", F.col("_seq") != F.col("_first")),
    ])
    return (j.select("_seq", "member_id", "package", F.col("amount").cast(MONEY).alias("amount"), flags.alias("flags"))
            .where(F.size("flags") > 0))
