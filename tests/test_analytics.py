"""Segments against a plain Lloyd's algorithm; the open-ended jobs' shapes."""

import math

from memberflow.operators import visits as V
from memberflow.plans import analytics
from memberflow.sources.tables import load_table


def _lloyd(points, k=4, rounds=100):
    """points: {member_id: (x1, x2)} -> {member_id: cluster}, following the spec."""
    ids = sorted(points, key=lambda m: (points[m][0], m))
    n = len(ids)

    def stats(i):
        vals = [points[m][i] for m in ids]
        mean = sum(vals) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / n)
        return mean, sd

    (m1, s1), (m2, s2) = stats(0), stats(1)
    z = {m: ((points[m][0] - m1) / s1 if s1 else 0.0, (points[m][1] - m2) / s2 if s2 else 0.0) for m in ids}
    centres = [z[ids[(2 * j + 1) * n // (2 * k)]] for j in range(k)]
    prev = None
    for _ in range(rounds):
        assign = {}
        for m in ids:
            d = [(z[m][0] - a) ** 2 + (z[m][1] - b) ** 2 for a, b in centres]
            assign[m] = d.index(min(d))
        if assign == prev:
            break
        prev = assign
        for j in range(k):
            members = [z[m] for m in ids if assign[m] == j]
            if members:
                centres[j] = (sum(p[0] for p in members) / len(members), sum(p[1] for p in members) / len(members))
    return assign


def test_member_segments_follow_lloyd(spark, sf_small):
    visits = V.member_visits(load_table(spark, sf_small, "attendance_events"), load_table(spark, sf_small, "members"))
    per = {}
    for r in visits.collect():
        n, total, done = per.get(r.member_id, (0, 0.0, 0))
        if r.check_out is not None:
            total += (r.check_out - r.check_in).total_seconds() / 60
            done += 1
        per[r.member_id] = (n + 1, total, done)
    points = {m: (float(n), total / done if done else 0.0) for m, (n, total, done) in per.items()}
    expected = _lloyd(points)
    got = {r.member_id: r.cluster for r in analytics.member_segments(spark, sf_small).collect()}
    assert got == expected


def test_open_jobs_have_rows_and_columns(spark, sf_small):
    fc = analytics.checkin_forecast(spark, sf_small)
    assert fc.count() == 14 and fc.columns[:3] == ["forecast_date", "weekday", "forecast"]
    an = analytics.payment_anomalies(spark, sf_small)
    assert an.where("size(flags) = 0").count() == 0
    lp = analytics.lapse_prediction(spark, sf_small)
    assert lp.where("lapse_probability < 0 or lapse_probability > 1").count() == 0


def test_lapse_model_ranks_held_out_periods(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    periods = analytics.lapse_periods(spark, f"{data_dir}/sf0.01")
    labelled = analytics.lapse_labels(periods, "2025-12-31")
    train = labelled.where(F.col("end") < F.lit("2025-03-01"))
    held_out = labelled.where(F.col("end") >= F.lit("2025-03-01"))
    model = analytics.fit_lapse_model(train)
    assert BinaryClassificationEvaluator().evaluate(model.transform(held_out)) > 0.6


def test_checkin_forecast_holds_up_on_held_out_days(spark, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    root, cut = f"{data_dir}/sf0.01", dt.date(2025, 12, 17)
    forecast = {r.forecast_date: r.forecast
                for r in analytics.checkin_forecast(spark, root, history_until=cut).collect()}
    visits = V.member_visits(load_table(spark, root, "attendance_events"), load_table(spark, root, "members"))
    daily = {r.visit_date: r.n for r in visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    recent = [n for d, n in daily.items() if 0 <= (cut - d).days < 56]
    naive = sum(recent) / len(recent)
    err = sum(abs(forecast[d] - daily.get(d, 0)) for d in forecast) / len(forecast)
    naive_err = sum(abs(naive - daily.get(d, 0)) for d in forecast) / len(forecast)
    assert len(forecast) == 14 and err <= 1.1 * naive_err


def test_visit_rate_of_running_periods(spark, workdir):
    import datetime as dt

    from tests.helpers import write_tables

    # A made-up member who comes every other day, half-way through the second period.
    start = dt.datetime(2025, 1, 1, 9)
    write_tables(spark, workdir, {
        "members": [{"member_id": 1}], "packages": [{"name": "Monthly", "duration": 1, "_seq": 1}],
        "payments": [{"member_id": 1, "package": "Monthly", "date": d, "_seq": i} for i, d in enumerate(["01-01-2025", "01-02-2025"])],
        "attendance_events": [{"event_id": i, "member_id": 1, "action": "check_in", "ts": start + dt.timedelta(days=2 * i)} for i in range(60)]})
    rates = [r.f_rate for r in analytics.lapse_periods(spark, workdir, "2025-02-14").orderBy("start").collect()]
    assert all(abs(rate - 0.5) < 0.04 for rate in rates)


def test_payment_unlike_the_members_own(spark, workdir):
    from tests.helpers import money, write_tables

    # Made-up members: prices for the package differ widely, but each member pays a steady one.
    rows = [{"member_id": m, "package": "Family", "amount": money(1000 * m), "date": f"{d:02}-03-2024", "total": f"{1000 * m}"}
            for m in range(1, 8) for d in range(1, 8)]
    rows.append(dict(rows[0], amount=money(4000), total="4000", date="09-03-2024"))
    write_tables(spark, workdir, {
        "payments": [dict(r, _seq=i) for i, r in enumerate(rows)], "members": [{"member_id": m} for m in range(1, 8)],
        "packages": [{"name": "Family", "duration": 1, "_seq": 1}]})
    assert {r._seq: r.flags for r in analytics.payment_anomalies(spark, workdir).collect()} == {len(rows) - 1: ["unlike_own_history"]}


def test_payment_anomaly_flags(spark, workdir):
    from tests.helpers import money, write_tables

    # Made-up ledger rows for the test, one per kind of anomaly.
    base = {"member_id": 1, "package": "Monthly", "amount": money(3000), "package_discount": money(0),
            "additional_cost": money(0), "additional_discount": money(0), "date": "05-03-2024",
            "status": "Paid", "total": "3000.00"}
    rows = [dict(base, _seq=i) for i in range(1, 21)]
    rows += [dict(base, _seq=21, member_id=99), dict(base, _seq=22, package="Gold"),
             dict(base, _seq=23, amount=money(30000), total="30000"),
             dict(base, _seq=24, package_discount=money(4000), total="-1000"),
             dict(base, _seq=25, total="Rs. 3000"), dict(base, _seq=26, total="2500"),
             dict(base, _seq=27, date="05-03-2027"), dict(base, _seq=28, comments="late")]
    rows.append(dict(rows[-1], _seq=29))
    write_tables(spark, workdir, {
        "payments": rows, "members": [{"member_id": 1, "_seq": 1}],
        "packages": [{"name": "Monthly", "price": money(3000), "duration": 1, "_seq": 1}]})
    flags = {r._seq: r.flags for r in analytics.payment_anomalies(spark, workdir).collect()}
    assert flags[21] == ["unknown_member"] and flags[22] == ["unknown_package"]
    assert flags[23] == ["amount_outlier", "unlike_own_history"] and flags[24] == ["discount_exceeds_amount"]
    assert flags[25] == ["unreadable_total"] and flags[26] == ["total_mismatch"]
    assert flags[27] == ["future_date"] and flags[29] == ["repeat_submission"]
    assert 28 not in flags and 1 not in flags and 2 in flags
