"""Visit rules and cart resolution against plain-Python models on random input."""

import datetime as dt
import random

from memberflow.operators import carts as C
from memberflow.operators import visits as V
from tests.helpers import table


def model_visits(events, known):
    """The visit rules, one person-day at a time, over deduplicated events."""
    seen, days = set(), {}
    for e in events:
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        if e["action"] not in ("check_in", "check_out") or e["member_id"] not in known:
            continue
        days.setdefault((e["member_id"], e["ts"].date()), []).append(e)
    out = {}
    for key, evs in days.items():
        check_in = check_out = None
        for e in sorted(evs, key=lambda e: (e["ts"], e["event_id"])):
            if e["action"] == "check_in":
                check_in = check_in or e["ts"]
            elif check_in is not None and check_out is None:
                check_out = e["ts"]
        if check_in is not None:
            out[key] = (check_in, check_out)
    return out


def test_random_door_events_match_the_model(spark):
    rnd = random.Random(17)
    base = dt.datetime(2024, 3, 1)
    events = []
    for i in range(600):
        e = {"event_id": rnd.randint(1, 450), "member_id": rnd.choice([1, 2, 3, 1, None, 9]),
             "ts": base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4)),
             "action": rnd.choice(["check_in", "check_out", "check_out", "Check_In", "x", None])}
        events.append(e)
    # Rows with the same event_id must be copies, as the feed promises.
    first = {}
    for e in events:
        first.setdefault(e["event_id"], e)
    events = [dict(first[e["event_id"]]) for e in events]
    members = table(spark, "members", [{"member_id": m, "_seq": m} for m in (1, 2, 3)])
    got = {(r.member_id, r.visit_date): (r.check_in, r.check_out)
           for r in V.member_visits(table(spark, "attendance_events", events), members).collect()}
    assert got == model_visits(events, {1, 2, 3})


def model_cart(clicks):
    lines = {}
    for c in sorted(clicks, key=lambda c: c["_seq"]):
        act = (c["action"] or "").lower()
        if c["sku"] is None or not c["sku"].strip() or act not in ("add", "remove"):
            continue
        if act == "remove":
            lines.pop((c["sale_id"], c["sku"]), None)
        elif (c["sale_id"], c["sku"]) in lines:
            lines[(c["sale_id"], c["sku"])] = (lines[(c["sale_id"], c["sku"])][0], c["quantity"])
        else:
            lines[(c["sale_id"], c["sku"])] = (c["_seq"], c["quantity"])
    return {k: (q, pos) for k, (pos, q) in lines.items()}


def test_random_clicks_resolve_like_the_model(spark):
    rnd = random.Random(23)
    clicks = [{"sale_id": rnd.randint(1, 6), "sku": rnd.choice(["R_1", "R_2", "C_1001", " ", None, "X_5"]),
               "quantity": rnd.choice([None, 0, 1, 2, 3]), "action": rnd.choice(["add", "Add", "remove", "x"]),
               "_seq": i} for i in range(300)]
    got = {(r.sale_id, r.sku): (r.quantity, r.position)
           for r in C.resolve_carts(table(spark, "cart_events", clicks)).collect()}
    assert got == model_cart(clicks)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
