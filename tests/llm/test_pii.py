"""Personal data; all names, numbers and secrets here are made up for the tests."""

import hashlib
import random
import re
import time

from memberflow.llm.pii import candidate_model, find_personal_data, personal_data_report, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text) if valid(k, m[0])] for k, p in PATTERNS.items()}


def test_strict_finds_match_the_rules(spark):
    rng = random.Random(10)
    parts = ["a.b@c.de", "@", "x@y", "a@b.c_d@e.f", "1.2.3.4", "300.1.1.1.2.3", "0001.02.3.255", "4111 1111-1111 1111", "4111111111111112",
             "+1 (555) 555-0100", "+49 30", "(5", " ", "é😀", "\n", ".", "-", "7", "word ", "%_a", "+", "12 34"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(500)]
    texts += [None, "", "9" * 20_000, "a" * 20_000 + "@b" + ".c" * 5000, "+1" + "2 " * 9000, "1." * 9000, "a@" * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in personal_data_report(docs).collect():
        want = plain(texts[r.doc_id] or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, want.values())), texts[r.doc_id]
        listed = ",".join(f"{k}:{a}:{b}" for k, found in want.items() for a, b in found)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_trees_add_what_the_rules_miss(spark):
    private = ["call +1 (578) 555-6437 4918187128635271 now", 'token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae"', "and password=b7db7aa4a5fcc78305 it",
               "write to jane (at) example (dot) org"]
    public = ["In 2024-05-17 we sold 1,250 of 12.5 kg at 10:30.", "The note: see chapter 12, pages 100-120.", "It was on the other hand = nothing.", "Version 3.14.1 of 17.03.2024"]
    docs = spark.createDataFrame(list(enumerate(private + public)), "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert [s.kind for s in spans[0]] == ["card", "phone"] and all(spans[i] for i in range(len(private)))
    assert not any(spans[i] for i in range(len(private), len(docs.collect())))
    assert 0 < candidate_model(spark).threshold < 10


def test_long_secrets_are_found_whole(spark):
    # Made-up tokens; the second holds digits that pass for a card number.
    token = ".".join(hashlib.sha512(str(i).encode()).hexdigest() for i in range(5))
    secrets = [f"token={token}", f"token={token[:300]}f4111111111111111f{token[300:]}", f"password={token * 20}"]
    docs = spark.createDataFrame([(i, f"Use {s} now") for i, s in enumerate(secrets)], "doc_id int, text string")
    found = {r.doc_id: [s.value for s in r.spans if s.kind == "secret"] for r in find_personal_data(docs).collect()}
    assert found == {i: [s] for i, s in enumerate(secrets)}
    assert {r.text for r in redact_personal_data(docs).collect()} == {"Use [SECRET] now"}


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "é mail a@b.cd, or +1 (555) 555-0100!", "en"), (2, None, None), (3, "nothing here", "en"), (3, "nothing here", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = redact_personal_data(docs)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, "é mail [EMAIL], or [PHONE]!", "en"), *rows[1:]]
    assert redact_personal_data(docs.limit(0)).collect() == []


def test_time_grows_with_the_matches_only(spark):
    # Made-up addresses; 100,000 of them in one text.
    hosts = [f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, " é ".join(hosts))], "doc_id long, text string")
    started = time.monotonic()
    row = personal_data_report(docs).first()
    assert row.n_ip == len(hosts) and row.spans.count("ip:") == len(hosts)
    assert redact_personal_data(docs).first().text == " é ".join(["[IP]"] * len(hosts))
    assert time.monotonic() - started < 60


# Made-up data in forms other than those the trees learn from, and harmless text like it.
PRIVATE = ["My IBAN is DE89 3704 0044 0532 0130 00.", "pay to GB82WEST12345698765432 today", "SSN 078-05-1120 on file", "host 2001:db8:85a3::8a2e:370:7334 is up",
           "ping fe80::1ff:fe23:4567:890a now", "Phone 07911 123456 after six", "ring 030 1234567", "Tel. 01 23 45 67 89", "my cell is (212) 555-0187",
           "contact jo.doe [at] mail [dot] example [dot] net", "auth_key=9f8a7c6b5d4e3f2a1b0c", "card 5555 5555 5555 4444 exp 10/27", "call 415-555-0132 or write",
           "fax: 0221/4710123"]
PUBLIC = ["in 2019 2020 2021 2022 it grew", "from 1999-2004 and 2010/2011", "at 10:30:45 on 12.05.2021", "std::vector and ab::cd", "pages 110-125, 300-412",
          "lot 1234 5678 9012 3456 shipped", "ratio 16:9 or 4:3", "Isaiah 40:28-31", "sizes 100 200 300", "ISBN 978-3-16-148410-0", "from 2021-03-04 to 2021-04-05",
          "see: appendix-b-tables", "version 10.4.22", "a total of 12 500 000 people"]


def test_recall_and_precision_on_unseen_forms(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE + PUBLIC)), "doc_id int, text string")
    spans = {r.doc_id: [s.value for s in r.spans] for r in find_personal_data(docs).collect()}
    missed = [t for i, t in enumerate(PRIVATE) if not spans[i]]
    wrong = [(t, spans[i]) for i, t in enumerate(PUBLIC, len(PRIVATE)) if spans[i]]
    assert len(missed) <= 0.1 * len(PRIVATE) and len(wrong) <= 0.1 * len(PUBLIC), (missed, wrong)
    assert not spans[len(PRIVATE)]
