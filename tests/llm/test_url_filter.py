import random

from memberflow.llm.url_filter import DigestArray, UrlRule, judge_urls, pack_rules, split_url


def plain(url, rules):
    host, path = split_url(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_addresses_are_split():
    assert split_url("HTTP://User@A.Example.ORG:80/Some/Path?q=/x#y") == ("user@a.example.org:80", "/Some/Path")
    assert split_url("http://a.org?x=http://b.org/") == ("a.org", "")
    assert split_url("a://b#c/d?e") == ("b", "")
    assert split_url("ÄÉ://ÄB.de") == ("Äb.de", "")
    assert split_url(None) == split_url("no scheme/x") == ("", "")


def test_longest_rule_wins(spark):
    rng = random.Random(6)
    labels, parts = ["a", "b", "org", "net", "ex"], ["", "en", "en/1", "de/", "x"]
    def host():
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    rules = {(h := host(), p := "/" + rng.choice(parts)): UrlRule(h, p, rng.choice(["allow", "block"])) for _ in range(60)}
    rules = list(rules.values())
    urls = [None, "", "://", "http://", "http://org", "http://org/", "x" * 99_999, "http://" + "a." * 5000 + "org/en"]
    urls += [f"{rng.choice(['http', 'https'])}://{host()}/{rng.choice(parts)}{rng.choice(['', '7', '?q', '#t'])}" for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, [], default="block").collect()} == {"block"}


def test_equal_hashes_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr("memberflow.llm.url_filter.xxhash.xxh64_intdigest", lambda text: len(text))
    (tmp_path / "rules").write_bytes(pack_rules([UrlRule("a.b", "/", "block"), UrlRule("c.d", "/", "allow")]))
    rules = DigestArray(str(tmp_path / "rules"))
    assert [r >= 0 for r in rules.find(["a.b\0/", "c.d\0/", "e.f\0/"])] == [True, True, False]
