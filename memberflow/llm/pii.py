"""Personal data in texts: strict rules, and boosted trees over loosely matched candidates.

E-mail addresses, IP addresses, card numbers and phone numbers that pass strict
rules are always reported.  Beside them, generators with high recall propose
spans that the rules miss: numbers that run into each other, local formats,
written-out addresses, IPv6 addresses, account and insurance numbers,
passwords and keys.  Boosted trees score each candidate
by its format and its context, and a threshold calibrated on held-out examples
decides.  The trees are learned in Spark and applied as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats match the same text as greedy ones here, without a stack that grows with it.
# A search may only start where the last match ended or a run of its characters begins.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2,3}(?:[ -][0-9]{1,3})?)(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "id": r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00)?[0-9]{0,3}[ .-]?(?:\([0-9]{1,5}\)[ .-]?)?[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9A-Za-z])",
    "secret": r"[A-Za-z_-]{2,30} ?[=:] ?[\"']?[A-Za-z0-9+/_.-]{8,}+[\"']?",
}
CONTEXT_CHARS = 24
PRECISION = 0.99
# Arrays grow, and texts are cut, in pieces of these sizes.
_BLOCK, _PIECE = 64, 1024
_SPAN = "struct<kind: string, start: int, end: int, value: string, before: string>"
_VALID_IP = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"

# Made-up examples to learn from: # is a digit, ? a letter, ^ a hexadecimal digit.
PRIVATE = {
    "email": ("????.##@????.???", "?????@??????.??", "??? (at) ?????? (dot) ???", "?.?????[at]?????.???", "??????_#@mail#.??????.???"),
    "card": ("4###############", "5### #### #### ####", "4###-####-####-####", "37#############"),
    "ip": ("2001:db8::^^^^:#", "fe80::^^^^:^^^^:^^^^:^^^^", "2001:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^", "2a02:#^^::^^:#"),
    "iban": ("DE## #### #### #### #### ##", "GB##ABCD##############", "FR## #### #### #### #### #### ###", "NL##BANK##########"),
    "id": ("1##-4#-####", "4##-2#-####", "5##-7#-####"),
    "phone": ("0#### ######", "0## #######", "0##/#######", "0# ## ## ## ##", "0###-######", "(0##) #######", "###-###-####", "###.###.####",
              "+# (###) ###-####", "(###) ###-####", "+## ### ### ###", "+## ## #### ####", "00## ### #######", "+#-###-###-####"),
    "secret": ("password=^^^^^^^^^^^^^^^^", 'token = "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^"', "api_key: ^^^^^^^^?#?#?#?#?#?#", "secret=?#??#?#?##", "pwd: ?#?#?#???##",
               "token=" + "?#?^" * 150, "secret: " + "?#^?#?^-" * 150 + "?#"),
}
PUBLIC = {
    "email": ("?? @ ????.?", "????? @??.??????", "?@?.?"),
    "card": ("##############", "2################", "#### #### ####", "1############", "20## 20## 20## 20##", "19## 19## 20## 20##", "#### #### #### ####", "4###############"),
    "ip": ("add::bed", "face::dead", "cafe::add", "bad::ace::dad"),
    "iban": ("ID## #### #### ####", "NO################", "AB##CDEF####"),
    "phone": ("###-###", "##-###", "#### #####", "19##-20##", "20## 20##", "20## 20## 20## 20##", "20##/##/##", "##/##/20##", "##### #####", "### ### ###", "### ###",
              "##-##-####", "####-##-##", "## ##", "###.##", "#### ####", "##.##.##", "##-##", "#### ## ## ## ##"),
    "secret": ("note: ??????????", "Summary: ?????????", "time: ##.##.####", "see: ????????.???", "class=????????", "as: ????-????????", "key: ????????", "phone: +###########", "card: ################", "mail: ????.????????",
               "see: ???.????????.???" + "/????????-????" * 40),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in an expression."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk an array from the left; ``step`` turns what is carried and an item into the next carry and a value of type ``kind``.

    An aggregate copies its state at every step, so values gather in short blocks:
    one pass finds what each block starts with, a second one its values.
    """
    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items) - 1, F.lit(_BLOCK))
        return F.when(F.size(items) > 0, F.transform(starts, lambda a: F.transform(
            F.sequence(a, F.least(a + _BLOCK, F.size(items)) - 1), lambda i: F.get(items, i)))).otherwise(F.array())

    def carries(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(carry), lambda done, block: F.array_append(
            done, F.aggregate(block, F.element_at(done, -1), lambda c, x: step(c, x)[0])))

    def values(block: Column, start: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            following, value = step(state["carry"], item)
            return F.struct(following.alias("carry"), F.array_append(state["values"], value).alias("values"))
        first = F.struct(start.alias("carry"), F.array().cast(f"array<{kind}>").alias("values"))
        return F.aggregate(block, first, add, lambda s: s["values"])

    return _let(_let(items, cut), lambda blocks: _let(carries(blocks), lambda starts: F.flatten(
        F.transform(blocks, lambda block, i: values(block, F.get(starts, i))))))


def _spans(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """Places of the matches ``found``, with the text just before each: the text between them gives their distances."""
    def place(carry: Column, pair: Column) -> tuple[Column, Column]:
        start = carry["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        before = F.right(F.concat(carry["tail"], pair["gap"]), F.lit(CONTEXT_CHARS))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"), before.alias("before"))
        tail = F.right(F.concat(carry["tail"], pair["gap"], pair["match"]), F.lit(CONTEXT_CHARS))
        return F.struct(end.alias("at"), tail.alias("tail")), span

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    placed = _scan(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail")), place, _SPAN)
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit at its end."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (F.lit(2) - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(digits))), F.lit(0), add) % 10 == 0


def passes_mod97(code: Column) -> Column:
    """Whether an international account number (spaces allowed) has right check digits."""
    code = F.replace(code, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        sign = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(sign >= 65, rest * 100 + sign - 55).otherwise(rest * 10 + sign - 48) % 97
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(turned))), F.lit(0), add) == 1


def _valid(kind: str):
    """The condition that a match of a kind's rule must meet."""
    def check(span: Column) -> Column:
        value, digits = span["value"], _digits(span["value"])
        size = F.char_length(digits)
        return {"email": F.lit(True), "ip": value.rlike(_VALID_IP), "phone": size.between(9, 15),
                "card": F.when(size.between(13, 19), passes_luhn(digits)).otherwise(False)}[kind]
    return check


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def features(kind: Column, value: Column, before: Column) -> list[Column]:
    """Numbers that describe a candidate's format and the text just before it."""
    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))
    size, digits = F.char_length(value), _digits(value)
    return [x.cast("double") for x in (
        F.array_position(F.array(*map(F.lit, CANDIDATES)), kind), size, F.char_length(digits), count("[A-Za-z]"), count("[ .()-]"),
        count("[0-9][A-Za-z]|[A-Za-z][0-9]"), count(r"[0-9]+"), value.rlike(r"^(?:\+|00|\()"), value.rlike("@|at[)\\]]"),
        F.coalesce(F.when(F.char_length(digits).between(13, 19), passes_luhn(digits)), F.lit(False)), count("^[3-6]"),
        value.rlike("(?i)^[a-z_-]*(?:passw|pwd|secret|token|key|auth|credential)"), count(r"\.[A-Za-z]{2,}$"),
        F.coalesce(F.when(kind == "iban", passes_mod97(value)), F.lit(False)), value.rlike(r"^\(?0[1-9]"),
        count(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        before.rlike("(?i)(?:tel|phone|fon|call|mobile|fax|mail|card|konto|account|contact)[^a-z]*$"))]


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples with leaf values, and the least sum that counts."""

    trees: tuple
    threshold: float

    def score(self, values: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(values[feature] <= limit, walk(left)).otherwise(walk(right))
        return reduce(lambda a, b: a + b, map(walk, self.trees))


def _examples(spark: SparkSession, copies: int = 60) -> DataFrame:
    """Examples of both classes, filled in by hashes so that every run sees the same."""
    forms = [(kind, form, label) for label, group in ((0.0, PUBLIC), (1.0, PRIVATE)) for kind, all_ in group.items() for form in all_]
    rows = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(f).alias("form"), F.lit(y).alias("label")) for k, f, y in forms))
    table = spark.range(copies, numPartitions=1).select("id", F.explode(rows).alias("r")).select("id", "r.*")

    def fill(c: Column, i: Column) -> Column:
        draw = F.pmod(F.xxhash64("id", "form", i), F.lit(1 << 30))
        def pick(letters: str) -> Column:
            return F.substring(F.lit(letters), (draw % len(letters) + 1).cast("int"), F.lit(1))
        return F.when(c == "#", pick("0123456789")).when(c == "?", pick("abcdefghijklmnoprstuvw")).when(
            c == "^", pick("0123456789abcdef")).otherwise(c)

    value = F.array_join(F.transform(F.split("form", "(?!^)"), fill), "")
    # Each step is computed once: without a shuffle between them, every use of a value would spell out all steps before.
    table = table.withColumn("value", value).repartition(4, "id", "form")
    # Card examples end in the right check digit and look-alikes in a wrong one; account numbers get right ones too.
    ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(F.expr("left(value, char_length(value) - 1)"), d.cast("string")))
    card = F.filter(ends, lambda v: passes_luhn(_digits(v)) == (F.col("label") == 1))[0]
    codes = F.transform(F.sequence(F.lit(2), F.lit(98)), lambda n: F.concat(F.expr("left(value, 2)"), F.lpad(n.cast("string"), 2, "0"), F.substring("value", 5, 64)))
    iban = F.filter(codes, passes_mod97)[0]
    table = table.withColumn("value", F.when(F.col("kind") == "card", card).when(
        (F.col("kind") == "iban") & (F.col("label") == 1), iban).otherwise(F.col("value"))).repartition(4, "id")
    words = F.when(F.col("label") == 1, F.array(*map(F.lit, ("of the ", "", "phone ", "call: ", "e-mail ")))).otherwise(
        F.array(*map(F.lit, ("of the ", "", "on it, ", "in ", "call: "))))
    before = F.element_at(words, (F.pmod(F.xxhash64("value"), F.lit(5)) + 1).cast("int"))
    return table.select("id", "label", *(f.alias(f"f{i}") for i, f in enumerate(features(F.col("kind"), F.col("value"), before))))


def _tree(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


_MODELS: dict[str, CandidateModel] = {}


def candidate_model(spark: SparkSession) -> CandidateModel:
    """Learn the trees once a session; every fourth example sets the threshold instead."""
    key = spark.sparkContext.applicationId
    if key not in _MODELS:
        table = _examples(spark)
        names = [c for c in table.columns if c.startswith("f")]
        table = VectorAssembler(inputCols=names, outputCol="features").transform(table).cache()
        fitted = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(table.where("id % 4 != 0"))
        trees = tuple(_tree(t._java_obj.rootNode()) for t in fitted.trees)
        # Leaves carry their tree's weight.
        def weigh(node, by):
            return node * by if isinstance(node, float) else (*node[:2], weigh(node[2], by), weigh(node[3], by))
        model = CandidateModel(tuple(weigh(t, w) for t, w in zip(trees, fitted.treeWeights)), 0.0)
        held = table.where("id % 4 = 0").select("label", model.score(F.array(*names)).alias("score")).orderBy(F.desc("score")).collect()
        table.unpersist()
        threshold, right = float("inf"), 0.0
        for n, row in enumerate(held, 1):
            right += row["label"]
            if right / n >= PRECISION and row["score"] > 0:
                threshold = row["score"]
        _MODELS[key] = CandidateModel(model.trees, threshold)
    return _MODELS[key]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add base and spans to ``documents``: arrays of (kind, start, end, value), by kind and start.

    base holds what the strict rules find, and spans also the candidates that
    the trees accept.  A candidate that overlaps base, or an accepted one that starts
    before it, is left out; but a secret may hold digits that pass for a number.
    Positions are code points, end exclusive.  Null and empty texts have no
    spans.  Columns of these names are replaced.
    """
    model = candidate_model(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.drop("base", "spans")
    own = rows.columns
    # Most texts have nothing to look for.
    needs = {"email": text.contains("@") | text.contains("at)") | text.contains("at]"), "secret": text.rlike("[=:]")}
    loose_needs = needs | {"ip": text.contains(":")}
    number = text.rlike("[0-9]")

    def matches(patterns: dict[str, str], name: str, needs: dict[str, Column]) -> list[Column]:
        return [F.when(needs.get(k, number), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(f"_{name}_{k}")
                for k, p in patterns.items()]

    rows = rows.select(*own, *matches(RULES, "rule", needs), *matches(CANDIDATES, "loose", loose_needs))
    base = F.concat(*(F.filter(_spans(text, F.col(f"_rule_{k}"), p, k), _valid(k)) for k, p in RULES.items()))
    loose = F.concat(*(_spans(text, F.col(f"_loose_{k}"), p, k) for k, p in CANDIDATES.items()))

    def accepted(span: Column) -> Column:
        values = F.array(F.array(*features(span["kind"], span["value"], span["before"])))
        return F.exists(values, lambda v: model.score(v) >= model.threshold)

    def ordered(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s.alias("span")))

    rows = rows.select(*own, base.alias("_base"), F.filter(loose, accepted).alias("_loose"))
    placed = F.array_sort(F.concat(ordered(F.col("_base"), 0), ordered(F.col("_loose"), 1)))

    # From the right, each span learns where the next one of base starts; from the left, what is taken already.
    def look_ahead(following: Column, item: Column) -> tuple[Column, Column]:
        return (F.when(item["rank"] == 0, item["start"]).otherwise(following),
                F.struct(item["rank"].alias("rank"), item["span"].alias("span"), following.alias("following")))

    def take(taken: Column, item: Column) -> tuple[Column, Column]:
        span = item["span"]
        free = (span["start"] >= taken) & ((span["end"] <= item["following"]) | (span["kind"] == "secret"))
        kept = (item["rank"] == 0) | free
        return F.when(kept, F.greatest(taken, span["end"])).otherwise(taken), F.when(kept, span)

    ahead = F.reverse(_scan(F.reverse(placed), F.lit((1 << 31) - 1), look_ahead, f"struct<rank: int, span: {_SPAN}, following: int>"))
    some = F.filter(_scan(ahead, F.lit(0), take, _SPAN), lambda s: s.isNotNull())
    rows = rows.select(*own, "_base", F.when(F.size("_loose") > 0, some).otherwise(F.col("_base")).alias("_all"))
    kinds = F.array(*map(F.lit, (*KINDS, *(k for k in CANDIDATES if k not in KINDS))))

    def public(span: Column) -> Column:
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end", "value")))

    # One use of each column: a filter on the result must not repeat the search for every kind.
    ranked = F.array_sort(F.transform("_all", lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("rank"), s["start"].alias("start"), public(s).alias("span"))))
    return rows.select(*own, F.transform("_base", public).alias("base"), F.transform(ranked, lambda r: r["span"]).alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every span of personal data in text by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first.  All
    other columns and all other characters stay; a null text stays null.
    """
    found = find_personal_data(documents)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    # Cutting a long text anew for every span would count its characters from the start each time.
    pieces = F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)))
    found = found.withColumn("_pieces", pieces)

    def between(start: Column, end: Column) -> Column:
        def part(i: Column) -> Column:
            skip = F.greatest(F.lit(0), start - i * _PIECE)
            return F.substring(F.get("_pieces", i), skip + 1, F.least(F.lit(_PIECE), end - i * _PIECE) - skip)
        places = F.sequence(F.floor(start / _PIECE).cast("int"), F.floor((end - 1) / _PIECE).cast("int"))
        return F.when(end > start, F.array_join(F.transform(places, part), "")).otherwise("")

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        mark = F.concat(between(at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, mark).otherwise("")

    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    clean = F.concat(F.array_join(_scan(ordered, F.lit(0), step, "string"), ""), between(last, F.char_length("text")))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.select(*(text.alias("text") if c == "text" else c for c in found.columns if c not in ("base", "spans", "_pieces")))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: strict finds of each kind with a digest of their places, and all spans as text."""
    found = find_personal_data(documents.select("doc_id", "text"))

    def listed(name: str) -> Column:
        return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(_of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
