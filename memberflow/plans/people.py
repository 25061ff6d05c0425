"""Member and staff records: ingest, registration, edits and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.functions.parsing import (PHONE_SHAPE, day_first_date, integer_text, is_blank,
                                          iso_date, measure, plain_decimal)
from memberflow.functions.text import digits_only, normalised_name
from memberflow.operators import quality as Q
from memberflow.operators.catalog import recipe_lines, unit_price
from memberflow.operators.tables import ROSTER_COLUMNS, apply_forms
from memberflow.operators.sequences import number_rows
from memberflow.plans import REPORT_DAY
from memberflow.plans import sqlparts as S
from memberflow.plans.common import t, to_day
from memberflow.schemas import MEMBER_EDIT_FIELDS, PRIVILEGES, RAW, STORED_TABLES
from memberflow.sources.sinks import publish, read_published
from memberflow.sources.tables import table_path

MONEY_TOTAL = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def ingest_members(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Type the raw members sheet and name each row's first failing required field.

    With ``output_root``, writes the typed ``members`` table without rejected
    rows and a ``members_quarantine`` with them, each as a new version.
    """
    m = t(spark, root, "members")
    typed = m.select(
        "member_id", "name", "phone", "gender", iso_date("dob").alias("dob"), "address", "package",
        day_first_date("join_date").alias("join_date"), measure("weight").alias("weight"),
        measure("height").alias("height"), "status", "_seq")
    reason = Q.first_failure([
        ("name", is_blank("name")), ("phone", is_blank("phone")), ("address", is_blank("address")),
        ("dob", F.col("dob").isNull()), ("join_date", F.col("join_date").isNull()),
        ("package", is_blank("package"))])
    out = typed.withColumn("reject_reason", reason).select(
        "member_id", "name", "phone", "gender", "dob", "address", "package", "join_date",
        "weight", "height", "status", "reject_reason", "_seq")
    if output_root:
        publish(out.where(F.col("reject_reason").isNull()).drop("reject_reason"), output_root, "members")
        publish(out.where(F.col("reject_reason").isNotNull()), output_root, "members_quarantine")
    return out


def ingest_payments(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Type the raw payments ledger; flag rows of unknown members or without a date.

    With ``output_root``, writes typed ``payments`` partitioned by payment month
    and a ``payments_quarantine``, each as a new version.
    """
    p = t(spark, root, "payments")
    members = t(spark, root, "members").select("member_id", F.lit(True).alias("_known"))
    typed = p.join(members, "member_id", "left").select(
        "_seq", "member_id", "package", "amount", "additional_cost", "package_discount",
        "additional_discount", day_first_date("date").alias("date"),
        plain_decimal("total", pattern=MONEY_TOTAL).alias("total_value"),
        Q.first_failure([("member", F.col("_known").isNull()),
                         ("date", day_first_date("date").isNull())]).alias("reject_reason"))
    if output_root:
        good = typed.where(F.col("reject_reason").isNull()).withColumn("month", F.trunc("date", "month"))
        publish(good.drop("reject_reason"), output_root, "payments", partition_by=["month"])
        publish(typed.where(F.col("reject_reason").isNotNull()), output_root, "payments_quarantine")
    return typed


def _staff_profile_flags() -> F.Column:
    """Staff forms check every phone that is present, blank ones included."""
    def bad_phone(c):
        return F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(PHONE_SHAPE)

    return Q.failed_checks([
        ("phone", bad_phone("phone")),
        ("next_of_kin_phone", bad_phone("next_of_kin_phone")),
        ("age", ~F.col("age").between(18, 100)),
        ("salary", F.col("salary") < 0)])


def ingest_staff(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Type the staff sheet: canonical privilege lists, unknown tokens, profile
    flags and the first failing required field."""
    s = t(spark, root, "staff")
    tokens = Q.privilege_tokens("privileges")
    out = s.select(
        "username", Q.canonical_privileges(tokens).alias("privileges"),
        Q.unknown_tokens(tokens).alias("unknown_tokens"), _staff_profile_flags().alias("profile_flags"),
        Q.first_failure([("username", is_blank("username")), ("name", is_blank("name"))]).alias("reject_reason"))
    if output_root:
        typed = s.withColumn("privileges", Q.canonical_privileges(tokens)).withColumn("dob", iso_date("dob"))
        ok = out.where(F.col("reject_reason").isNull()).select("username")
        publish(typed.join(ok, "username", "left_semi"), output_root, "staff")
        publish(out.where(F.col("reject_reason").isNotNull()), output_root, "staff_quarantine")
    return out


def register_members(forms: DataFrame, existing: DataFrame | None = None, first_id: int = 1001,
                     output_root: str | None = None) -> DataFrame:
    """Register member forms: validate, give accepted forms consecutive ids after
    the existing maximum (from ``first_id``) in ``_seq`` order, and set the
    initial statuses.  No duplicate check: a second registration of a person
    gets a new id.

    ``forms`` have the members sheet's columns; their ``member_id``, ``status``
    and ``payment_status`` are ignored.  Returns ``_seq, member_id, join_date,
    status, payment_status, reject_reason``.  With ``output_root``, writes the
    accepted rows appended to ``existing`` as a new members version, and the
    refused forms.
    """
    join = day_first_date("join_date")
    reason = Q.first_failure([
        ("name", is_blank("name")), ("phone", is_blank("phone")), ("address", is_blank("address")),
        ("dob", iso_date("dob").isNull()), ("join_date", join.isNull()), ("package", is_blank("package"))])
    classified = forms.withColumn("reject_reason", reason).withColumn("_join", join)
    start = first_id
    if existing is not None:
        top = existing.agg(F.max("member_id")).collect()[0][0]
        start = max(first_id, (top or 0) + 1)
    ids = number_rows(classified.where(F.col("reject_reason").isNull()).select("_seq"), "_seq",
                      start=start, out="new_id")
    ok = F.col("reject_reason").isNull()
    out = classified.join(ids, "_seq", "left").select(
        "_seq", F.col("new_id").alias("member_id"), F.col("_join").alias("join_date"),
        F.when(ok, F.lit("Active")).alias("status"), F.when(ok, F.lit("Pending")).alias("payment_status"),
        "reject_reason")
    if output_root:
        accepted = (classified.join(ids, "_seq").drop("member_id", "status", "payment_status", "reject_reason", "_join")
                    .withColumnRenamed("new_id", "member_id")
                    .withColumn("status", F.lit("Active")).withColumn("payment_status", F.lit("Pending"))
                    .select(*RAW["members"].fieldNames()))
        table = accepted if existing is None else existing.select(*RAW["members"].fieldNames()).unionByName(accepted)
        publish(table, output_root, "members")
        publish(out.where(~ok), output_root, "member_form_rejects")
    return out


def register_staff(forms: DataFrame, existing: DataFrame | None = None,
                   output_root: str | None = None) -> DataFrame:
    """Register staff forms: trim username and name, validate, refuse usernames
    already taken (by an existing account or an earlier accepted form), encode
    privileges and default the staff type to ``staff``.

    Returns ``_seq, username, accepted, reject_reason, privileges, staff_type``.
    With ``output_root``, appends the accepted accounts to a new staff version.
    """
    forms = forms.withColumn("_user", F.trim("username")).withColumn("_name", F.trim("name"))
    base = Q.first_failure([("username", is_blank("_user")), ("name", is_blank("_name"))])
    classified = forms.withColumn("_base", base)
    firsts = (classified.where(F.col("_base").isNull()).groupBy("_user")
              .agg(F.min("_seq").alias("_first")))
    j = classified.join(firsts, "_user", "left")
    taken = F.col("_seq") != F.col("_first")
    if existing is not None:
        held = existing.select(F.col("username").alias("_user")).distinct().withColumn("_held", F.lit(True))
        j = j.join(held, "_user", "left")
        taken = taken | F.col("_held").isNotNull()
    reason = F.when(F.col("_base").isNotNull(), F.col("_base")).when(taken, F.lit("taken"))
    tokens = Q.privilege_tokens("privileges")
    out = j.select(
        "_seq", F.col("_user").alias("username"), reason.isNull().alias("accepted"),
        reason.alias("reject_reason"), Q.canonical_privileges(tokens).alias("privileges"),
        F.when(is_blank("staff_type"), F.lit("staff")).otherwise(F.col("staff_type")).alias("staff_type"))
    if output_root:
        accepted = (out.where("accepted").select("_seq", "privileges", "staff_type")
                    .join(forms.drop("privileges", "staff_type"), "_seq")
                    .withColumn("username", F.col("_user")).withColumn("name", F.col("_name"))
                    .withColumn("privileges", F.array_join("privileges", ","))
                    .select(*RAW["staff"].fieldNames()))
        table = accepted if existing is None else existing.select(*RAW["staff"].fieldNames()).unionByName(accepted)
        publish(table, output_root, "staff")
        publish(out.where(~F.col("accepted")), output_root, "staff_form_rejects")
    return out


def privilege_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Account by privilege: exact-token grants beside substring matches, which
    over-grant (``staff_attendance`` contains ``staff``)."""
    s = t(spark, root, "staff").select("username", "privileges")
    tokens = Q.privilege_tokens("privileges")
    rows = s.select("username", "privileges", tokens.alias("_tok"),
                    F.explode(F.array(*[F.lit(p) for p in PRIVILEGES])).alias("privilege"))
    granted = F.coalesce(F.col("privileges").isNotNull() & F.array_contains("_tok", F.col("privilege")), F.lit(False))
    substring = F.coalesce(F.instr(F.col("privileges"), F.col("privilege")) > 0, F.lit(False))
    return rows.select("username", "privilege", granted.alias("granted"), substring.alias("substring_match"),
                       (substring & ~granted).alias("over_granted"))


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Members sharing a normalised name and phone with another member, with the
    group's smallest id and size."""
    m = t(spark, root, "members").select(
        "member_id", normalised_name("name").alias("n"), digits_only("phone").alias("p"))
    m = m.where(F.col("n").isNotNull() & (F.col("n") != "") & F.col("p").isNotNull() & (F.col("p") != ""))
    groups = (m.groupBy("n", "p").agg(F.min("member_id").alias("canonical_id"),
                                      F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return m.join(groups, ["n", "p"]).select("member_id", "canonical_id", "group_size")


def member_profile_checks(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    """Profile shape checks per member (phones, age, height, weight); nobody is rejected."""
    return t(spark, root, "members").select(
        "member_id", Q.member_profile_flags(to_day(as_of)).alias("profile_flags"))


def table_profile(spark: SparkSession, root: str, names=tuple(STORED_TABLES)) -> DataFrame:
    """Row count and stored column list of each table, as a schema check."""
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(root, name))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_references(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Per reference relation: references checked, orphans and distinct orphan keys.

    With ``output_root``, writes each relation's orphan rows, with all their
    columns, as a table ``orphans_<relation>``.
    """
    def parents(name, col):
        return t(spark, root, name).select(F.col(col).alias("_parent")).where(F.col(col).isNotNull()).distinct()

    members, staff = parents("members", "member_id"), parents("staff", "username")
    items, products = parents("inventory", "id"), parents("custom_products", "product_id")
    clicks = t(spark, root, "cart_events")

    def by_sku(prefix):
        return F.when(F.col("sku").startswith(prefix), integer_text(F.substring("sku", 3, 1 << 20)))

    recipe = recipe_lines(t(spark, root, "custom_products")).where(F.col("parse_status") == "ok")
    relations = [
        ("payments_member", t(spark, root, "payments"), F.col("member_id"), members),
        ("payment_requests_member", t(spark, root, "payment_requests"), F.col("member_id"), members),
        ("member_edits_member", t(spark, root, "member_edits"), F.col("member_id"), members),
        ("attendance_member", t(spark, root, "attendance_events"), F.col("member_id"), members),
        ("staff_attendance_staff", t(spark, root, "staff_attendance_events"), F.col("username"), staff),
        ("sale_staff", t(spark, root, "sale_headers"), F.col("staff_name"), staff),
        ("cart_sale", clicks, F.col("sale_id"), parents("sale_headers", "sale_id")),
        ("cart_item", clicks, by_sku("R_"), items),
        ("cart_product", clicks, by_sku("C_"), products),
        ("recipe_item", recipe, F.col("item_id"), items),
    ]
    summaries = []
    for name, rows, key, parent in relations:
        # References are counted by key before they meet the parent, so a hot key costs one row.
        keys = rows.select(key.alias("key")).where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        orphan = F.col("_parent").isNull()
        summaries.append(keys.join(parent, F.col("key") == F.col("_parent"), "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphans"),
            F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_keys")).select(F.lit(name).alias("relation"), "*"))
        if output_root:
            found = rows.withColumn("_key", key).where("_key is not null")
            publish(found.join(parent, F.col("_key") == F.col("_parent"), "left_anti").drop("_key"), output_root, f"orphans_{name}")
    return reduce(DataFrame.unionByName, summaries)


def backfill_member_ids(spark: SparkSession, root: str, first_id: int = 1001) -> DataFrame:
    """Number the whole members table in arrival order from ``first_id`` without gaps."""
    m = t(spark, root, "members").select("_seq", "member_id")
    return number_rows(m, "_seq", start=first_id, out="new_id")


def merge_member_edits(members: DataFrame, edits: DataFrame) -> DataFrame:
    """Members after the edit feed: a member with any delete goes, else its latest
    update (greatest edit_id) overwrites the form fields, NULLs included."""
    act = F.lower(F.trim(F.col("action")))
    known = edits.join(members.select("member_id"), "member_id", "left_semi")
    deletes = known.where(act == "delete").select("member_id").distinct()
    updates = (known.where(act == "update").groupBy("member_id")
               .agg(F.max_by(F.struct(*MEMBER_EDIT_FIELDS), "edit_id").alias("_u")))
    kept = members.join(deletes, "member_id", "left_anti").join(updates, "member_id", "left")
    matched = F.col("_u").isNotNull()
    cols = [F.when(matched, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) if c in MEMBER_EDIT_FIELDS
            else F.col(c) for c in members.columns]
    return kept.select(*cols)


def apply_staff_changes(staff: DataFrame, forms: DataFrame, output_root: str | None = None) -> DataFrame:
    """Apply edits and deletions of staff accounts; ``forms`` have username, action, form_id and the fields they set.

    With ``output_root``, writes the result as a new version of the staff table.
    """
    out = apply_forms(staff, forms, "username", "form_id")
    if output_root:
        publish(out, output_root, "staff")
    return out


def apply_member_changes(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Merge the member edit feed into the members table; nothing is inserted.

    With ``output_root``, the job is incremental and restartable: it starts from
    the latest members version written there (or the stored table), applies only
    edits newer than the recorded last ``edit_id``, and writes a new members
    version together with the new last ``edit_id``.  Replaying the same edits
    gives the same table.
    """
    members = t(spark, root, "members")
    edits = t(spark, root, "member_edits")
    if not output_root:
        return merge_member_edits(members, edits)
    try:
        base = read_published(spark, output_root, "members")
        mark = read_published(spark, output_root, "member_edit_mark").collect()[0]["last_edit_id"]
    except FileNotFoundError:
        base, mark = members, None
    fresh = edits if mark is None else edits.where(F.col("edit_id") > F.lit(mark))
    out = merge_member_edits(base, fresh)
    publish(out, output_root, "members")
    last = edits.agg(F.max("edit_id").alias("last_edit_id"))
    publish(last, output_root, "member_edit_mark")
    return out


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """Keep the catalogue's active rows.

    Stored products carry no activity flag, so a product counts as active when
    the till can offer it: a readable, non-empty recipe and an entered price
    above 0.
    """
    prods = t(spark, root, "custom_products")
    status = recipe_lines(prods).groupBy("product_id").agg(F.first("parse_status").alias("parse_status"))
    flagged = prods.join(status, "product_id", "left").withColumn(
        "is_active", (F.col("parse_status") == "ok") & F.coalesce(F.col("final_price") > 0, F.lit(False)))
    return active_only(flagged).select("product_id", "product_name", "final_price", "created_by")


def active_only(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Rows whose flag is true (NULL counts as inactive)."""
    return df.where(F.coalesce(F.col(flag), F.lit(False)))


def package_roster(spark: SparkSession, root: str) -> DataFrame:
    """The package list's display columns, in list order."""
    return t(spark, root, "packages").select(*ROSTER_COLUMNS["packages"], F.col("_seq").alias("list_order"))


def inventory_roster(spark: SparkSession, root: str) -> DataFrame:
    """The stock list's display columns with the selling price of a serving."""
    inv = t(spark, root, "inventory")
    return inv.select(*ROSTER_COLUMNS["inventory"], unit_price().alias("selling_price"))


def staff_roster(spark: SparkSession, root: str) -> DataFrame:
    """The staff list numbered from 1 in arrival order, with canonical privileges."""
    s = t(spark, root, "staff")
    tokens = Q.privilege_tokens("privileges")
    numbered = number_rows(s, "_seq", start=1, out="row_number")
    return numbered.select("row_number", "username", "name", "phone", "staff_type",
                           Q.canonical_privileges(tokens).alias("privileges"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above;
# tests compare each job with it.

PRIVILEGE_MATRIX_SQL = """
WITH p AS (SELECT unnest(['members', 'member_attendance', 'staff_attendance', 'payments', 'reports', 'staff',
                          'sales', 'inventory', 'packages']) AS privilege),
s AS (SELECT username, privileges,
             list_transform(string_split(coalesce(privileges, ''), ','), lambda x: trim(x)) AS toks FROM staff)
SELECT s.username, p.privilege,
       coalesce(s.privileges IS NOT NULL AND list_contains(s.toks, p.privilege), false) AS granted,
       coalesce(strpos(s.privileges, p.privilege) > 0, false) AS substring_match,
       coalesce(strpos(s.privileges, p.privilege) > 0, false)
         AND NOT coalesce(s.privileges IS NOT NULL AND list_contains(s.toks, p.privilege), false) AS over_granted
FROM s, p"""

DUPLICATE_MEMBERS_SQL = """
WITH m AS (SELECT member_id, lower(trim(regexp_replace(name, '[[:space:]]+', ' ', 'g'))) AS n,
                  regexp_replace(phone, '[^0-9]', '', 'g') AS p FROM members),
k AS (SELECT * FROM m WHERE n IS NOT NULL AND n <> '' AND p IS NOT NULL AND p <> ''),
g AS (SELECT n, p, min(member_id) AS canonical_id, count(*) AS group_size FROM k GROUP BY n, p HAVING count(*) >= 2)
SELECT k.member_id, g.canonical_id, g.group_size FROM k JOIN g USING (n, p)"""

BACKFILL_MEMBER_IDS_SQL = """
SELECT _seq, member_id, 1000 + row_number() OVER (ORDER BY _seq) AS new_id FROM members"""

ORPHAN_REFERENCES_SQL = f"""
WITH rec AS ({S.RECIPE_ELEMENTS}),
refs AS (
  SELECT 'payments_member' AS relation, CAST(member_id AS VARCHAR) AS k,
         member_id IN (SELECT member_id FROM members) AS hit FROM payments WHERE member_id IS NOT NULL
  UNION ALL SELECT 'payment_requests_member', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM members)
    FROM payment_requests WHERE member_id IS NOT NULL
  UNION ALL SELECT 'member_edits_member', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM members)
    FROM member_edits WHERE member_id IS NOT NULL
  UNION ALL SELECT 'attendance_member', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM members)
    FROM attendance_events WHERE member_id IS NOT NULL
  UNION ALL SELECT 'staff_attendance_staff', username, username IN (SELECT username FROM staff)
    FROM staff_attendance_events WHERE username IS NOT NULL
  UNION ALL SELECT 'sale_staff', staff_name, staff_name IN (SELECT username FROM staff)
    FROM sale_headers WHERE staff_name IS NOT NULL
  UNION ALL SELECT 'cart_sale', CAST(sale_id AS VARCHAR), sale_id IN (SELECT sale_id FROM sale_headers)
    FROM cart_events WHERE sale_id IS NOT NULL
  UNION ALL SELECT 'cart_item', CAST(CAST(substr(sku, 3) AS BIGINT) AS VARCHAR),
         CAST(substr(sku, 3) AS BIGINT) IN (SELECT id FROM inventory)
    FROM cart_events WHERE starts_with(sku, 'R_') AND regexp_matches(substr(sku, 3), '^[0-9]+$')
  UNION ALL SELECT 'cart_product', CAST(CAST(substr(sku, 3) AS BIGINT) AS VARCHAR),
         CAST(substr(sku, 3) AS BIGINT) IN (SELECT product_id FROM custom_products)
    FROM cart_events WHERE starts_with(sku, 'C_') AND regexp_matches(substr(sku, 3), '^[0-9]+$')
  UNION ALL SELECT 'recipe_item', CAST(item_id AS VARCHAR), item_id IN (SELECT id FROM inventory)
    FROM rec WHERE item_id IS NOT NULL),
names AS (SELECT unnest(['payments_member', 'payment_requests_member', 'member_edits_member', 'attendance_member',
                         'staff_attendance_staff', 'sale_staff', 'cart_sale', 'cart_item', 'cart_product',
                         'recipe_item']) AS relation)
SELECT n.relation, count(r.k) AS checked, count(r.k) FILTER (WHERE NOT r.hit) AS orphans,
       count(DISTINCT r.k) FILTER (WHERE NOT r.hit) AS orphan_keys
FROM names n LEFT JOIN refs r USING (relation) GROUP BY n.relation"""

INGEST_PAYMENTS_SQL = f"""
SELECT _seq, member_id, package, amount, additional_cost, package_discount, additional_discount,
       {S.day_first('date')} AS date,
       CASE WHEN regexp_matches(trim(total), '^-?[0-9]+([.][0-9]{{1,2}})?$') THEN CAST(trim(total) AS DECIMAL(18,2)) END
         AS total_value,
       CASE WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'member'
            WHEN {S.day_first('date')} IS NULL THEN 'date' END AS reject_reason
FROM payments"""

_PHONE = r"^\+?\(?[0-9]{3}\)?[-. ]?[0-9]{3}[-. ]?[0-9]{4,6}$"
_NUM = r"^[+-]?[0-9]+([.][0-9]+)?$"


def _bad_measure_sql(col: str) -> str:
    return (f"(coalesce(trim({col}), '') <> '' AND NOT coalesce(regexp_matches(trim({col}), '{_NUM}') "
            f"AND TRY_CAST(trim({col}) AS DOUBLE) > 0, false))")


def _bad_phone_sql(col: str) -> str:
    return f"(coalesce(trim({col}), '') <> '' AND NOT regexp_matches(trim({col}), '{_PHONE}'))"


MEMBER_PROFILE_CHECKS_SQL = f"""
WITH m AS (SELECT *, {S.iso('dob')} AS d FROM members),
a AS (SELECT *, date_diff('year', d, DATE '2025-12-31')
                 - CASE WHEN (month(d), day(d)) > (12, 31) THEN 1 ELSE 0 END AS age FROM m)
SELECT member_id, list_filter([
         CASE WHEN {_bad_phone_sql('phone')} THEN 'phone' END,
         CASE WHEN {_bad_phone_sql('next_of_kin_phone')} THEN 'next_of_kin_phone' END,
         CASE WHEN d IS NOT NULL AND NOT (age BETWEEN 12 AND 100) THEN 'age' END,
         CASE WHEN {_bad_measure_sql('height')} THEN 'height' END,
         CASE WHEN {_bad_measure_sql('weight')} THEN 'weight' END], lambda x: x IS NOT NULL) AS profile_flags
FROM a"""

INGEST_MEMBERS_SQL = f"""
WITH t AS (
  SELECT member_id, name, phone, gender, {S.iso('dob')} AS dob, address, package, {S.day_first('join_date')} AS join_date,
         CASE WHEN regexp_matches(trim(weight), '{_NUM}') THEN TRY_CAST(trim(weight) AS DOUBLE) END AS weight,
         CASE WHEN regexp_matches(trim(height), '{_NUM}') THEN TRY_CAST(trim(height) AS DOUBLE) END AS height,
         status, _seq FROM members)
SELECT member_id, name, phone, gender, dob, address, package, join_date, weight, height, status,
       CASE WHEN coalesce(trim(name), '') = '' THEN 'name' WHEN coalesce(trim(phone), '') = '' THEN 'phone'
            WHEN coalesce(trim(address), '') = '' THEN 'address' WHEN dob IS NULL THEN 'dob'
            WHEN join_date IS NULL THEN 'join_date' WHEN coalesce(trim(package), '') = '' THEN 'package' END
         AS reject_reason, _seq
FROM t"""
