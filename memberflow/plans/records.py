"""Runs that clean the stored records for good: people registered twice, ledger text, data of deleted members.

Each publishes the tables it changes together, under ``output_root`` or in a new
folder of the session's checkpoint folder.  Run on its own result, it changes nothing.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.functions.parsing import iso_or_day_first_date
from memberflow.functions.text import normalised_name
from memberflow.operators.billing import stored_total
from memberflow.operators.sequences import number_rows
from memberflow.operators.sizing import small
from memberflow.operators.tables import delete_by_key
from memberflow.plans import sqlparts as S
from memberflow.plans.common import attach_row, t
from memberflow.plans.people import DUPLICATE_MEMBERS_SQL, duplicate_members
from memberflow.session import materialize, scratch_path
from memberflow.sources.sinks import publish_together

MEMBER_TABLES = ("payments", "attendance_events", "member_edits", "payment_requests")


def _rows_per_member(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ``member_id``, how many rows of each table have it, in a column with the table's name."""
    marked = [df.select("member_id", *(F.lit(int(name == other)).alias(other) for other in tables)) for name, df in tables.items()]
    return reduce(DataFrame.unionAll, marked).groupBy("member_id").agg(*(F.sum(name).alias(name) for name in tables))


def merge_duplicate_members(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Merge people registered more than once into their first registration.

    Returns ``member_id`` (merged away), ``kept_id`` and how many payments, door
    events, edits and requests move.  Writes members without the merged ones, the
    four other tables with kept ids, and the mapping as ``merged_members``.
    """
    members, tables = t(spark, root, "members"), {name: t(spark, root, name) for name in MEMBER_TABLES}
    merged = materialize(duplicate_members(spark, root).where("member_id <> canonical_id").groupBy("member_id").agg(
        F.min("canonical_id").alias("kept_id")), "merged-members")

    def moved(df: DataFrame) -> DataFrame:
        return df.join(merged, "member_id", "left").withColumn("member_id", F.coalesce("kept_id", "member_id")).select(*df.columns)

    publish_together({"members": delete_by_key(members, merged, "member_id").select(*members.columns), "merged_members": merged,
                      **{name: moved(df) for name, df in tables.items()}}, output_root or scratch_path(spark, "merge"))
    counts = merged.join(_rows_per_member(tables), "member_id", "left")
    return counts.select("member_id", "kept_id", *(F.coalesce(name, F.lit(0)).alias(out) for name, out in zip(
        MEMBER_TABLES, ("payments_moved", "events_moved", "edits_moved", "requests_moved"))))


def repair_ledger(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Mend package names, date texts and totals of the dues ledger, and take out double submissions.

    Returns the remaining payments with the names of the columns that were mended.
    Writes ``payments``, ``removed_payments`` (with ``kept_seq``, the row that
    stays) and ``payment_fixes`` (old and new text of every mended column).
    """
    payments = t(spark, root, "payments")
    listed = t(spark, root, "packages").groupBy(normalised_name("name").alias("_name")).agg(
        F.collect_set("name").alias("_exact"), F.min_by("name", "_seq").alias("_listed"))
    total, text = stored_total(), F.trim("total")
    # Text with more digits than the type holds is equal only if the rest are zeros.
    right = text.rlike(r"^-?[0-9]+(\.[0-9]{1,10}0*)?$") & (text.try_cast("decimal(38,10)") == total)
    new = {"package": F.when(F.array_contains("_exact", F.col("package")), F.col("package")).otherwise(F.coalesce("_listed", "package")),
           "date": F.coalesce(F.date_format(iso_or_day_first_date("date"), "dd-MM-yyyy"), "date"),
           "total": total.cast("string")}
    changed = {c: ~F.col(c).eqNullSafe(new[c]) for c in ("package", "date")} | {"total": ~F.coalesce(right, F.lit(False))}
    fixes = F.array_compact(F.array(*(F.when(changed[c], F.struct(F.lit(c).alias("column"), F.col(c).alias("old_value"), new[c].alias("new_value")))
                                      for c in new)))
    mended = payments.withColumn("_name", normalised_name("package")).join(small(listed), "_name", "left").select(
        *(new[c].alias(c) if c in new else c for c in payments.columns), fixes.alias("_fixes"))

    same = [c for c in payments.columns if c != "_seq"]
    kept = materialize(mended.groupBy(*same).agg(F.min_by(F.struct("_seq", "_fixes"), "_seq").alias("_first"), F.count(F.lit(1)).alias("_copies"))
                       .select(*same, "_first.*", "_copies"), "repaired-ledger")
    again = kept.where("_copies > 1").select(F.col("_seq").alias("kept_seq"), *(F.col(c).alias(f"_{c}") for c in same))
    removed = mended.join(again, reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same))).where("_seq <> kept_seq")
    publish_together({"payments": kept.select(*payments.columns), "removed_payments": removed.select(*payments.columns, "kept_seq"),
                      "payment_fixes": kept.select("_seq", F.inline("_fixes"))}, output_root or scratch_path(spark, "ledger-repair"))
    return kept.select("_seq", "member_id", "package", "date", F.col("total").cast("decimal(18,2)").alias("total"),
                       F.col("_fixes.column").alias("fixes"))


def _replacement_ids(ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """A new id for each of ``ids``, below 0 and below every id in use.

    They are numbered in an order drawn from a random number that is kept in
    memory only (a table's values show in no plan or log), so that nobody can
    work out afterwards who had which id.
    """
    lowest = reduce(DataFrame.unionAll, (df.select("member_id") for df in tables.values())).agg(F.min("member_id")).first()[0]
    secret = ids.sparkSession.createDataFrame([(secrets.randbits(62),)], "secret long")
    drawn = attach_row(ids, secret).select("member_id", F.pmod(F.xxhash64("secret", "member_id"), F.lit(1 << 62)).alias("drawn"))
    return number_rows(drawn, "drawn", out="rank").select("member_id", (F.lit(min(0, lowest or 0)) - F.col("rank")).alias("new_id"))


def erase_member_data(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Remove the personal data of members whose deletion was asked for; money and visits stay under a replacement id.

    Returns per erased id whether a profile was removed and how many rows of the
    other tables were removed or changed.  Writes all five tables; nothing that
    is written links a replacement to the id before.
    """
    tables = {name: t(spark, root, name) for name in ("members", *MEMBER_TABLES)}
    asked = (F.lower(F.trim("action")) == "delete") & F.col("member_id").isNotNull()
    gone = materialize(tables["member_edits"].where(asked).select("member_id").distinct(), "erased-members")
    replaced = _replacement_ids(gone, tables)

    def anonymous(df: DataFrame) -> DataFrame:
        known = F.col("new_id").isNull()
        private = {c: F.when(known, F.col(c)) for c in ("member_name", "comments") if c in df.columns}
        return df.join(replaced, "member_id", "left").withColumns(
            private | {"member_id": F.coalesce("new_id", "member_id")}).select(*df.columns)

    publish_together({name: delete_by_key(df, gone, "member_id").select(*df.columns) if name in ("members", "member_edits") else anonymous(df)
                      for name, df in tables.items()}, output_root or scratch_path(spark, "erasure"))
    return gone.join(_rows_per_member(tables), "member_id").select(
        "member_id", (F.col("members") > 0).alias("profile_removed"), F.col("member_edits").alias("edits_removed"),
        F.col("payments").alias("payments_changed"), F.col("payment_requests").alias("requests_changed"),
        F.col("attendance_events").alias("events_changed"))


# Reference SQL (DuckDB, tables as views under their names); tests compare each job with it.

def _count(table: str) -> str:
    return f"(SELECT count(*) FROM {table} x WHERE x.member_id = g.member_id)"


MERGE_DUPLICATE_MEMBERS_SQL = f"""
WITH d AS ({DUPLICATE_MEMBERS_SQL}),
g AS (SELECT member_id, min(canonical_id) AS kept_id FROM d WHERE member_id <> canonical_id GROUP BY 1)
SELECT member_id, kept_id, {_count('payments')} AS payments_moved, {_count('attendance_events')} AS events_moved,
       {_count('member_edits')} AS edits_moved, {_count('payment_requests')} AS requests_moved FROM g"""

REPAIR_LEDGER_SQL = f"""
WITH names AS (SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS n, arg_min(name, _seq) AS listed FROM packages GROUP BY 1),
r AS (
  SELECT p._seq, p.member_id, p.member_name, p.amount, p.additional_cost, p.package_discount, p.additional_discount,
         p.comments, p.status, p.remaining_days, p.package AS old_package, p.date AS old_date, p.total AS old_total,
         CASE WHEN p.package IN (SELECT name FROM packages) THEN p.package ELSE coalesce(listed, p.package) END AS package,
         coalesce(strftime(coalesce({S.iso('p.date')}, {S.day_first('p.date')}), '%d-%m-%Y'), p.date) AS date,
         CAST(coalesce(amount, 0) - coalesce(package_discount, 0) + coalesce(additional_cost, 0) - coalesce(additional_discount, 0)
              AS DECIMAL(18,2)) AS total
  FROM payments p LEFT JOIN names ON n = lower(trim(regexp_replace(p.package, '\\s+', ' ', 'g')))),
f AS (
  SELECT *, list_concat(CASE WHEN package IS DISTINCT FROM old_package THEN ['package'] ELSE [] END,
                        CASE WHEN date IS DISTINCT FROM old_date THEN ['date'] ELSE [] END,
                        CASE WHEN regexp_matches(trim(old_total), '^-?[0-9]+([.][0-9]+)?$')
                              AND TRY_CAST(trim(old_total) AS DECIMAL(38,10)) = total THEN [] ELSE ['total'] END) AS fixes FROM r)
SELECT min(_seq) AS _seq, member_id, package, date, total, arg_min(fixes, _seq) AS fixes
FROM f GROUP BY member_id, member_name, package, amount, additional_cost, package_discount, additional_discount, date,
                comments, status, remaining_days, total"""

ERASE_MEMBER_DATA_SQL = f"""
WITH g AS (SELECT DISTINCT member_id FROM member_edits WHERE lower(trim(action)) = 'delete' AND member_id IS NOT NULL)
SELECT member_id, {_count('members')} > 0 AS profile_removed, {_count('member_edits')} AS edits_removed,
       {_count('payments')} AS payments_changed, {_count('payment_requests')} AS requests_changed,
       {_count('attendance_events')} AS events_changed FROM g"""
