"""Stock: servings needed by sales, all-or-nothing settlement, ledgers.

Needs: an ``R_<id>`` line needs its quantity of item ``id``; a ``C_<id>`` line
needs, for each recipe element, the element's quantity times the line
quantity of the element's item.  Other skus use no stock.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from memberflow.functions.parsing import sku_kind, sku_number
from memberflow.operators.catalog import known_items, recipe_lines
from memberflow.operators.sequences import DEFAULT_BLOCK, block_width, running
from memberflow.operators.sizing import small
from memberflow.schemas import QTY
from memberflow.session import materialize

LOG = logging.getLogger(__name__)

WAITING, ACCEPTED, REJECTED = 0, 1, 2
# Consecutive sale ids that settlement folds in one task: some hundred megabytes.
# Wider blocks leave fewer sales in doubt, and so fewer passes.
BLOCK_SALES = 250_000

REASONS = ["empty", "bad_quantity", "unknown_item", "unknown_product", "bad_recipe",
           "unknown_ingredient"]

_FOLDED = pa.schema([(c, pa.int64()) for c in ("item_id", "closing", "applied", "refused")])


def opening_stock(inventory: DataFrame) -> DataFrame:
    """``item_id, stock``: servings on hand, NULL read as 0."""
    return inventory.select(F.col("id").alias("item_id"),
                            F.coalesce(F.col("servings"), F.lit(0)).cast(QTY).alias("stock"))


def line_needs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Needs of resolved lines (``sale_id, sku, quantity, position``):
    ``sale_id, item_id, need, line_pos, part`` where ``part`` orders a product's
    elements (-1 for a plain item line)."""
    kind, ref = sku_kind("sku"), sku_number("sku")
    base = lines.select("sale_id", "quantity", F.col("position").alias("line_pos"),
                        kind.alias("kind"), ref.alias("ref"))
    items = base.where(F.col("kind") == "item").select(
        "sale_id", F.col("ref").alias("item_id"), F.col("quantity").cast(QTY).alias("need"),
        "line_pos", F.lit(-1).alias("part"))
    recipe = small(recipe_lines(products).where(F.col("parse_status") == "ok").select(
        F.col("product_id").alias("ref"), "item_id", F.col("position").alias("part"), "servings_used"))
    prods = base.where(F.col("kind") == "product").join(recipe, "ref").select(
        "sale_id", "item_id",
        (F.coalesce(F.col("servings_used"), F.lit(0)) * F.col("quantity")).cast(QTY).alias("need"),
        "line_pos", "part")
    return items.unionByName(prods)


def sale_item_needs(needs: DataFrame) -> DataFrame:
    """Per sale and item: total need ``T`` and the peak ``P`` of the running need in
    line order (equal to ``T`` unless some element quantity is negative).
    The window holds one sale's needs of one item, bounded by the cart."""
    w = Window.partitionBy("sale_id", "item_id").orderBy("line_pos", "part") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (needs.withColumn("_cum", F.sum("need").over(w))
            .groupBy("sale_id", "item_id")
            .agg(F.sum("need").cast(QTY).alias("T"), F.max("_cum").cast(QTY).alias("P")))


def precheck(headers: DataFrame, lines: DataFrame, inventory: DataFrame,
             products: DataFrame) -> DataFrame:
    """``sale_id, reject_reason`` for every sale: the first rule its lines break
    (see ``REASONS``), NULL when stock alone decides."""
    kind, ref = sku_kind("sku"), sku_number("sku")
    items = known_items(inventory).withColumn("_item_ok", F.lit(True))
    rl = recipe_lines(products)
    known = known_items(inventory).withColumn("_known", F.lit(True))
    prod_info = small(rl.join(known, "item_id", "left").groupBy("product_id").agg(
        F.first("parse_status").alias("parse_status"),
        F.max(F.when((F.col("parse_status") == "ok") & F.col("_known").isNull(), 1).otherwise(0)).alias("bad_ing"))
        .withColumnRenamed("product_id", "_pid"))
    l2 = (lines.select("sale_id", "quantity", kind.alias("kind"), ref.alias("ref"))
          .join(items, F.col("ref") == F.col("item_id"), "left")
          .join(prod_info, F.col("ref") == F.col("_pid"), "left"))
    is_item, is_prod = F.col("kind") == "item", F.col("kind") == "product"

    def flag(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    flags = l2.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n"),
        flag(F.col("quantity").isNull() | (F.col("quantity") < 1)).alias("bad_quantity"),
        flag(is_item & (F.col("ref").isNull() | F.col("_item_ok").isNull())).alias("unknown_item"),
        flag(is_prod & (F.col("ref").isNull() | F.col("_pid").isNull())).alias("unknown_product"),
        flag(is_prod & (F.col("parse_status") == "malformed")).alias("bad_recipe"),
        flag(is_prod & (F.col("bad_ing") == 1)).alias("unknown_ingredient"))
    j = headers.select("sale_id").join(flags, "sale_id", "left")
    reason = F.when(F.col("n").isNull(), F.lit("empty"))
    for r in REASONS[1:]:
        reason = reason.when(F.col(r) == 1, F.lit(r))
    return j.select("sale_id", reason.alias("reject_reason"))


def _milli(col: str) -> F.Column:
    """A DECIMAL(18,3) amount as exact whole thousandths."""
    return (F.col(col) * F.lit(1000)).cast("bigint")


def _fold_block(rows):
    """Decide one block of sales in ``sale_id`` order, as far as the stock at its start is known.

    ``left`` is what all earlier sales accepted so far have left of the item;
    undecided sales of earlier blocks take between ``least`` and ``most`` of it.
    A sale that fits even after the most is accepted, one that exceeds even what
    the least leaves is rejected, and one in between waits and adds to the doubt.
    """
    rows = rows.sort_values("sale_id", kind="stable").reset_index(drop=True)
    least, most = (dict(zip(rows["item_id"], rows[c])) for c in ("least", "most"))
    taken = dict.fromkeys(least, 0)
    items, totals, peaks, left, sales = (rows[c].tolist() for c in ("item_id", "T", "P", "left", "sale_id"))
    states, start = [WAITING] * len(sales), 0
    while start < len(sales):
        end = start
        while end < len(sales) and sales[end] == sales[start]:
            left[end] -= taken[items[end]]
            end += 1
        own = range(start, end)
        state = (ACCEPTED if all(peaks[i] <= left[i] - most[items[i]] for i in own)
                 else REJECTED if any(peaks[i] > left[i] - least[items[i]] for i in own) else WAITING)
        for i in own:
            states[i] = state
            if state == ACCEPTED:
                taken[items[i]] += totals[i]
            elif state == WAITING:
                least[items[i]] += min(totals[i], 0)
                most[items[i]] += max(totals[i], 0)
        start = end
    rows["state"], rows["left"] = states, left
    return rows[["block", "sale_id", "item_id", "T", "P", "left", "state"]]


def _before(use: DataFrame, *columns: str) -> DataFrame:
    """Sums of ``columns`` over all earlier blocks, per block and item."""
    renamed = use.select("block", "item_id", *(F.col(c).alias(f"_{c}") for c in columns))
    return running(renamed, ["item_id"], "block", {c: ("sum", f"_{c}") for c in columns}, inclusive=False).select("block", "item_id", *columns)


def settle(candidates: DataFrame, demand: DataFrame, opening: DataFrame,
           block_sales: int = BLOCK_SALES) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing settlement in ``sale_id`` order.

    ``candidates``: ``sale_id`` of sales that passed the pre-checks.
    ``demand``: ``sale_id, item_id, T, P`` (see ``sale_item_needs``).
    ``opening``: ``item_id, stock``.

    A running sum is not enough: a rejected sale frees stock for later ones,
    and a per-item fold is not enough either, since one sale spans several
    items.  Sales are cut into blocks of ``block_sales`` consecutive ids, and
    all blocks are folded side by side in passes.  What earlier blocks take of
    an item is known between bounds, which running sums over blocks carry
    forward; a sale is decided once its verdict is the same at both ends.  Only
    undecided sales enter the next pass, and neighbouring blocks join as they
    empty, so the number of blocks shrinks with each pass.  The first block has
    exact bounds and is always decided, so this ends.  A hot item is spread over
    the blocks, and no task holds more than two blocks' worth of sales.

    Each pass is written to the shared checkpoint folder, which cuts lineage.
    Returns ``(verdicts, closing)``: ``sale_id, accepted`` for the candidates
    and ``item_id, stock, sold`` for every opening item.
    """
    demand = materialize(demand.join(candidates, "sale_id", "left_semi"), "settle-demand")
    first = demand.agg(F.min("sale_id")).first()[0] or 0
    # Servings have three decimals; as whole thousandths they are exact BIGINTs.
    waiting = demand.join(small(opening.select("item_id", _milli("stock").alias("left"))), "item_id").select(
        F.floor((F.col("sale_id") - first) / block_sales).alias("block"), "sale_id", "item_id",
        _milli("T").alias("T"), _milli("P").alias("P"), "left")
    passes = []
    while True:
        doubt = waiting.groupBy("block", "item_id").agg(F.sum(F.least("T", F.lit(0))).alias("least"),
                                                        F.sum(F.greatest("T", F.lit(0))).alias("most"))
        bounded = waiting.join(_before(doubt, "least", "most"), ["block", "item_id"])
        folded = materialize(bounded.groupBy("block").applyInPandas(
            _fold_block, "block long, sale_id long, item_id long, T long, P long, left long, state int"), "settle-pass")
        passes.append(folded.where(F.col("state") != WAITING).select("sale_id", "state"))
        undecided = folded.where(F.col("state") == WAITING).drop("state")
        sizes = materialize(undecided.groupBy("block").agg(F.count_distinct("sale_id").alias("n")), "settle-sizes")
        open_blocks = sizes.count()
        LOG.info("settlement pass %d: %d blocks have undecided sales", len(passes), open_blocks)
        if not open_blocks:
            break
        taken = folded.groupBy("block", "item_id").agg(F.sum(F.when(F.col("state") == ACCEPTED, F.col("T")).otherwise(0)).alias("taken"))
        joined = running(sizes, [], "block", {"earlier": ("sum", "n")}, inclusive=False).select(
            "block", F.floor(F.col("earlier") / block_sales).alias("next"))
        waiting = materialize(
            undecided.join(_before(taken, "taken"), ["block", "item_id"]).join(small(joined), "block").select(
                F.col("next").alias("block"), "sale_id", "item_id", "T", "P", (F.col("left") - F.col("taken")).alias("left")), "settle-waiting")
    states = reduce(DataFrame.unionByName, passes).groupBy("sale_id").agg(F.max("state").alias("state"))
    verdicts = (candidates.join(states, "sale_id", "left")
                .select("sale_id", (F.coalesce(F.col("state"), F.lit(ACCEPTED)) == ACCEPTED).alias("accepted")))
    sold = (demand.join(verdicts.where("accepted"), "sale_id", "left_semi")
            .groupBy("item_id").agg(F.sum("T").cast(QTY).alias("sold")))
    closing = (opening.join(sold, "item_id", "left")
               .select("item_id", (F.col("stock") - F.coalesce(F.col("sold"), F.lit(0))).cast(QTY).alias("stock"),
                       F.coalesce(F.col("sold"), F.lit(0)).cast(QTY).alias("sold")))
    return verdicts, closing


def settle_sales(headers: DataFrame, lines: DataFrame, inventory: DataFrame, products: DataFrame,
                 opening: DataFrame | None = None, **settle_options) -> tuple[DataFrame, DataFrame]:
    """Verdicts (``sale_id, accepted, reject_reason``) and closing stock
    (``item_id, stock, sold``) for the sales in ``headers``.

    ``lines`` are resolved cart lines; ``opening`` defaults to the inventory's
    servings; ``settle_options`` go to ``settle``.
    """
    opening = opening if opening is not None else opening_stock(inventory)
    lines = materialize(lines.join(headers.select("sale_id"), "sale_id", "left_semi"), "settle-lines")
    checked = materialize(precheck(headers, lines, inventory, products), "settle-precheck")
    candidates = checked.where(F.col("reject_reason").isNull()).select("sale_id")
    demand = sale_item_needs(line_needs(lines.join(candidates, "sale_id", "left_semi"), products))
    verdicts, closing = settle(candidates, demand, opening, **settle_options)
    out = (checked.join(verdicts, "sale_id", "left")
           .select("sale_id",
                   F.when(F.col("reject_reason").isNull(), F.col("accepted")).otherwise(F.lit(False)).alias("accepted"),
                   F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
                   .when(~F.col("accepted"), F.lit("stock")).alias("reject_reason")))
    return out, closing


def stock_ledger(headers: DataFrame, lines: DataFrame, inventory: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Stock after each sale with no oversell guard: ``sale_id, item_id, need,
    stock_after``.  The running sum is blocked so a hot item spreads over
    tasks, and runs on exact thousandths of a serving."""
    lines = (lines.join(headers.select("sale_id"), "sale_id", "left_semi")
             .where(F.col("quantity").isNotNull() & (F.col("quantity") >= 1)))
    needs = line_needs(lines, products).join(known_items(inventory), "item_id", "left_semi")
    per_sale = needs.groupBy("sale_id", "item_id").agg(F.sum("need").cast(QTY).alias("need"))
    swept = running(per_sale.withColumn("_m", _milli("need")), ["item_id"], "sale_id", {"used": ("sum", "_m")},
                    block=max(DEFAULT_BLOCK, block_width(headers, "sale_id")))
    opening = small(opening_stock(inventory).select("item_id", _milli("stock").alias("_open")))
    return (swept.join(opening, "item_id")
            .select("sale_id", "item_id", "need",
                    ((F.col("_open") - F.col("used")).cast("decimal(20,0)") / F.lit(1000)).cast(QTY)
                    .alias("stock_after")))


def _fold_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply changes that come item by item and in order, keeping only the current item's stock."""
    item, stock, applied, refused = None, 0, 0, 0
    for batch in batches:
        done = []
        for at, opening, change in zip(*(batch[c].to_numpy().tolist() for c in ("item_id", "opening", "change"))):
            if at != item:
                done.append((item, stock, applied, refused))
                item, stock, applied, refused = at, opening, 0, 0
            if stock + change >= 0:
                stock += change
                applied += 1
            else:
                refused += 1
        yield _folded(done)
    yield _folded([(item, stock, applied, refused)])


def _folded(items: list[tuple]) -> pa.RecordBatch:
    rows = [dict(zip(_FOLDED.names, i)) for i in items if i[0] is not None]
    return pa.RecordBatch.from_pylist(rows, schema=_FOLDED)


def adjust_stock(changes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per item, apply signed ``change`` rows in ``_seq`` order (unique) from the opening
    stock, refusing a change that would take stock below zero.

    A change touches one item only, so items are dealt out and each is folded
    once, in order.  Changes stream through the task, so a hot item takes its
    time but no memory.  Returns ``item_id, opening, closing, applied, refused``
    for items with changes.
    """
    opening = opening_stock(inventory)
    ordered = (changes.where(F.col("change").isNotNull()).select("item_id", "_seq", F.col("change").cast(QTY).alias("change"))
               .join(small(opening), "item_id")
               .select("item_id", "_seq", _milli("stock").alias("opening"), _milli("change").alias("change"))
               .repartition("item_id").sortWithinPartitions("item_id", "_seq"))
    folded = ordered.drop("_seq").mapInArrow(_fold_changes, "item_id long, closing long, applied long, refused long")
    closing = (F.col("closing").cast("decimal(20,0)") / F.lit(1000)).cast(QTY)
    return folded.join(small(opening), "item_id").select(
        "item_id", F.col("stock").alias("opening"), closing.alias("closing"), "applied", "refused")
