"""Document fingerprints by a homomorphic multiset hash of their paragraphs.

Every paragraph hashes to a wide vector of numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, each number modulo a power
of two.  The order of the paragraphs does not matter, and a paragraph is added
to or taken from a stored fingerprint without reading the rest of the text.

The vector has three parts: two hashes of the whole paragraph, which tell
documents apart; the number of its sentences; and short lanes, of which each
sentence moves one up or down by one.  Where two documents differ, their lanes
walk apart at random, so the squared distance of the lanes estimates how many
sentences differ, with the same relative error in short and in long texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

# Lanes are bytes, eight to a number.
LANES = 256
# Two numbers below 2**62 add up without overflow.
_WHOLE = (1 << 62) - 1
_EVEN_BYTES, _CARRY = 0x00FF00FF00FF00FF, 0x0100010001000100
_BLOCK_ROWS, _MAX_BLOCKS = 128, 1 << 16


def _shift(value: Column, bits: Column | int, way: str = "left") -> Column:
    return F.call_function("shiftleft" if way == "left" else "shiftrightunsigned", value, bits if isinstance(bits, Column) else F.lit(bits))


def fingerprint(text: Column) -> Column:
    """The vector of a text as an array of numbers: two sums of paragraph hashes, the sentences, then the lanes.

    Paragraphs are lines; empty ones do not count.  A null text counts as empty.
    """
    full = F.coalesce(text, F.lit(""))

    def pieces(pattern: str) -> Column:
        return F.filter(F.split(full, pattern), lambda p: p != "")

    def total(seed: int) -> Column:
        return F.aggregate(pieces("\n"), F.lit(0).cast("long"),
                           lambda s, p: (s + F.xxhash64(p, F.lit(seed)).bitwiseAND(_WHOLE)).bitwiseAND(_WHOLE))

    def lane_word(found: Column, at: Column) -> Column:
        """Eight lanes: the top bits of a sentence's hash choose them, and other bits which one moves and where to."""
        def change(word: Column, key: Column) -> Column:
            bits = (key.bitwiseAND(7) * 8).cast("int")
            old = _shift(word, bits, "right").bitwiseAND(255)
            new = (old + 1 + _shift(key, 8, "right").bitwiseAND(2) * 127).bitwiseAND(255)
            return F.when(_shift(key, 59, "right") == at, word.bitwiseXOR(_shift(old.bitwiseXOR(new), bits))).otherwise(word)
        return F.aggregate(found, F.lit(0).cast("long"), change)

    sentences = F.transform(pieces(r"\n|(?<=[.!?]) +"), lambda s: F.xxhash64(s))
    words = F.sequence(F.lit(0).cast("long"), F.lit(LANES // 8 - 1).cast("long"))
    # The array of one holds the sentences, so that they are cut only once.
    return F.transform(F.array(sentences), lambda found: F.concat(
        F.array(total(1), total(2), F.size(found).cast("long")), F.transform(words, lambda at: lane_word(found, at))))[0]


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of the paragraphs of ``a`` together with those of ``b``, or with ``sign=-1`` without them."""
    def lanes(x: Column, y: Column) -> Column:
        even, odd = ((u + _CARRY + sign * v).bitwiseAND(_EVEN_BYTES) for u, v in (
            (x.bitwiseAND(_EVEN_BYTES), y.bitwiseAND(_EVEN_BYTES)),
            (_shift(x, 8, "right").bitwiseAND(_EVEN_BYTES), _shift(y, 8, "right").bitwiseAND(_EVEN_BYTES))))
        return even.bitwiseOR(_shift(odd, 8))
    whole = F.zip_with(F.slice(a, 1, 3), F.slice(b, 1, 3), lambda x, y: (x + sign * y).bitwiseAND(_WHOLE))
    return F.concat(whole, F.zip_with(F.slice(a, 4, LANES), F.slice(b, 4, LANES), lanes))


def fingerprint_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal text; equal texts have equal fingerprints."""
    return F.lower(F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(v), 16, "0")), ""))


def _length(vector: Column) -> Column:
    """The squared length of the lanes, read as signed bytes: about the number of sentences."""
    def squares(total: Column, word: Column) -> Column:
        lanes = (F.shiftright(_shift(word, up), 56) for up in range(0, 64, 8))
        return reduce(lambda sum_, lane: sum_ + F.pow(lane, F.lit(2)), lanes, total)
    return F.aggregate(F.slice(vector, 4, LANES), F.lit(0.0), squares)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two texts have in common, of all in either: 0 to 1.

    The estimate is within about 0.1 of the true share, however long the texts,
    as long as no lane passes 127: a sentence that one text has more than 127
    times wraps its lane, and the estimate can then be far off.
    A sentence that a text repeats weighs as the square of its count.
    """
    both, apart = _length(a) + _length(b), _length(combine(a, b, -1))
    # Texts that are not equal differ by a sentence at least, even if no lane shows it.
    apart = F.greatest(apart, F.lit(1.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), (both - apart) / (both + apart)))


def _numbers(values, kind: str) -> Column:
    """A constant array; written as one text, however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def range_of(rows: DataFrame) -> Column:
    """The range that a doc_id belongs to; ranges hold about as many rows each, however the ids are spread."""
    parts = min(_MAX_BLOCKS, rows.count() // _BLOCK_ROWS)
    borders = []
    if parts > 1:
        # The rank of a border is off by a quarter of a range at most.
        shares = _numbers((i / parts for i in range(1, parts)), "double")
        borders = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 4 * parts)).first()[0] or ()))
    found = F.lit(0)
    if borders:
        # Binary search: how many borders are not above the id.
        limits, steps = _numbers(borders, "bigint"), _numbers((1 << i for i in reversed(range(len(borders).bit_length()))), "int")
        found = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(limits, n + step - 1) <= F.col("doc_id"), n + step).otherwise(n))
    # Rows without an id come last, in a range of their own.
    return F.when(F.col("doc_id").isNull(), -1).otherwise(found).cast("long").alias("block")


def with_following(rows: DataFrame) -> DataFrame:
    """Add next, a struct of the columns of the next row in descending doc_id; after the last comes the first.

    The ids are cut into ranges, and each range is ordered by itself.  The first
    row of a range also visits the range before, to stand after its last.
    """
    columns, block = rows.columns, range_of(rows)
    # At most _MAX_BLOCKS + 1 rows of numbers, in one task.
    firsts = rows.groupBy(block).agg(F.max("doc_id").alias("first"))
    order = Window.orderBy(F.desc("block"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    visits = firsts.select("first", F.coalesce(F.lag("block").over(order), F.last("block").over(everything)).alias("to"))
    visitors = rows.join(F.broadcast(visits), F.col("doc_id").eqNullSafe(F.col("first"))).select(
        *columns, F.col("to").alias("block"), F.lit(True).alias("visits"))
    placed = rows.select(*columns, block, F.lit(False).alias("visits")).union(visitors)
    inside = Window.partitionBy("block").orderBy("visits", F.desc("doc_id"), *(F.desc(c) for c in columns if c != "doc_id"))
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(inside)).where("not visits").select(*columns, "next")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version whose last third comes from the next document.

    ``documents`` has doc_id and text; other columns are ignored.  Returns
    doc_id, n_chars, edited_sha256, both fingerprints, near_edited (likeness of
    the two) and near_next (to the next document).  Null texts count as empty;
    a single document is its own next; repeated rows follow each other.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_following(texts.select("doc_id", "text", fingerprint(F.col("text")).alias("own")))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring(F.col("next.text"), F.lit(1), third))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "own", F.col("next.own").alias("following"))
    # A vector is an array, which Spark computes once for all its uses below.
    rows = rows.withColumn("other", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("other")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
