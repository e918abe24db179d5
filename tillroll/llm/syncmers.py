"""Fingerprints of texts from closed syncmers.

A text is read as a row of pieces: words, cut after every four letters. Five pieces in a row are
an anchor if the smallest of their hashes is the first or the last: a closed syncmer.
Whether they are depends on these five pieces alone, so a passage has the same anchors wherever
it stands, and an edit changes only the anchors that it touches. An anchor counts once,
however often a text repeats it.

A fingerprint holds the 64 anchors with the smallest hashes of the whole text, each with its
place among the text's anchors. Two texts are as alike as the anchors they share, counted
only where the places fit: shared phrases that are scattered differently don't make a copy.
All of it runs as built-in functions on arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

# Single letters of scripts written without spaces; else words in pieces of up to four letters.
_UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿"
PIECE = rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]{{1,4}}"
ANCHOR_PIECES = 5
KEPT_ANCHORS = 64

# An anchor is one number: 48 bits of hash, then its place in steps of 8 anchors.
_PLACE_BITS = 16
_PLACE_STEP = 8
_EDGE = -(1 << 63)  # stands before and after the text, so that its edges and short texts have anchors, too


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the anchors of the column ``text`` as the array ``name``, by hash; none for a text of white space.

    Each step is a column of its own: nested in one expression, they would be computed again
    for every element.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda w: F.xxhash64(w))
    edge = F.array(F.lit(_EDGE), F.lit(_EDGE))
    n = F.size("_pieces") - ANCHOR_PIECES + 1
    runs = F.arrays_zip(*[F.slice("_pieces", i + 1, F.greatest(n, F.lit(0))).alias(f"w{i}") for i in range(ANCHOR_PIECES)])
    ends = lambda r: F.least(r["w0"], r["w4"]) <= F.least(r["w1"], r["w2"], r["w3"])
    hashes = F.transform(F.filter("_runs", ends), lambda r: F.xxhash64(*[r[f"w{i}"] for i in range(ANCHOR_PIECES)]))
    least = F.slice(F.sort_array(F.array_distinct("_hashes")), 1, KEPT_ANCHORS)
    place = lambda h: F.least(F.floor(F.array_position("_hashes", h) / _PLACE_STEP), F.lit((1 << _PLACE_BITS) - 1))
    return (
        df.withColumn("_pieces", F.concat(edge, pieces, edge))
        .withColumn("_runs", runs)
        .withColumn("_hashes", hashes)
        .withColumn(name, F.transform(least, lambda h: F.shiftleft(F.shiftright(h, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place(h))))
        .drop("_pieces", "_runs", "_hashes")
    )


def as_hex(fingerprint: str) -> Column:
    """A fingerprint as text, 16 hex digits for each anchor."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def with_likeness(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``df`` with the likeness of fingerprints ``a`` and ``b``: twice the shared anchors over all of both.

    It is estimated from the smallest hashes of both texts together. A shared anchor counts if
    it has moved no further than a quarter of the longer text from where most others moved.
    Equal texts have 1, also empty ones.
    """
    hashes = lambda c: F.transform(c, lambda x: F.shiftright(x, _PLACE_BITS))
    placed = lambda c: F.transform(F.filter(c, lambda x: F.array_contains("_both", F.shiftright(x, _PLACE_BITS))), _place)
    longest = F.greatest(*[F.coalesce(F.array_max(F.transform(c, _place)), F.lit(0)) for c in (a, b)])
    usual = F.get(F.sort_array("_moves"), F.floor(F.size("_moves") / 2).cast("int"))
    fitting = F.size(F.filter("_moves", lambda m: m.between(F.col("_usual") - F.col("_reach"), F.col("_usual") + F.col("_reach"))))
    return (
        df.withColumn("_a", hashes(a))
        .withColumn("_b", hashes(b))
        .withColumn("_all", F.slice(F.sort_array(F.array_union("_a", "_b")), 1, KEPT_ANCHORS))
        .withColumn("_both", F.array_intersect(F.array_intersect("_a", "_b"), "_all"))
        .withColumn("_moves", F.zip_with(placed(a), placed(b), lambda x, y: y - x))
        .withColumn("_usual", usual)
        .withColumn("_reach", F.greatest(F.floor(longest / 4), F.lit(1)))
        .withColumn("_fitting", fitting)
        .withColumn(name, F.when(F.size("_all") == 0, 1.0).otherwise(2 * F.col("_fitting") / (F.size("_all") + F.col("_fitting"))))
        .drop("_a", "_b", "_all", "_both", "_moves", "_usual", "_reach", "_fitting")
    )


def _numbers(values: list[int | None]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join("null" if v is None else str(v) for v in values)), ",").try_cast("array<bigint>")


def with_next(docs: DataFrame, columns: list[str], slices: int | None = None) -> DataFrame:
    """``docs`` with ``next_`` and each of ``columns`` of the document that follows by doc_id.

    The first follows the last. Rows without an id come first; rows that share one are ordered
    by the hash of their text. Documents are shuffled once, in slices of neighbouring ids
    (four for each shuffle partition). A slice also gets the first document of the one after it.
    """
    slices = slices or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    shares = [i / slices for i in range(1, slices)] or [0.5]
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, max(10000, 10 * slices))).first()[0] or [])) or [0]
    # The number of cuts up to an id, by halving steps.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    slice_no = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(_numbers(cuts), at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    firsts = sorted(ids.groupBy(slice_no.alias("slice")).agg(F.min("doc_id").alias("id"), F.max(F.col("doc_id").isNull()).alias("unnamed")).collect())
    if not firsts:
        firsts = [(0, None, False)]
    first_ids: list[int | None] = [None] * (firsts[-1][0] + 1)
    before = [0] * len(first_ids)
    for (no, first, unnamed), (previous, *_) in zip(firsts, firsts[-1:] + firsts[:-1]):
        first_ids[no], before[no] = None if unnamed else first, previous
    is_first = F.col("doc_id").eqNullSafe(F.get(_numbers(first_ids), F.col("_slice")))
    own = F.struct(F.col("_slice").cast("long").alias("_to"), F.lit(False).alias("_guest"))
    guest = F.struct(F.get(_numbers(before), F.col("_slice")).alias("_to"), F.lit(True).alias("_guest"))
    sent = docs.withColumn("_slice", slice_no).select(*docs.columns, F.inline(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_to").orderBy("_guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return sent.select(*docs.columns, "_guest", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).filter("NOT _guest").drop("_guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies, and how alike they are.

    The edited text has its last quarter replaced by as much of the next document's beginning.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (the likeness to the edited text and to the next document). ``docs`` has a whole
    number doc_id and text; other columns are ignored and a null text is empty. A single
    document is its own next one. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(texts, "text", "anchors"), ["text", "anchors"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter))
    found = with_fingerprint(paired.withColumn("edited", edited), "edited", "edited_anchors")
    found = with_likeness(with_likeness(found, "anchors", "edited_anchors", "near_edited"), "anchors", "next_anchors", "near_next")
    return found.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex("anchors").alias("fingerprint"),
        as_hex("edited_anchors").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
