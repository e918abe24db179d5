"""Quality rules whose limits follow the data: fences from quantile sketches.

Each text is measured once. The measures of all documents of a language and source go
into quantile sketches (KLL), which tasks build in parts and merge. A document is kept while
its measures lie inside fences around the quartiles, as wide as a multiple of the spread
between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import given_back, set_aside, with_columns
from tillroll.llm.words import Block, blocks, covered, in_document, repeated, stretch_hashes
from tillroll.sources.tables import read_table
from tillroll.storage import reliable_checkpoint

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters")
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Rates that are fenced: the least spread taken for ordinary variation, and the sides with a fence.
RATES = {
    "chars_per_word": (0.5, ("low", "high")),
    "symbols_per_word": (0.05, ("high",)),
    "dup_lines_per_word": (0.01, ("high",)),
    "stutters_per_word": (0.05, ("high",)),
}
FENCE = 6.0  # spreads between quartile and fence

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(marks: np.ndarray) -> np.ndarray:
    """Sums of all prefixes, from the empty one on."""
    return np.concatenate([[0], np.cumsum(marks)])


def _measure(b: Block) -> np.ndarray:
    """The counts of each document of a block, one column per count."""
    letters = _sums((b.data & 0xC0) != 0x80)
    chars = _sums(letters[b.ends] - letters[b.starts])[b.bounds]
    # Line breaks are white space, so the symbols of a document lie in its words.
    symbols = _sums(_SYMBOL[b.data])
    signs = _sums(symbols[b.ends] - symbols[b.starts])[b.bounds]

    # Lines with a word: from the first word's line start to the line's end.
    breaks = np.flatnonzero(b.data == 0x0A)
    first = np.ones(len(b.starts), bool)
    line = np.searchsorted(breaks, b.starts)
    first[1:] = (line[1:] != line[:-1]) | (b.doc[1:] != b.doc[:-1])
    at, doc = line[first], b.doc[first]
    begin = np.where(at > 0, breaks[at - 1] + 1, 0) if len(breaks) else np.zeros(len(at), np.int64)
    end = np.append(breaks, len(b.data))[at]
    begin, end = np.maximum(begin, b.offsets[doc]), np.minimum(end, b.offsets[doc + 1])
    _, copied = repeated(in_document(stretch_hashes(b.data.astype(np.uint64) + np.uint64(1), begin, end), doc))
    dup_lines = np.bincount(doc[copied], minlength=b.n_docs)

    starts = b.windows(REPEAT_WINDOW)
    again, _ = repeated(in_document(stretch_hashes(b.codes, starts, starts + REPEAT_WINDOW), b.doc[starts]))
    inside = _sums(covered(starts[again], REPEAT_WINDOW, len(b.codes)))[b.bounds]
    same = np.zeros(len(b.codes), bool)
    same[1:] = (b.codes[1:] == b.codes[:-1]) & (b.doc[1:] == b.doc[:-1])
    stutters = np.diff(_sums(same)[b.bounds])
    return np.stack([np.diff(b.bounds), np.diff(chars), np.diff(signs), dup_lines, np.diff(inside), stutters], axis=1)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each whole text (a null text: zeros); columns of these names are replaced.

    word_chars: characters in words. n_symbols: characters of ``#*$%&|<>``. n_dup_lines: lines
    with a word that equal an earlier line. n_repeat_words: words in 8-word windows that the
    text holds more than once. n_stutters: words that equal the word before them.
    """

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = [_measure(b) for b in blocks(batch.column(text))]
        table = np.concatenate(counts) if counts else np.zeros((0, len(COUNTS)), np.int64)
        return [pa.array(table[:, i].astype(np.int64)) for i in range(len(COUNTS))]

    return with_columns(docs, [T.StructField(c, T.LongType()) for c in COUNTS], make)


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words, "dup_lines_per_word": F.col("n_dup_lines") / words, "stutters_per_word": F.col("n_stutters") / words}


def fences(measured: DataFrame) -> DataFrame:
    """Limits per language and source: fence_lang, fence_source, and low_ and high_ of every rate.

    Documents that fail the fixed base rules don't shape them. However few documents of a
    language a source has, they alone set its limits: what is ordinary elsewhere need not be here.
    """
    rates = _rates()
    part = measured.filter(~base_failed()).groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(c).alias(r) for r, c in rates.items()])
    part = reliable_checkpoint(part)
    limits = []
    for rate, (least, sides) in RATES.items():
        low, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.75))
        spread = FENCE * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"low_{rate}")] if "low" in sides else []
        limits += [(high + spread).alias(f"high_{rate}")]
    return part.select(F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"), *limits)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add base_failed and kept; a document passes where no fence exists for its language and source."""
    rates = _rates()
    inside = F.lit(True)
    for rate, (_, sides) in RATES.items():
        inside &= F.coalesce(rates[rate] <= F.col(f"high_{rate}"), F.lit(True))
        if "low" in sides:
            inside &= F.coalesce(rates[rate] >= F.col(f"low_{rate}"), F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source"))
    joined = measured.drop("base_failed", "kept").join(limits, same, "left")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & inside).drop(*limits.columns)


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, the counts, base_failed and kept.

    ``docs`` has doc_id, text, lang and source, each possibly null; other columns are ignored.
    """
    measured = reliable_checkpoint(measure(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    return judge(measured, fences(measured)).select("doc_id", *COUNTS[:5], "base_failed", "kept", "n_stutters", "lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    own, names = set_aside(docs)
    plain = measure(docs.select("lang", "source", "text")).drop("text")
    measured = measure(own, names["text"]).withColumns({c: F.col(names[c]) for c in ("lang", "source")})
    return given_back(judge(measured, fences(plain)).filter("kept"), names)


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return document_quality(read_table(spark, data_dir, "documents"))
