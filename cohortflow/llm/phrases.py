"""Phrases whose words stand together more often than chance, for each language.

Frequent phrases are found as Toivonen's sampling method finds frequent sets:

* A sample of the documents proposes phrases that are probably frequent.
* One pass over all documents counts every proposed phrase and the negative
  border: phrases that were not proposed although all shorter phrases in them
  were. Every single word belongs to one or the other. These counts are exact.
* If a phrase outside the proposal turns out frequent, longer phrases around it
  have not been counted. An expansion pass counts those whose parts are all
  frequent or uncounted themselves. It looks at all lengths at once, so nothing is
  left open after it.

A longer phrase is never more frequent than a part of it, so nothing is missed,
whatever the sample holds; a bad sample only makes the expansion larger.

The first full pass counts hashes, which are much smaller than phrases. Proposed
and frequent phrases reach the tasks as tables of bits of fixed size, set by the
hashes. Phrases that share a hash or a bit can only let in a phrase too many.
Therefore the expansion pass also counts the frequent phrases again, by their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table, stored
from cohortflow.llm.words import LOWER, Words, find_words, mix, slices, span_hashes, text_buffer

MOST_WORDS = 5
LEAST_COUNT = 100
REPORTED = 2000        # phrases of each language
SAMPLE_SHARE = 8       # one document in so many proposes phrases
TABLE_BITS = 26        # the proposal's table has 2**26 bits, 8 MB

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_GAPS = _ENDS_PIECE | np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def piece_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all rows, and how many words follow each one in its piece, itself included."""
    words = find_words(column, _GAPS)
    if not len(words.start):
        return words, np.zeros(0, np.int64)
    marks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[words.data])])
    cut = np.ones(len(words.start) + 1, bool)
    cut[1:-1] = marks[words.start[1:]] > marks[words.end[:-1]]
    cut[words.bounds] = True
    ends = np.flatnonzero(cut)
    return words, np.repeat(ends[1:], np.diff(ends)) - np.arange(len(words.start))


def phrase_hashes(words: Words, languages: np.ndarray) -> np.ndarray:
    """``[k - 1, i]``: a hash of the ``k`` words from word ``i`` on and their language."""
    padded = np.concatenate([words.hashes(lower=True), np.zeros(MOST_WORDS, np.uint64)])
    total, factor, out = languages[words.rows()], np.uint64(1), []
    with np.errstate(over="ignore"):
        for k in range(MOST_WORDS):
            total = total + padded[k:k + len(words.start)] * factor
            factor = factor * _STEP
            out.append(mix(total + np.uint64(k)))
    return np.array(out)


def _row_hashes(column: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(column)
    return span_hashes(data, offsets[:-1], offsets[1:])


def has_bit(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set in the table of 64-bit words."""
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _texts(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The lower-cased phrases of ``size`` words from word ``first`` on, with single spaces."""
    member = (first[:, None] + np.arange(size)).reshape(-1)
    start, length = words.start[member], (words.end - words.start)[member]
    taken = length + 1
    taken[size - 1::size] -= 1
    ends = np.concatenate([[0], np.cumsum(taken)])
    data = np.full(ends[-1], 32, np.uint8)
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    data[np.repeat(ends[:-1], length) + within] = LOWER[words.data[np.repeat(start, length) + within]]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends[::size].astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def _sampled(batches):
    """Hashes of all phrases, with their number in a slice of documents."""
    for batch in slices(batches):
        words, follow = piece_words(batch.column("text"))
        hashes = phrase_hashes(words, _row_hashes(batch.column("lang")))
        found, count = np.unique(np.concatenate([h[follow > k] for k, h in enumerate(hashes)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["hash", "n"])


def _both(found: np.ndarray) -> np.ndarray:
    """For phrases longer by a word: whether the parts without the last and the first word are marked."""
    return found & np.append(found[1:], False)


def _proposed_and_border(proposed: np.ndarray):
    """Hashes of the phrases whose parts are all proposed, with their number in a slice of documents."""
    def count(batches):
        for batch in slices(batches):
            words, follow = piece_words(batch.column("text"))
            hashes = phrase_hashes(words, _row_hashes(batch.column("lang")))
            for k, found in enumerate(hashes):
                counted = _both(has_bit(proposed, hashes[k - 1])) if k else True
                distinct, n = np.unique(found[(follow > k) & counted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["hash", "n"])
    return count


def _frequent_and_expansion(proposed: np.ndarray, frequent: np.ndarray):
    """Phrases found frequent, and those not counted yet of which no part is known to be rare.

    Each comes with its number in a slice of documents. Size 0 counts all words.
    """
    def count(batches):
        for batch in slices(batches):
            words, follow = piece_words(batch.column("text"))
            hashes = phrase_hashes(words, _row_hashes(batch.column("lang")))
            for k, found in enumerate(hashes):
                if k:
                    counted = _both(has_bit(proposed, hashes[k - 1]))
                    open_still = np.where(counted, has_bit(frequent, found), _both(open_still))
                else:
                    open_still = has_bit(frequent, found)
                at = np.flatnonzero((follow > k) & open_still)
                _, place, n = np.unique(found[at], return_index=True, return_counts=True)
                first = at[place]
                row = np.searchsorted(words.bounds, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(row)), _texts(words, first, k + 1),
                     pa.array(np.full(len(n), k + 1, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([""] * batch.num_rows), pa.array(np.zeros(batch.num_rows, np.int32)),
                 pa.array(words.counts)], ["lang", "phrase", "size", "n"])
    return count


def _bits(hashes: DataFrame) -> np.ndarray:
    """A table with the bit of each hash set. It is put together by Spark and has a fixed size."""
    place = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    one = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    words = (hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(one).alias("bits"))).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, sample_share: int = SAMPLE_SHARE,
                     id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``(lang, phrase, size, n)`` of all phrases of up to five words that occur ``least`` times.

    A language with that many words also has a row of size 0 that counts them all. Counts are per language (null: ``und``) and exact. Texts are lower-cased (A-Z)
    and cut into pieces at ``.,;:!?`` and line ends; a phrase lies within one. Null
    and empty texts have no phrases. Rows repeated under one id count each. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"))
    chosen = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(sample_share)) == 0)
    # Below the expected count, so that few phrases near the limit are left to further passes.
    likely = (chosen.select("text", "lang").mapInArrow(_sampled, "hash long, n long").groupBy("hash")
              .agg(F.sum("n").alias("n")).where(F.col("n") * 2 * sample_share >= least))
    proposed = _bits(likely)
    counted = (texts.select("text", "lang").mapInArrow(_proposed_and_border(proposed), "hash long, n long")
               .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    found = (texts.select("text", "lang")
             .mapInArrow(_frequent_and_expansion(proposed, _bits(counted)), "lang string, phrase string, size int, n long")
             .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return stored(found, "frequent-phrases")


def _words_of(phrase: str, first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = REPORTED, **options) -> DataFrame:
    """Each language's phrases of two to five words that hold together best.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``: ``a`` counts the phrase,
    ``l`` and ``r`` its two parts where it comes apart most easily, ``n`` all words
    of the language. The score is 1000 times how much more often the parts stand
    together than they would by chance, rounded down. A phrase that always stands
    within one longer phrase is left out. See :func:`frequent_phrases` for how
    texts are read and for ``options``.
    """
    found = frequent_phrases(docs, least, **options)
    totals = found.where("size = 0").select("lang", "n")
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    long = found.where("size > 1").withColumnRenamed("n", "a")
    # A phrase inside a longer one of the same count is also inside one that is longer by a word.
    inner = (long.where("size > 2")
             .select("lang", "a", F.explode(F.array(_words_of("phrase", 1, F.col("size") - 1),
                                                    _words_of("phrase", 2, F.col("size") - 1))).alias("phrase")).distinct())
    cuts = (long.join(inner, ["lang", "phrase", "a"], "left_anti")
            .select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("*", _words_of("phrase", 1, F.col("k")).alias("left"),
                    _words_of("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    scored = (cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("part_n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("part").alias("right"), F.col("part_n").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr("CAST(1000 * CAST(a AS DECIMAL(38,0)) * n AS DECIMAL(38,0))"
                                          " div (CAST(l AS DECIMAL(38,0)) * r)")))
    weakest = (scored.groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(corpus_table(spark, base_dir, "documents"))
