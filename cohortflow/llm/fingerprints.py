"""SimHash fingerprints of documents, and all pairs of them within a few bits.

Every word is a term. Its hash votes on each bit with the square of the word's
length, so long, rare words count more than the short ones that all texts share.
Texts that share most terms agree in most bits; unrelated ones agree in about half.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import find_words, mix, slices

BITS = 128
MAX_LENGTH = 12   # of a word, as far as it counts; its square fits in a byte
RADIUS = 6
BLOCKS = 8
_SLICE_BYTES = 1 << 19   # a term takes 128 counters


def fingerprint(column: pa.Array) -> pa.Array:
    """Hexadecimal fingerprints; a text without words has only zeros."""
    words = find_words(column)
    terms, counts = words.hashes(lower=True), words.counts
    filled = counts > 0
    if not len(terms):
        return pa.array(["0" * (BITS // 4)] * len(column))
    weight = (np.minimum(words.end - words.start, MAX_LENGTH) ** 2).astype(np.uint8)
    halves = np.stack([terms, mix(terms ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    votes = np.unpackbits(halves.view(np.uint8), axis=1)
    votes *= weight[:, None]
    begin = words.bounds[:-1][filled]
    yes = np.add.reduceat(votes, begin, axis=0, dtype=np.int64)
    total = np.add.reduceat(weight, begin, dtype=np.int64)
    out = np.zeros((len(column), BITS // 8), dtype=np.uint8)
    out[filled] = np.packbits(2 * yes > total[:, None], axis=1)
    return pa.array([x.tobytes().hex() for x in out])


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by fingerprints; ``columns`` maps each text column to the new name.

    Null texts count as empty. Equal texts have equal fingerprints.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns and f.name not in columns.values()]
    names = [f.name for f in kept]

    def add(batches):
        for batch in batches:
            new = []
            for column in columns:
                parts = [fingerprint(x.column(column)) for x in slices(iter([batch]), column, _SLICE_BYTES)]
                new.append(pa.chunked_array(parts, pa.string()).combine_chunks())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], [*names, *columns.values()])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{c}` string" for c in columns.values()])
    return docs.select(*[f"`{c}`" for c in (*names, *columns)]).mapInArrow(add, schema)


def _words_of(fingerprint_: Column) -> list[Column]:
    """The fingerprint as numbers of 32 bits."""
    return [F.conv(F.substring(fingerprint_, 1 + i, 8), 16, 10).cast("long") for i in range(0, BITS // 4, 8)]


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ; null if one is null."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words_of(a), _words_of(b), strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def _halves(mask: int) -> tuple[int, int]:
    return mask >> 64, mask & (1 << 64) - 1


def _signed(number: int) -> Column:
    """64 bits as Spark's signed number."""
    return F.lit(number - (1 << 64) if number >> 63 else number).cast("long")


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS,
                      column: str = "fingerprint") -> DataFrame:
    """All pairs ``(a, b, distance)``, a < b, of different fingerprints within ``radius`` bits.

    Fingerprints are cut into ``blocks`` parts of whole bytes. Near ones
    differ in at most ``radius`` parts, so they agree in all others. There is a
    table for each choice of others, led by these parts, and near fingerprints
    meet in one of them; where they meet in several, only the first one reports
    the pair. Repeated fingerprints count once; nulls are left out.
    """
    if not 0 <= radius < blocks <= BITS // 8:
        raise ValueError("the radius must be smaller than the number of blocks, and a block at least a byte")
    w = _words_of(F.col(column))
    prints = (prints.select(F.shiftleft(w[0], 32).bitwiseOR(w[1]).alias("high"), F.shiftleft(w[2], 32).bitwiseOR(w[3]).alias("low"))
              .where("high IS NOT NULL").distinct())
    cuts = [BITS * i // (8 * blocks) * 8 for i in range(blocks + 1)]
    masks = [_halves((1 << (BITS - a)) - (1 << (BITS - b))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    tables = []
    for lead in combinations(range(blocks), blocks - radius):
        high, low = (sum(masks[k][half] for k in lead) for half in (0, 1))
        number = F.lit(sum(1 << k for k in lead))
        tables.append(F.struct(number.alias("lead"), F.xxhash64(number, F.col("high").bitwiseAND(_signed(high)),
                                                                F.col("low").bitwiseAND(_signed(low))).alias("key")))
    posted = prints.select("high", "low", F.explode(F.array(*tables)).alias("t")).select("high", "low", "t.*")

    x, y = posted.alias("x"), posted.alias("y")
    high, low = (F.col(f"x.{half}").bitwiseXOR(F.col(f"y.{half}")) for half in ("high", "low"))
    bits = F.bit_count(high) + F.bit_count(low)
    agree = F.lit(0)
    for k, (h, l) in enumerate(masks):
        same = (high.bitwiseAND(_signed(h)) == 0) & (low.bitwiseAND(_signed(l)) == 0)
        agree = agree.bitwiseOR(F.when(same, 1 << k).otherwise(0))
    so_far = F.col("x.lead")   # all parts up to the last leading one
    for step in (1, 2, 4, 8):
        so_far = so_far.bitwiseOR(F.shiftright(so_far, step))
    ordered = (F.col("x.high") < F.col("y.high")) | (F.col("x.high") == F.col("y.high")) & (F.col("x.low") < F.col("y.low"))
    a, b = (F.lower(F.concat(*[F.lpad(F.hex(f"{side}.{half}"), 16, "0") for half in ("high", "low")])) for side in "xy")
    # Sizes are estimated without the copies for the tables, so a broadcast could take far more memory than planned.
    return (x.join(y.hint("merge"), (F.col("x.key") == F.col("y.key")) & (F.col("x.lead") == F.col("y.lead")) & ordered
                   & (bits <= radius) & (agree.bitwiseAND(so_far) == F.col("x.lead")))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), bits.alias("distance")))
