"""Set similarity join of documents on word shingles with PartEnum signatures.

Two sets link when they share at least ``percent`` of their union. Then their
sizes are close, and few shingles are in only one of them. So:

* **Bands.** Sets are dealt into bands by size, so that partners lie in the same
  or the next band. Each set joins in with its own band and with the next one.
  A band's sizes bound how many shingles, ``k``, can be in only one of two partners.
* **Partitions.** The range of shingle hashes is cut into a little more than
  ``k / 2`` parts. Partners differ by one shingle at most in some of them.
* **Subsets.** Each part is cut into a few cells, and every choice of all its
  cells but one makes a signature: the shingles in them. Where partners differ by
  one shingle, the choice without its cell is the same for both.

Parts in which a set has few or no shingles would make signatures that many
unrelated sets share. Therefore there are a few parts more than needed, and each
set leaves out as many of its signatures, those of the fewest shingles. Partners
order what they share alike, so they still meet.

Up to a difference of 49 shingles this finds every link. For longer texts all
parts would be hundreds; ``MOST_PARTS`` of them are enough for partners to meet,
except with a chance below one in a million at the lowest similarity.

Equal sets count as one. Each signature's list first links its members to the
smallest one; only members still apart are then compared with each other. What
remains after a bound from parity bits is compared on the full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.near_duplicates import PARITY_BITS, confirmed_pairs, set_digest, set_parity
from cohortflow.llm.tables import corpus_table, stored
from cohortflow.llm.words import mix, shingle_sets, slices
from cohortflow.operators.graph import connected_components

SHINGLE_WORDS = 4
PERCENT = 85
MOST_PARTS = 28        # parts of which signatures are made
MOST_SIGNATURES = 56   # of a set in one band

_PARITY = [f"p{i}" for i in range(PARITY_BITS // 64)]
_SKETCH = [*_PARITY, "n_shingles"]


@lru_cache(maxsize=1024)
def band_of(size: int, percent: int) -> tuple[int, int, int]:
    """The number of a set size's band, its largest size, and the largest size of the next band."""
    number, least = 0, 1
    while (most := 100 * least // percent) < size:
        number, least = number + 1, most + 1
    return number, most, 100 * (most + 1) // percent


@lru_cache(maxsize=256)
def scheme(most: int, percent: int) -> tuple[int, int, int, int]:
    """Parts, parts in use, cells of a part and signatures to leave out, for sets of up to ``most`` shingles."""
    differences = 2 * most * (100 - percent) // (100 + percent)
    spare = min(3, differences // 8)
    parts = differences // 2 + 1 + spare
    used = min(parts, MOST_PARTS)
    return parts, used, max(2, min(4, MOST_SIGNATURES // used)), spare


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set of sorted distinct hashes; none where only equal sets can link."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    band, *most = band_of(len(shingles), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    out = []
    for number, largest in enumerate(most, band):
        if 2 * largest * (100 - percent) < 100 + percent:
            continue
        parts, used, cells, spare = scheme(largest, percent)
        edges = np.arange(used * cells + 1, dtype=np.uint64) * np.uint64((1 << 64) // (parts * cells))
        places = np.searchsorted(shingles, edges)
        if used == parts:
            places[-1] = len(shingles)
        within = np.diff(sums[places]).reshape(used, cells)
        counts = np.diff(places).reshape(used, cells)
        kept = (within.sum(axis=1, dtype=np.uint64)[:, None] - within).reshape(-1)
        n_kept = (counts.sum(axis=1)[:, None] - counts).reshape(-1)
        values = mix(kept ^ mix(np.arange(len(kept), dtype=np.uint64) + np.uint64((number + 1) << 32)))
        out.append(values[np.lexsort((values, n_kept))[spare:]])
    return np.concatenate([np.zeros(0, np.uint64), *out])


def _sketches(percent: int, words: int):
    def sketch(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            parity = np.array([set_parity(s) for s in sets]).view(np.int64)
            digests = [set_digest(s) for s in sets]
            found = [signatures(s, percent) for s in sets]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest_a": pa.array([d[0] for d in digests], pa.int64()),
                "digest_b": pa.array([d[1] for d in digests], pa.int64()),
                "signatures": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                       pa.array(np.concatenate(found).view(np.int64))),
                **{c: pa.array(parity[:, i]) for i, c in enumerate(_PARITY)},
            })
    return sketch


def _may_link(a: str, b: str, percent: int):
    """Whether sizes and parity bits of two sets leave room for a link.

    Sets differ in at least as many shingles as parity bits.
    """
    odd = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _PARITY), F.lit(0))
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return odd * (100 + percent) <= both * (100 - percent)


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at least ``percent``
    similarity reach. Words are lower-cased (A-Z). A text of fewer than ``words``
    words has one shingle; a text without words, or null, has none and is linked
    with nothing. Equal texts are always linked. A row without an id stands alone
    and has no ``component_id``. Rows repeated under one id get the same answer.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = stored(docs.mapInArrow(
        _sketches(percent, words), f"id {id_type}, n_shingles long, digest_a long, digest_b long, "
        "signatures array<long>, " + ", ".join(f"{c} long" for c in _PARITY)), "part-signatures")

    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = (sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("node")))
    nodes = stored(sketches.join(classes.select("node"), F.col("id") == F.col("node"), "left_semi")
                   .dropDuplicates(["id"]), "set-classes")
    names = nodes.select(F.col("id").alias("node"))

    postings = nodes.select("id", F.explode("signatures").alias("value"))
    shared = postings.groupBy("value").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    lists = stored(postings.join(shared.select("value", "head"), "value"), "signature-lists")

    sketch = nodes.select("id", *_SKETCH)
    starred = lists.where("head < id").select(F.col("head").alias("u"), F.col("id").alias("v")).distinct()
    starred = stored(starred.join(sketch.alias("a"), F.col("u") == F.col("a.id"))
                     .join(sketch.alias("b"), F.col("v") == F.col("b.id"))
                     .where(_may_link("a", "b", percent)).select("u", "v"), "star-pairs")
    stars = confirmed_pairs(docs, starred, percent, words)
    grouped = connected_components(spark, names, stars)

    # Lists whose members are in one component already need no further look.
    labelled = lists.join(grouped, F.col("id") == F.col("node")).select("value", "id", "component")
    split = (labelled.groupBy("value").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a < b").select("value"))
    open_lists = stored(labelled.join(split, "value").join(sketch, "id"), "open-lists")
    apart = (open_lists.alias("a").join(open_lists.alias("b"), (F.col("a.value") == F.col("b.value"))
                                        & (F.col("a.id") < F.col("b.id"))
                                        & (F.col("a.component") != F.col("b.component"))
                                        & _may_link("a", "b", percent))
             .select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct())
    apart = stored(apart.join(starred, ["u", "v"], "left_anti"), "other-pairs")
    groups = connected_components(spark, names, stars.unionByName(confirmed_pairs(docs, apart, percent, words)))

    members = classes.join(groups, "node").select(*digest, F.col("component").alias("component_id"))
    return (sketches.select("id", *digest).join(members, digest, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of similar ones."""
    return similar_documents(corpus_table(spark, base_dir, "documents"))
