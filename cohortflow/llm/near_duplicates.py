"""Near-duplicate documents: MinHash signatures joined coordinate by coordinate.

A document's set holds its distinct five-word shingles. Its signature has one
minimum per hash function, and each coordinate's value is a posting list of
the documents that share it. Documents with similarity ``s`` share each value
with probability ``s``, so true partners share at least ``MATCHES`` of the
``COORDINATES`` lists (chance of fewer at the default similarity: below 1e-6).

* **Skip.** Two documents that share at least m of n lists also share one of
  the n - m + 1 rarest lists of each. So each document skips its m - 1 longest
  lists; lists of one document count as the rarest and need no join.
* **Merge.** The remaining lists are joined, and a pair stays only if enough
  coordinates collide. Four bits of every coordinate travel with a posting,
  so the count is a bit operation inside the join and never too low.
* **Differ.** A posting also holds a parity bit for each of 512 parts of the
  shingle space. Sets differ in at least as many shingles as parity bits, so
  pairs that differ in too many are dropped, and no true pair is.
* **Confirm.** Remaining pairs are compared on their full shingle sets.

Large groups of copies stay linear: equal sets are one class with one
signature, and each list first links its members to one of them, then within small groups.
Only members that are still apart after that are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table, stored
from cohortflow.llm.words import mix, shingle_sets, slices
from cohortflow.operators.graph import connected_components

SHINGLE_WORDS = 5
COORDINATES = 48
MATCHES = 26
PARITY_BITS = 512
STARS = 4   # times that members are compared with one of their list before all that are still apart are
GROUP = 8   # members of a list that are compared with one of them

_MATCHED = [f"c{i}" for i in range(COORDINATES // 16)]   # four bits of 16 coordinates in a number
_PARITY = [f"p{i}" for i in range(PARITY_BITS // 64)]
_SKETCH = [*_MATCHED, *_PARITY, "n_shingles"]
_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))[:, None]
_FACTORS = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))[:, None] | np.uint64(1)
_BLOCK = 1024          # shingles hashed at once


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function; zeros for an empty set."""
    if not len(shingles):
        return np.zeros(COORDINATES, np.uint64)
    parts = (shingles[i:i + _BLOCK] for i in range(0, len(shingles), _BLOCK))
    return np.min([((part ^ _SEEDS) * _FACTORS).min(axis=1) for part in parts], axis=0)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash range, whether it holds an odd number of shingles."""
    part = (shingles >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=PARITY_BITS) & 1)


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that are equal for equal sets."""
    a = mix(np.bitwise_xor.reduce(mix(shingles))[None])[0] if len(shingles) else 0
    b = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) if len(shingles) else 0
    return np.uint64(a).astype(np.int64), np.uint64(b).astype(np.int64)


def _sketches(batches):
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        signatures = np.array([_signature(s) for s in sets])
        few_bits = mix(signatures).astype(np.uint8) & 15
        matched = np.ascontiguousarray(few_bits[:, ::2] | few_bits[:, 1::2] << 4).view(np.int64)
        parity = np.array([set_parity(s) for s in sets]).view(np.int64)
        digests = [set_digest(s) for s in sets]
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest_a": pa.array([d[0] for d in digests], pa.int64()),
            "digest_b": pa.array([d[1] for d in digests], pa.int64()),
            "signature": pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1) * COORDINATES, pa.int32()),
                pa.array(signatures.reshape(-1).astype(np.int64))),
            **{c: pa.array(matched[:, i]) for i, c in enumerate(_MATCHED)},
            **{c: pa.array(parity[:, i]) for i, c in enumerate(_PARITY)},
        })


def _shingle_bytes(words: int):
    def collect(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"),
                                              "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return collect


def _linked(percent: int):
    def compare(batches):
        for batch in batches:
            a, b = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("a_set", "b_set"))
            keep = []
            for x, y in zip(a, b, strict=True):
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return compare


def _may_link(a: str, b: str, percent: int):
    """Whether enough coordinates of two sketches agree, and not too many parity bits differ."""
    apart, odd = F.lit(0), F.lit(0)
    for c in _MATCHED:
        x = F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))
        for shift, mask in ((2, 0x33), (1, 0x11)):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(int(f"{mask:02x}" * 8, 16)))
        apart = apart + F.bit_count(x)
    for c in _PARITY:
        odd = odd + F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")))
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (apart <= COORDINATES - MATCHES) & (odd * (100 + percent) <= both * (100 - percent))


def confirmed_pairs(docs: DataFrame, pairs: DataFrame, percent: int, words: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs ``(u, v)`` whose full sets of shingles of ``words`` words are similar enough."""
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    id_type = docs.schema["id"].dataType.simpleString()
    sets = docs.join(wanted, "id", "left_semi").mapInArrow(_shingle_bytes(words), f"id {id_type}, shingles binary")
    sets = stored(sets.dropDuplicates(["id"]), "shingle-sets")
    both = (pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a_set")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b_set")), "v"))
    return stored(both.select("u", "v", "a_set", "b_set")
                  .mapInArrow(_linked(percent), f"u {id_type}, v {id_type}"), "near-links")


def _rarest_lists(postings: DataFrame) -> DataFrame:
    """The lists ``(id, value, length)`` in which each document must meet its partners.

    ``postings`` has ``id``, ``value`` and ``needed``, how many values a partner
    must share. All but ``needed - 1`` of a document's values are merged, the
    rarest first; values of one document are the rarest and drop out.
    """
    lengths = postings.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    return (postings.join(lengths, "value").groupBy("id", "needed")
            .agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("lists"))
            .where(F.size("lists") >= F.col("needed"))
            .select("id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - F.col("needed") + 1)).alias("list"))
            .select("id", "list.value", "list.length"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` similarity.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every row of
    ``docs``: the size of its shingle set, the smallest id of its group, and
    whether it is that document. Words are lower-cased (A-Z). A text of fewer
    than five words has one shingle; a text without words, or null, has none
    and is linked with nothing. Equal texts are always linked. A row without
    an id is its own group: its ``component_id`` is null and it is kept. Rows
    repeated under one id get the same answer. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = stored(docs.mapInArrow(
        _sketches, f"id {id_type}, n_shingles long, digest_a long, digest_b long, signature array<long>, "
        + ", ".join(f"{c} long" for c in _MATCHED + _PARITY)), "signatures")

    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = (sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(*digest)
               .agg(F.min("id").alias("node")))
    nodes = sketches.join(classes.select("node"), F.col("id") == F.col("node"), "left_semi").dropDuplicates(["id"])

    merged = _rarest_lists(nodes.select("id", F.lit(MATCHES).alias("needed"), F.explode("signature").alias("value")))
    lists = stored(merged.join(nodes.select("id", *_SKETCH), "id"), "posting-lists")

    names = nodes.select(F.col("id").alias("node"))
    links, tried, groups = None, None, names.withColumn("component", F.col("node"))
    for turn in range(STARS + 1):
        labelled = lists.join(groups.withColumnRenamed("node", "id"), "id")
        if turn < STARS:
            # First the whole list is compared with one member, then small groups of it, dealt anew each time.
            drawn = F.xxhash64("id", F.lit(turn))
            group = F.pmod(drawn, F.ceil(F.col("length") / GROUP)) if turn else F.lit(0)
            labelled = labelled.withColumn("group", group)
            centre = F.min_by(F.struct("id", "component", *_SKETCH), F.struct(drawn, "id"))
            others = labelled.groupBy("value", "group").agg(centre.alias("h")).select("value", "group", "h.*")
            ordered = (F.col("h.group") == F.col("m.group")) & (F.col("h.id") != F.col("m.id"))
        else:
            others, ordered = labelled, F.col("h.id") < F.col("m.id")
        pairs = (others.alias("h").join(labelled.alias("m"), (F.col("h.value") == F.col("m.value")) & ordered
                                        & (F.col("h.component") != F.col("m.component")) & _may_link("h", "m", percent))
                 .select(F.least("h.id", "m.id").alias("u"), F.greatest("h.id", "m.id").alias("v")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["u", "v"], "left_anti")
        pairs = stored(pairs, "near-pairs")
        found = confirmed_pairs(docs, pairs, percent)
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        groups = connected_components(spark, names, links)

    members = (classes.join(groups, "node").select(*digest, F.col("component").alias("component_id")))
    return (sketches.select("id", *digest).join(members, digest, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))
