"""Vector compression: each quarter of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so that assignments, codebooks and errors
are exact and the same on every cluster. The codebooks of all parts start as
the first vectors and are refined in a fixed number of rounds. A round is one
pass over the vectors: tasks assign parts and add them up per entry, Spark adds
up the tasks' sums, and only the codebooks come to the driver.

The nearest entry is found with a geometric near-neighbour access tree (GNAT):
some entries are split points, every other entry belongs to its nearest one,
and each split point keeps the range of its distances to every other split
point's entries. A query's distance to a split point then rules out all
entries of a split point at once, by the triangle inequality. The comparison
is strict and rounded to the safe side, and what is left is compared in whole
numbers, so ties go to the lower entry as in a full search.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

SPLITS = 16                # split points of a tree node, and the most entries of a leaf
LARGEST = 1 << 26          # scaled components below this have errors that fit 64 bits
_EXACT = 1 << 53           # whole numbers up to this are exact as doubles
_ROUNDING = 1e-9           # relative allowance for square roots


def squared_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, one row per query."""
    largest = max((int(np.abs(a).max()) for a in (queries, entries) if a.size), default=0)
    if 4 * largest * largest * queries.shape[1] < _EXACT:
        q, e = queries.astype(np.float64), entries.astype(np.float64)
        return ((q * q).sum(1)[:, None] + (e * e).sum(1)[None] - 2 * q @ e.T).astype(np.int64)
    return np.stack([((queries - e) ** 2).sum(1) for e in entries], axis=1)


@dataclass
class Tree:
    """Entries of a codebook arranged for nearest-neighbour search."""

    points: np.ndarray               # numbers of the split points, or of a leaf's entries
    below: list[Tree | None]         # the other entries, by nearest split point; none in a leaf
    least: np.ndarray | None = None  # [i, j]: distance of split point i to the nearest entry below j
    most: np.ndarray | None = None   # the same to the farthest

    @classmethod
    def of(cls, codebook: np.ndarray, numbers: np.ndarray) -> Tree:
        if len(numbers) <= SPLITS:
            return cls(numbers, [])
        places = [0]                 # each further split point is the entry farthest from all so far
        gaps = squared_distances(codebook[numbers], codebook[numbers[:1]])
        while len(places) < SPLITS:
            places.append(int(gaps.min(1).argmax()))
            gaps = np.hstack([gaps, squared_distances(codebook[numbers], codebook[numbers[places[-1:]]])])
        if not gaps.min(1).any():    # the rest are copies of the split points: no distance tells them apart
            return cls(numbers, [])
        rest = np.setdiff1d(np.arange(len(numbers)), places)
        nearest, away = gaps[rest].argmin(1), np.sqrt(gaps[rest])
        least, most = np.zeros((2, SPLITS, SPLITS))
        below: list[Tree | None] = []
        for j in range(SPLITS):
            mine = nearest == j
            below.append(cls.of(codebook, numbers[rest[mine]]) if mine.any() else None)
            if mine.any():
                least[:, j], most[:, j] = away[mine].min(0), away[mine].max(0)
        return cls(numbers[places], below, least, most)

    def search(self, codebook: np.ndarray, queries: np.ndarray, rows: np.ndarray,
               best: np.ndarray, found: np.ndarray) -> None:
        """Lower ``best`` and ``found`` of the queries ``rows`` to their nearest entry in this tree."""
        distances = squared_distances(queries[rows], codebook[self.points])
        least = distances.min(1)
        first = np.where(distances == least[:, None], self.points, len(codebook)).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (first < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], first[better]
        away = np.sqrt(distances)
        for j, tree in enumerate(self.below):
            if tree is not None:
                reach = np.sqrt(best[rows])[:, None]
                slack = _ROUNDING * (1 + away + self.most[:, j])
                out = (away - self.most[:, j] > reach + slack) | (self.least[:, j] - away > reach + slack)
                left = rows[~out.any(1)]
                if len(left):
                    tree.search(codebook, queries, left, best, found)


def nearest_entries(codebook: np.ndarray, tree: Tree, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query's nearest entry, the lowest of equals, and its squared distance."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    found = np.full(len(queries), len(codebook))
    tree.search(codebook, queries, np.arange(len(queries)), best, found)
    return found, best


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if flat.size and np.abs(flat).max() >= LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST // scale} and {LARGEST // scale}")
    return flat.astype(np.int64).reshape(len(column), -1)


def _assigned(batches, codebooks: np.ndarray, scale: int):
    """Each batch with its scaled parts, their nearest entries and squared distances."""
    trees = [Tree.of(c, np.arange(len(c))) for c in codebooks]
    for batch in batches:
        if batch.num_rows:
            parts = np.split(scaled(batch.column("vector"), scale), len(codebooks), axis=1)
            yield batch, parts, [nearest_entries(*x) for x in zip(codebooks, trees, parts, strict=True)]


def _sums(codebooks: np.ndarray, scale: int):
    """Sums of the parts assigned to each entry, one row per entry and task."""
    def add_up(batches):
        n_parts, n_entries, width = codebooks.shape
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for _, parts, nearest in _assigned(batches, codebooks, scale):
            for p, (part, (found, _)) in enumerate(zip(parts, nearest, strict=True)):
                for k, values in enumerate([None, *part.T]):
                    total[p, :, k] += np.bincount(found, values, n_entries).astype(np.int64)
        used = np.argwhere(total[:, :, 0])
        columns = total[used[:, 0], used[:, 1]].T
        yield pa.RecordBatch.from_arrays([pa.array(used[:, 0]), pa.array(used[:, 1]), *map(pa.array, columns)],
                                         ["part", "entry", *[f"s{k}" for k in range(width + 1)]])
    return add_up


def _codes(codebooks: np.ndarray, scale: int):
    def encode(batches):
        for batch, _, nearest in _assigned(batches, codebooks, scale):
            codes = np.stack([found for found, _ in nearest], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in nearest))], ["id", "label", "code", "error"])
    return encode


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``(id, label, vector)`` of the rows whose vector has only finite components."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                                        F.col(vector_column).alias("vector"))


def learn_codebooks(usable: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    scale: int = SCALE) -> np.ndarray | None:
    """Codebooks ``[part, entry, position]``, or None without vectors.

    They start as the parts of the vectors with the ``entries`` smallest ids.
    Each round assigns every part to its nearest entry and moves the entry to
    their mean, rounded down; an entry without parts stays.
    """
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    if not first.num_rows:
        return None
    size = len(first["vector"][0])
    if not size or size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    start = scaled(first["vector"].combine_chunks(), scale)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    names = [f"s{k}" for k in range(size // parts + 1)]
    for _ in range(rounds):
        sums = usable.mapInArrow(_sums(codebooks, scale), "part long, entry long, " + ", ".join(f"{s} long" for s in names))
        totals = sums.groupBy("part", "entry").agg(*[F.sum(F.col(s).cast("decimal(38,0)")).alias(s) for s in names])
        for part, entry, count, *total in totals.collect():   # one row per entry
            codebooks[part, entry] = [int(t) // int(count) for t in total]
    return codebooks


def encode_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray | None]:
    """Codes ``(id, label, code, error)`` of all usable vectors, and the codebooks.

    ``code`` has one byte per part, the number of its nearest entry; ``error``
    is the squared distance between the scaled vector and what its code stands
    for. Vectors that are null or hold a null or non-finite component are left
    out. All others must have the same number of components, a multiple of
    ``parts``; otherwise the job stops with an error. Rows repeated under one
    id stay. Other columns are ignored. Of at most 256 entries, fewer are used
    when there are fewer vectors.
    """
    usable = usable_vectors(vectors, id_column, vector_column, label_column)
    codebooks = learn_codebooks(usable, parts, entries, rounds, scale)
    kinds = {f.name: f.dataType.simpleString() for f in usable.schema.fields}
    schema = f"id {kinds['id']}, label {kinds['label']}, code binary, error long"
    if codebooks is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    return usable.mapInArrow(_codes(codebooks, scale), schema), codebooks


def codebook_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    flat = [] if codebooks is None else codebooks.reshape(-1).tolist()
    return hashlib.sha256(",".join(map(str, flat)).encode()).hexdigest()


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code and error, with the error of all vectors under its label."""
    encoded, codebooks = encode_vectors(corpus_table(spark, base_dir, "embeddings"))
    encoded = stored(encoded, "vector-codes")
    by_label = encoded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return (encoded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
