"""Text quality by the votes of similar labelled documents.

Documents are described by how often each shape of word occurs: capitals,
small letters, digits and symbols in their order, whether a word repeats the
one before, and how often the text repeats itself. A latent-semantic space, fitted to the labelled documents, turns
these counts into short vectors. Every document is compared with all labelled
vectors, and the nearest vote with the weight of their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.language import held_out
from cohortflow.llm.tables import corpus_table
from cohortflow.llm.words import find_words, slices, span_hashes

TERMS = 512            # buckets of word shapes
DIMENSIONS = 32        # of the latent-semantic space
MAX_EXAMPLES = 4000    # labelled documents that are fitted and vote
NEIGHBOURS = 15
_BLOCK = 1024          # documents compared at once

_BYTES = np.arange(256)
_SHAPE = np.where((_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), ord("a"),
                  np.where((_BYTES >= 65) & (_BYTES <= 90), ord("A"),
                           np.where((_BYTES >= 48) & (_BYTES <= 57), ord("0"), _BYTES))).astype(np.uint8)


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of word shapes, a row per text.

    The last two columns count words that repeat the word before, and words
    that occurred in the text already.
    """
    words = find_words(column)
    shape = _SHAPE[words.data]
    keep = np.ones(len(shape), dtype=bool)   # a run of one class counts as one character
    keep[1:] = shape[1:] != shape[:-1]
    keep[words.start] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    hashes = span_hashes(shape[keep], at[words.start], at[words.end])
    rows, size = words.rows(), len(column)
    term = (hashes % np.uint64(TERMS - 2)).astype(np.int64)
    out = np.bincount(rows * TERMS + term, minlength=size * TERMS).reshape(size, TERMS).astype(np.float32)
    own = words.hashes(lower=True) ^ (rows.astype(np.uint64) << np.uint64(40))
    again = np.flatnonzero(own[1:] == own[:-1]) + 1
    out[:, -2] = np.bincount(rows[again], minlength=size)
    _, first = np.unique(own, return_index=True)
    out[:, -1] = words.counts - np.bincount(rows[first], minlength=size)
    return out


@dataclass
class VoteModel:
    idf: np.ndarray        # weight of each term
    axes: np.ndarray       # term x dimension
    vectors: np.ndarray    # example x dimension, of length 1
    labels: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        total = np.maximum(counts[:, :-2].sum(axis=1, keepdims=True), 1)
        out = (np.sqrt(counts / total) * self.idf) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest examples, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near, out = min(NEIGHBOURS, len(self.labels)), []
        for start in range(0, len(counts), _BLOCK):
            cosine = self.vector(counts[start:start + _BLOCK]) @ self.vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 1e-6)
            out.append((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(out) if out else np.zeros(0)


def _counted(rows: DataFrame) -> DataFrame:
    def count(batches):
        for batch in slices(batches):
            counts = term_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([c.tobytes() for c in counts])],
                                             ["label", "counts"])
    return rows.mapInArrow(count, "label int, counts binary")


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> VoteModel:
    """Fits the space to at most ``max_examples`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``, 0 or 1; other labels and null texts are left out.
    """
    chosen = (labels.where("label IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    rows = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")   # at most ``max_examples`` rows
    found = _counted(rows.select("text", F.col("label").cast("int").alias("label"))).toPandas()
    counts = np.array([np.frombuffer(x, np.float32) for x in found["counts"]]).reshape(-1, TERMS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = VoteModel(idf, np.eye(TERMS), np.zeros((0, TERMS)), found["label"].to_numpy(np.float64))
    if len(counts):
        total = np.maximum(counts[:, :-2].sum(axis=1, keepdims=True), 1)
        _, _, axes = np.linalg.svd(np.sqrt(counts / total) * idf, full_matrices=False)
        model.axes = axes[:DIMENSIONS].T
        model.vectors = model.vector(counts).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: VoteModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; a null text counts as empty."""
    def score(batches):
        for batch in slices(batches):
            found = model.score(term_counts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.float64()), pa.array((found >= 0.5).astype(np.int32))],
                ["id", "score", "predicted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double, predicted int"
                           ).withColumnRenamed("id", id_column)


def document_quality_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learned from labels of two thirds of the documents."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    found = score_quality(docs, train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
