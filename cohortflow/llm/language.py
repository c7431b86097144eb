"""Language identification with error-correcting output codes.

Each language has a codeword. A binary classifier per bit scores a text by its
three-byte sequences, and the codeword with the smallest weighted loss over
all bits names the language. So a few wrong bits don't change the answer. The
classifiers are log odds of sequence counts, which Spark sums over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table
from cohortflow.llm.words import LOWER, slices, text_buffer

BUCKETS = 1 << 14
UNKNOWN = "und"
AMBIGUOUS_SCORE = 0.6   # a lower score is flagged
_SHARPNESS = 4.0        # of losses when turned into a score


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-byte sequences, and the first of each row with the end last.

    A space stands before and after each text, so one letter makes a sequence.
    """
    data, offsets = text_buffer(column)
    rows = np.arange(len(column))
    data = np.insert(LOWER[data], np.concatenate([offsets[:-1], offsets[1:]]), 0x20).astype(np.uint32)
    offsets = offsets + 2 * np.append(rows, len(column))
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(18)
    inside = np.ones(len(code), dtype=bool)
    ends = offsets[1:-1]
    inside[ends - 2] = inside[ends - 1] = False
    return code[inside], offsets - 2 * np.arange(len(offsets))


def codewords(languages: int) -> np.ndarray:
    """A row of signs per language; different rows differ in half of the columns or so.

    Up to seven languages get all ways to split them in two; more get the best
    of many random codes.
    """
    if languages <= 7:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)])
    rng, bits = np.random.default_rng(1), int(np.ceil(10 * np.log2(languages)))
    codes = [rng.choice([-1, 1], (languages, bits)) for _ in range(200)]
    apart = lambda c: ((c[:, None] != c[None]).sum(axis=2) + bits * np.eye(languages, dtype=int)).min()
    split = [c for c in codes if (abs(c.sum(axis=0)) < languages).all()]
    return max(split or codes, key=apart)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray     # language x bit, signs
    odds: np.ndarray      # bucket x bit, log odds scaled so that a usual text scores 1 or -1
    weights: np.ndarray   # of each bit, by how surely it tells its languages apart

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        found, starts = _sequences(column)
        filled = np.diff(starts) > 0
        margins = np.zeros((len(column), self.codes.shape[1]))
        if filled.any():
            sums = np.add.reduceat(self.odds[found], starts[:-1][filled], axis=0)
            margins[filled] = sums / np.diff(starts)[filled][:, None]
        loss = (np.exp(-np.clip(margins[:, None, :] * self.codes[None], -3, 3)) * self.weights).sum(axis=2)
        share = np.exp(-_SHARPNESS * (loss - loss.min(axis=1, keepdims=True)) / self.weights.sum())
        best = loss.argmin(axis=1)
        score = 1 / share.sum(axis=1)
        names = [self.languages[b] for b in best]
        letters = np.add.reduceat(np.append(_MAY_BE_LETTER[text_buffer(column)[0]], False),
                                  text_buffer(column)[1][:-1]) if len(column) else []
        few = np.flatnonzero(np.asarray(letters) < 4)
        for row in few:
            if not any(c.isalpha() for c in column[int(row)].as_py() or ""):
                names[row], score[row] = UNKNOWN, 0.0
        return names, score


_BYTES = np.arange(256)
_MAY_BE_LETTER = ((_BYTES | 0x20) >= 97) & ((_BYTES | 0x20) <= 122) & (_BYTES < 128)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learns from all rows of ``labelled`` that have a language.

    Only a count per language and bucket comes to the driver.
    """
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            names = np.array(batch.column("lang").to_pylist())
            found, starts = _sequences(batch.column("text"))
            of = np.repeat(names, np.diff(starts))
            for name in set(names.tolist()):
                total[name] = total.get(name, 0) + np.bincount(found[of == name], minlength=BUCKETS)
        for name, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(some), pa.string()),
                                              "bucket": pa.array(some), "n": pa.array(counts[some])})

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
    sums = (rows.where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.ones((1, 1)), np.zeros((BUCKETS, 1)), np.ones(1))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, sums["lang"]), sums["bucket"]] = sums["n"]
    share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)

    codes = codewords(len(languages))
    odds = np.zeros((BUCKETS, codes.shape[1]))
    weights = np.ones(codes.shape[1])
    for bit, code in enumerate(codes.T):
        if abs(code.sum()) == len(code):
            continue  # a single language has nothing to be told from
        odds[:, bit] = np.log(share[code > 0].mean(axis=0) / share[code < 0].mean(axis=0))
        margins = share @ odds[:, bit] * code
        odds[:, bit] /= np.abs(margins).mean()
        weights[bit] = max(margins.min() / np.abs(margins).mean(), 0.05)
    return LanguageModel(languages, codes, odds.astype(np.float32), weights)


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row.

    A text that is null or has no letter is ``und`` with score 0. Of languages
    with equal loss the first by name is taken. Other columns are ignored.
    """
    def predict(batches):
        for batch in slices(batches):
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "lang_pred": pa.array(names, pa.string()),
                "score": pa.array(score, pa.float64()), "ambiguous": pa.array(score < AMBIGUOUS_SCORE)})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, "
                           "score double, ambiguous boolean").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """The third of all ids that is kept from training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = corpus_table(spark, base_dir, "documents")
    found = predict_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
