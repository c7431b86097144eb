"""Packs tokenized documents into as few training sequences as it can.

How a document is placed depends only on its length, and there are at most
``capacity`` lengths. So the packing is planned on counts of equal lengths, a
small table however large the corpus is. Dominance reduction first fixes sets
that no other choice can beat: a document that fills a sequence, two that fill
it exactly, one with nothing to join it, and one that has room for a single
other, which then is the longest that fits. Best fit packs the rest, longest
first. Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table, stored
from cohortflow.llm.words import KnownIds, find_words, part_closing, slices

CAPACITY = 4096
END_ID = 1              # follows each document
KNOWN_WORDS = 300_000   # words whose ids a worker remembers
_SHARES = 64            # parts in which documents of one length are numbered

# The characters that byte-level vocabularies write for bytes: printable ones
# stand for themselves, the others follow from 256 on, in order.
_OTHER_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LEVEL = {b: 256 + i for i, b in enumerate(_OTHER_BYTES)}


class WordTokenizer:
    """Ids of many texts with a lower-casing tokenizer that treats words by themselves.

    A closing mark after a letter or digit is a word of its own to it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer, self._known = Tokenizer.from_file(path), KnownIds(KNOWN_WORDS)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Words of Latin letters go to the model at once: they are only lower-cased before."""
        merge, plain = self._tokenizer.model.tokenize, re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
        out = [None if not plain(w) else [t.id for t in merge(
            w.lower() if w.isascii() else w.lower().encode().decode("latin-1").translate(_BYTE_LEVEL))]
            for w in words]
        other = [i for i, ids in enumerate(out) if ids is None]
        encoded = self._tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
        for i, e in zip(other, encoded, strict=True):
            out[i] = e.ids
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and the first id of each row with the end last."""
        words = find_words(column)
        start, end = part_closing(words.data, words.start, words.end)
        ids, ends = self._known.look_up(words.data, words.data, start, end, self._encode_words)
        return ids, ends[np.searchsorted(start, words.offsets)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """A worker keeps its tokenizer, and the words it knows, from task to task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """``(id, piece, start, length, ids_crc32[, ids])``: each document's ids, cut only if too long."""
    def cut(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for batch in slices(batches):
            ids, bounds = tokenizer.encode(batch.column("text"))
            rows, out = [], []
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                own = np.append(ids[a:b], np.uint32(END_ID))
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append(row)
                    out.append((piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), part))
            columns = list(zip(*out, strict=True))
            arrays = [batch.column("id").take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in columns[:4])]
            if with_ids:
                arrays.append(pa.array([p.astype(np.int32) for p in columns[4]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, piece long, start long, "
                           "length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns ``(copies, [(length, times), ...])`` that hold ``counts[length]`` items of each length."""
    left = {n: c for n, c in counts.items() if c}
    lengths, plan = sorted(left), []

    def take(copies: int, *items: int) -> None:
        plan.append((copies, [(n, 1) for n in items]))
        for n in items:
            left[n] -= copies
            if not left[n] and n in left:
                del left[n]
                lengths.pop(bisect_left(lengths, n))

    def dominating(n: int) -> tuple[int, ...] | None:
        room = capacity - n
        others = [(x, left[x] - (x == n)) for x in lengths[:3]]
        smallest = [x for x, c in others for _ in range(min(c, 2))][:2]
        if not smallest or smallest[0] > room:
            return (n,)
        if left.get(room, 0) > (room == n):
            return (n, room)
        if len(smallest) < 2 or sum(smallest) > room:
            at = bisect_left(lengths, room + 1) - 1
            if lengths[at] == n and left[n] == 1:
                at -= 1
            return (n, lengths[at])
        return None

    changed = True
    while changed:
        changed = False
        for n in reversed(lengths.copy()):
            while n in left and (items := dominating(n)):
                take(left[n] // 2 if items == (n, n) else min(left[x] for x in items), *items)
                changed = True

    room_left: dict[int, list] = {}
    rooms: list[int] = []

    def put(room: int, copies: int, pattern: list[tuple[int, int]]) -> None:
        if copies:
            if room not in room_left:
                insort(rooms, room)
                room_left[room] = []
            room_left[room].append((copies, pattern))

    for n in reversed(lengths):
        count = left[n]
        while count:
            at = bisect_left(rooms, n)
            if at < len(rooms):
                room = rooms[at]
                copies, pattern = room_left[room].pop()
                if not room_left[room]:
                    del room_left[room], rooms[at]
            else:
                room, copies, pattern = capacity, -(-count // (capacity // n)), []
            times = min(room // n, count)
            full = min(copies, count // times)
            put(room - times * n, full, [*pattern, (n, times)])
            put(room, copies - full, pattern) if pattern else None
            count -= full * times
    return plan + [x for group in room_left.values() for x in group]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> tuple[np.ndarray, ...]:
    """Runs of equal lengths, sorted by length and number: key, times, sequence and offset of each."""
    runs, sequence, numbered = [], 0, {}
    for copies, pattern in plan:
        offset = 0
        for n, times in pattern:
            number = numbered.get(n, 0)
            runs.append((n, number, times, sequence, offset))
            numbered[n] = number + copies * times
            offset += n * times
        sequence += copies
    return tuple(np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have ``id``, ``piece`` and ``length``.

    Pieces in a sequence follow each other without gaps from 0. Every row gets
    a place, repeated rows too.
    """
    counts = pieces.groupBy("length").count().collect()   # a row per length, at most ``capacity``
    lengths, firsts, times, sequences, offsets = _places(
        plan_sequences({r["length"]: r["count"] for r in counts}, capacity))
    own = pieces.columns
    shift = 1 << 45   # keys order by length, then number
    keys = lengths * shift + firsts

    def place(batches):
        for batch in batches:
            n, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            run = np.searchsorted(keys, n * shift + number, side="right") - 1
            copy, within = np.divmod(number - firsts[run], times[run])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(sequences[run] + copy),
                 pa.array(offsets[run] + within * n)], [*own, "sequence_id", "offset"])

    shared = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(_SHARES)))
    before = (shared.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share"))
                                          - F.col("n")).alias("before")))
    order = Window.partitionBy("length", "share").orderBy("id", "piece")
    numbered = (shared.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "share"])
                .select(*own, (F.col("before") + F.col("number")).alias("number")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Where each document's tokens go: one row per piece, ``with_ids`` with the tokens themselves.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names. A null or empty text has one token, its end. Rows
    repeated under one id are packed one by one; other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, path, capacity, id_column, text_column, with_ids), "token-pieces")
    return (pack(pieces, capacity).withColumn("piece", F.col("piece").cast("int"))
            .withColumnRenamed("id", id_column))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    return pack_documents(corpus_table(spark, base_dir, "documents"))
