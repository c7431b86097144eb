"""SentencePiece encoding for merge-type vocabularies, and decoding.

The encoder keeps an agenda of adjacent symbol pairs, best score first. No
piece of the vocabulary holds a space after another character or joins a
closing mark to a word, so a text falls into chunks that never merge.
Each distinct chunk is encoded once and checked against the library.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import corpus_table
from cohortflow.llm.words import KnownIds, part_closing, slices, text_buffer

KNOWN_CHUNKS = 800_000   # whose ids a worker remembers
SHORT_CHUNK = 48         # characters up to which a list is faster than a heap
_SPACE = "▁"        # stands for a space in pieces
_NEVER = float("inf")
_NO_PIECE = (_NEVER, 0)


class MergeEncoder:
    """Encodes texts with the vocabulary of a merge-type SentencePiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = p = SentencePieceProcessor(model_file=path)
        special = [p.is_control, p.is_unknown, p.is_byte, p.is_unused]
        normal = [i for i in range(p.get_piece_size()) if not any(f(i) for f in special)]
        self._pieces = {p.id_to_piece(i): (-p.get_score(i), i) for i in normal}
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self._pieces):
            raise ValueError("the vocabulary has pieces that go across spaces")
        if any(re.search("[0-9A-Za-z][.,;:!?]", piece) for piece in self._pieces):
            raise ValueError("the vocabulary has pieces that join closing marks to words")
        self._bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._known = KnownIds(KNOWN_CHUNKS)

    def encode_symbol(self, symbol: str) -> list[int]:
        """The library's id of a single character that has a piece, else of its bytes."""
        known = self.library.piece_to_id(symbol)
        return [known] if known != self.library.unk_id() else [self._bytes[b] for b in symbol.encode()]

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of a chunk, with spaces written as the vocabulary does."""
        symbols = self._merged(text) if len(text) <= SHORT_CHUNK else self._merged_long(text)
        out, pieces = [], self._pieces
        for s in symbols:
            if s in pieces:
                out.append(pieces[s][1])
            elif s:
                out.extend(self._bytes[b] for b in s.encode())
        return out

    def _merged(self, text: str) -> list[str]:
        """The symbols left after all merges; the agenda has an entry for each pair, in place."""
        get, symbols = self._pieces.get, list(text)
        agenda = [get(text[i:i + 2], _NO_PIECE)[0] for i in range(len(text) - 1)]
        while agenda and (best := min(agenda)) != _NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = get(symbols[i] + symbols[i + 1], _NO_PIECE)[0]
            if i:
                agenda[i - 1] = get(symbols[i - 1] + symbols[i], _NO_PIECE)[0]
        return symbols

    def _merged_long(self, text: str) -> list[str]:
        """The same with the agenda in a heap, for time in proportion to the text."""
        pieces = self._pieces
        symbols, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        agenda = [(pieces[pair][0], i, pair) for i in range(len(text) - 1)
                  if (pair := text[i:i + 2]) in pieces]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= len(text) or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < len(text):
                before[k] = i
                if (new := pair + symbols[k]) in pieces:
                    heappush(agenda, (pieces[new][0], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in pieces:
                heappush(agenda, (pieces[new][0], h, new))
        return symbols

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks, checked against the library, which puts the first space before a text itself."""
        own = [self.encode_chunk(c.replace(" ", _SPACE)) for c in chunks]
        found = self.library.encode([c[1:] for c in chunks], num_threads=1)
        for chunk, ids, right in zip(chunks, own, found, strict=True):
            if len(chunk) == 1:   # a closing mark, or a space that ends the text
                right = self.encode_symbol(chunk.replace(" ", _SPACE))
            if ids != right:
                raise ValueError(f"ids differ from the library's for {chunk[:100]!r}")
        return own

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Each row's ids between the begin and end ids; an empty row has only these."""
        data, offsets = text_buffer(pc.replace_substring(column, _SPACE, " "))   # both are the same symbol
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][filled]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data)) if len(start) else start
        start, end = part_closing(data, start, end)
        all_ids, ends = self._known.look_up(data, data, start, end, self._encode_chunks)
        bounds = ends[np.searchsorted(start, offsets)]
        first, last = np.uint32(self.library.bos_id()), np.uint32(self.library.eos_id())
        return [np.concatenate([[first], all_ids[a:b], [last]]).astype(np.uint32)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> MergeEncoder:
    """A worker keeps its encoder, and the chunks it knows, from task to task."""
    return MergeEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                  text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256[, ids, decoded])`` for every row.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names. A null text counts as empty: its ids are the begin
    and end ids. Repeated rows are encoded one by one, other columns ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * with_ids

    def encode(batches):
        encoder = _encoder(path)
        for batch in slices(batches):
            ids = encoder.encode(batch.column("text"))
            decoded = encoder.library.decode([x.tolist() for x in ids], num_threads=1)
            out = [batch.column("id"), pa.array([len(x) for x in ids], pa.int64()),
                   pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
                   pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
            if with_ids:
                out += [pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(out, names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, "
                           "ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
                           ).withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return encode_pieces(corpus_table(spark, base_dir, "documents"), with_ids=False)
