"""Line-first cleaning: judge every line, remove those that fail, then judge the document.

A line fails if it is a navigation bar, shouted, stuttered, strewn with symbols,
a short stump without closing punctuation, or holds a boilerplate phrase. A document
is rejected if the removed lines held too much of its text, or if the whole
text has too few words or repeats itself too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortflow.llm.tables import corpus_table
from cohortflow.llm.words import IS_SPACE, LOWER, Words, find_words, slices, span_hashes, windows

MIN_WORDS = 10              # fewer: the document fails
MAX_REPEAT_PERCENT = 20     # of words in repeated windows
REPEAT_WINDOW = 5
MAX_LOST_PERCENT = 50       # of a document's characters, in removed lines
SEPARATOR_PERCENT = 15      # "|" per word of a navigation line
SYMBOL_PERCENT = 30         # symbols per word of a strewn line
SHOUT_WORDS = 5             # a shorter line in capitals may be a heading
STUTTER_PERCENT = 50        # words of a stuttered line that repeat the word before
STUMP_WORDS = 3             # a longer line may lack closing punctuation
BOILERPLATE_WORDS = 12      # a longer line with such a phrase may be prose
BOILERPLATE = (b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of service",
               b"terms of use", b"enable javascript", b"lorem ipsum", b"click here to", b"skip to content")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122))   # of ASCII; others by code point
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".!?:;,\"')]}", np.uint8))
# First two bytes of general, ideographic and full-width punctuation in UTF-8.
_WIDE_CLOSING = ((0xE2, 0x80), (0xE3, 0x80), (0xEF, 0xBC))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each position."""
    out = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


@np.errstate(over="ignore")
def _in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes in the same row."""
    return (hashes ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)


def _repeat_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a window found more than once in the row."""
    found, starts = windows(hashes, words.bounds, REPEAT_WINDOW)
    number = np.diff(starts)
    rows = np.repeat(np.arange(len(number)), number)
    again = _repeated(_in_row(found, rows))
    first = (words.bounds[:-1][rows] + np.arange(len(found)) - starts[:-1][rows])[again]
    change = np.zeros(len(words.start) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + REPEAT_WINDOW, -1)
    covered = _running(np.cumsum(change)[:len(words.start)] > 0)
    return np.diff(covered[words.bounds])


def _boilerplate(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Which lines are little more than a boilerplate phrase; prose may speak of such things."""
    text, found = LOWER[data].tobytes(), []
    for phrase in BOILERPLATE:
        at = text.find(phrase)
        while at >= 0:
            found.append((at, at + len(phrase)))
            at = text.find(phrase, at + len(phrase))
    out = np.zeros(len(starts), dtype=bool)
    if found:
        begin, end = np.array(found).T
        line = np.searchsorted(starts, begin, side="right") - 1
        within = end <= ends[line]   # not across two texts
        out[line[within]] = True
    return out & (n_words <= BOILERPLATE_WORDS)


def _closed(words: Words, last: np.ndarray) -> np.ndarray:
    """Whether these words end with closing punctuation."""
    end = words.end[last]
    wide = np.maximum(end - 3, 0)
    out = _CLOSING[words.data[end - 1]]
    for a, b in _WIDE_CLOSING:
        out |= (words.data[wide] == a) & (words.data[wide + 1] == b) if len(words.data) > 1 else False
    return out


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a letter of any script, and which a capital."""
    letter, upper = _LETTER[data], _UPPER[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        lead = data[at].astype(np.int64)
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        point = lead & (0x7F >> size)
        for i in (1, 2, 3):
            more = size > i
            point[more] = point[more] << 6 | data[at[more] + i] & 0x3F
        found, which = np.unique(point, return_inverse=True)
        chars = [chr(c) for c in found]
        letter[at] = np.array([c.isalpha() for c in chars])[which]
        upper[at] = np.array([c.isupper() for c in chars])[which]
    return letter, upper


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text, and its lines with whether they pass."""
    words = find_words(column)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    number = 1 + np.diff(np.searchsorted(breaks, offsets))
    rows = np.repeat(np.arange(len(number)), number)

    chars = _running(((data & 0xC0) != 0x80) & ~IS_SPACE[data])
    symbols, letters, upper, bars = (_running(x) for x in (_SYMBOLS[data], *_letters(data), data == ord("|")))
    of_line = lambda running: running[ends] - running[starts]
    first, stop = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    n = stop - first
    filled = n > 0

    word_hashes = words.hashes()
    echoes = _running(np.concatenate([[False], word_hashes[1:] == word_hashes[:-1]])[:len(word_hashes)])
    echoes = echoes[stop] - echoes[np.minimum(first + 1, stop)]
    closed = np.ones(len(starts), dtype=bool)
    closed[filled] = _closed(words, stop[filled] - 1)
    failed = filled & (
        (of_line(bars) * 100 >= SEPARATOR_PERCENT * n) & (of_line(bars) > 1)
        | (of_line(symbols) * 100 >= SYMBOL_PERCENT * n) & (of_line(symbols) > 1)
        | (of_line(upper) * 10 >= 9 * of_line(letters)) & (n >= SHOUT_WORDS) & (of_line(letters) > 0)
        | (echoes * 100 >= STUTTER_PERCENT * n) & (n >= SHOUT_WORDS)
        | ~closed & (n <= STUMP_WORDS)
        | _boilerplate(data, starts, ends, n))

    hashes = _in_row(span_hashes(data, starts[filled], ends[filled]), rows[filled])
    _, once = np.unique(hashes, return_index=True)
    dup = np.ones(len(hashes), dtype=bool)
    dup[once] = False
    size = len(number)
    n_words, repeat = words.counts, _repeat_words(words, word_hashes)
    word_chars = np.diff(chars[offsets])
    lost = np.bincount(rows[failed], of_line(chars)[failed], size)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": np.bincount(rows[filled][dup], minlength=size), "n_repeat_words": repeat,
        "lost_chars": lost.astype(np.int64), "base_failed": base_failed,
        "kept": ~base_failed & (100 * lost <= MAX_LOST_PERCENT * word_chars),
        "lines": (starts, ends, failed, np.concatenate([[0], np.cumsum(number)])), "data": data,
    }


def _cleaned(column: pa.Array, found: dict) -> pa.Array:
    """The texts without the lines that fail."""
    starts, ends, failed, bounds = found["lines"]
    text, out = found["data"].tobytes(), column.to_pylist()
    some = _running(failed)[bounds]
    for row in np.flatnonzero(np.diff(some)):
        lines = range(bounds[row], bounds[row + 1])
        out[row] = b"\n".join(text[starts[i]:ends[i]] for i in lines if not failed[i]).decode()
    return pa.array(out, pa.string())


def clean_lines(docs: DataFrame, text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Adds the counts, ``lost_chars``, ``base_failed``, ``kept`` and ``clean_text`` to every row.

    The counts describe the text as it came; ``clean_text`` is the text
    without its failed lines. A null text counts as empty, fails and stays
    null. Repeated rows are judged alike. A column of ``docs`` that has the
    name of an added one is replaced.
    """
    added = [T.StructField(c, T.LongType()) for c in (*MEASURES, "lost_chars")]
    added += [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    if with_text:
        added.append(T.StructField("clean_text", T.StringType()))
    names = {f.name for f in added}
    if text_column in names:
        raise ValueError(f"the text column can't be named {text_column}")
    own = [f for f in docs.schema.fields if f.name not in names]

    def judge(batches):
        for batch in slices(batches, text_column):
            texts = batch.column(text_column)
            found = measure(texts)
            new = [pa.array(found[f.name]) for f in added if f.name != "clean_text"]
            if with_text:
                new.append(_cleaned(texts, found))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in own), *new],
                                             [f.name for f in (*own, *added)])

    return docs.select(*[f"`{f.name}`" for f in own]).mapInArrow(judge, T.StructType([*own, *added]))


def drop_failed(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that :func:`clean_lines` keeps, with their cleaned texts and all columns of ``docs``."""
    def clean(batches):
        for batch in slices(batches, text_column):
            found = measure(batch.column(text_column))
            texts = _cleaned(batch.column(text_column), found)
            yield batch.set_column(batch.schema.get_field_index(text_column), text_column, texts).filter(pa.array(found["kept"]))

    return docs.mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return clean_lines(docs, with_text=False).select("doc_id", *MEASURES, "base_failed", "kept", "lost_chars")
