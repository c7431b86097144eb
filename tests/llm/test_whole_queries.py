"""Whole corpus queries against plain Python that compares everything with everything.

All texts are made up here: words are random letters, and addresses and numbers belong to nobody.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from cohortflow.llm.line_dedup import MIN_CHARS, documents_without_repeated_lines
from cohortflow.llm.near_duplicates import near_duplicate_documents
from cohortflow.llm.packing import CAPACITY, END_ID, packed_documents
from cohortflow.llm.personal_data import document_personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n):
    return ["".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randint(1, 8))) for _ in range(n)]


def saved(spark, folder, texts):
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return dict(rows)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, tmp_path):
    rng, texts = random.Random(1), [None, "", " \n", "one two", "One  TWO", "one two three four five"]
    for size in (30, 80, 300, 300):
        base = words(rng, size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(["new", "", "two words"])
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = saved(spark, tmp_path, texts)
    sets = {}
    for i, t in docs.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in docs}
    pairs = [(a, b) for a in docs for b in docs
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in docs}


def one_edit(a, b):
    """Whether one insertion, deletion or replacement at most turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[start + i:] == b[start + j:] for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)))


def test_line_dedup_equals_a_comparison_of_all_lines(spark, tmp_path):
    rng = random.Random(2)
    known = [" ".join(words(rng, rng.randint(1, 14))) for _ in range(60)] + ["", "  ", "é😀" * 13]
    texts = [None, ""]
    for _ in range(60):
        lines = []
        for line in rng.choices(known, k=rng.randint(1, 8)):
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randint(0, len(line))
                line = line[:at] + rng.choice(["", "x", "é"]) + line[at + rng.randint(0, 1):]
            lines.append(line)
        texts.append("\n".join(lines))
    docs = saved(spark, tmp_path, texts)
    places = {}
    for i, t in docs.items():
        for k, line in enumerate((t or "").split("\n")):
            if line.strip(" \t\v\f\r"):
                places.setdefault(line, []).append((i, k))
    stays = {a: min(places[b][0] for b in places
                    if a == b or min(len(a), len(b)) >= MIN_CHARS and one_edit(a, b)) for a in places}
    gone = {p for line, at in places.items() for p in at if p != stays[line]}
    want = {i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in docs.items()}
    got = {r.doc_id: r.text for r in documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert len(gone) > 100 and got == want


def base_spans(text):
    def digits(s):
        return [int(c) for c in s if c in "0123456789"]

    def luhn(s):
        d = digits(s)[::-1]
        return 16 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if ok(m.group())] for k, (p, ok) in kinds.items()}


def test_personal_data_equals_the_patterns(spark, tmp_path):
    rng = random.Random(3)
    parts = ["a.b@c-d.org", "@", "x@y", "10.0.0.255", "256.1.1.1", "1.2.3.4.5", "4111 1111-1111 1111", "4111111111111112",
             "+49 (30) 123-4567", "+1", "12", ".", "-", " ", " ", "é", "😀", "\n", "word", "%"]
    docs = saved(spark, tmp_path, [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)])
    want = {}
    for i, t in docs.items():
        found = base_spans(t or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, spans in found.items() for a, b in spans)
        want[i] = (*map(len, found.values()), hashlib.sha256(listed.encode()).hexdigest())
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256)
           for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert got == want


@pytest.mark.parametrize("longest", [1200, 9000])
def test_packing_holds_all_tokens_in_few_sequences(spark, tmp_path, longest):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(longest)
    docs = saved(spark, tmp_path, [None, "", "x"] + [" ".join(words(rng, rng.randint(1, longest // 3))) for _ in range(80)])
    want, sizes = {}, []
    for i, t in docs.items():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, END_ID]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            cut = ids[start:start + CAPACITY]
            want[i, piece] = (start, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes()))
            sizes.append(len(cut))
    rows = packed_documents(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= CAPACITY
    room = []   # plain best fit, the longest pieces first
    for size in sorted(sizes, reverse=True):
        fits = [x for x in room if x >= size]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else CAPACITY) - size)
    assert len(filled) <= len(room)
