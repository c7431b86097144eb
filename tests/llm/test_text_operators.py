"""Corpus operators against plain Python on small rows made up for the tests."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import language, licenses, line_dedup, quality_votes
from cohortflow.llm.fingerprints import BLOCKS, RADIUS, add_fingerprints, distance, near_fingerprints
from cohortflow.llm.near_duplicates import near_duplicates
from cohortflow.llm.packing import END_ID, pack_documents, plan_sequences
from cohortflow.llm.personal_data import find_personal_data, redact_personal_data
from cohortflow.llm.quality_rules import clean_lines, measure
from cohortflow.llm.sentence_pieces import encode_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "x", "Ünï 😀 é", "a " * 3000, "b" * 5000, "one two three four", "one two three four"]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_near_duplicates_follow_links_and_keep_one(spark, odd, empty):
    base = prose(1, 200).split()
    near = [w if i != 100 else "changed" for i, w in enumerate(base)]
    nearer = [w if i != 20 else "changed" for i, w in enumerate(near)]
    far = [w if i % 20 else "changed" for i, w in enumerate(base)]
    texts = [(5, " ".join(base)), (3, " ".join(near).upper()), (9, " ".join(nearer)), (7, " ".join(far)),
             (11, " ".join(base)), (None, " ".join(base)), (12, prose(2))]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {5: 3, 3: 3, 9: 3, 11: 3, 7: 7, 12: 12, None: None}
    assert {r.doc_id for r in got if r.kept} == {3, 7, 12, None}
    odd_rows = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert [odd_rows[i].n_shingles for i in range(len(ODD))] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1]
    assert odd_rows[9].component_id == 8 and sum(r.kept for r in odd_rows.values()) == len(ODD) - 1
    assert near_duplicates(empty).count() == 0


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_band(spark, edits):
    rng, rows = random.Random(edits), []
    for _ in range(300):
        a = "".join(rng.choice("abé😀") for _ in range(rng.randint(0, 9)))
        b = "".join(c for c in a if rng.random() > 0.15) + rng.choice(["", "a", "ab"])
        rows.append((list(a), list(b), _edit_distance(a, b) <= edits))
    df = spark.createDataFrame(rows, "a array<string>, b array<string>, near boolean")
    assert df.where(line_dedup.within_edits(F.col("a"), F.col("b"), edits) != F.col("near")).count() == 0


def test_repeated_lines_go_and_first_stays(spark, odd, empty):
    shared = "This line stands in very many places of the corpus."
    rows = [(i, f"{prose(i, 9)}\n\n{shared[:20]}{chr(97 + i)}{shared[20:]}\nshort") for i in range(7)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    for i in range(1, 7):
        assert (got[i].text, got[i].n_removed, got[i].n_lines) == (f"{prose(i, 9)}\n", 2, 4)
    same = {r.doc_id: r for r in line_dedup.drop_repeated_lines(odd).collect()}
    assert [same[i].text for i in range(len(ODD))] == ODD and same[0].kept == "clash"
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_quality_counts_and_lines(spark, odd, empty):
    menu = "Home | News | Sport | Contact | About"
    text = f"{prose(3)}\n{menu}\n{prose(3)}\n{prose(4)}"
    df = spark.createDataFrame([(1, text), (2, f"{menu}\n{menu} | More | And | More | Things")],
                               "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    for r in clean_lines(df).collect():
        words = WORD.findall(r.text or "")
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        if r.text == text:
            assert r.clean_text == text.replace(f"{menu}\n", "")
    once = spark.createDataFrame([(1, f"{prose(3)}\n{menu}"), (2, f"{menu}\n{menu[::-1]}")], "doc_id long, text string")
    assert [r.kept for r in clean_lines(once).orderBy("doc_id").collect()] == [True, False]
    assert clean_lines(empty).count() == 0


def test_personal_data_is_confirmed_and_redacted(spark, odd, empty):
    # Made-up addresses and numbers; the card passes its checksum, the second does not.
    text = "é😀 a.b@c.example, 10.0.0.1 and 300.1.1.1; card 4111 1111 1111 1111, not 4111 1111 1111 1112. +1 (555) 010-9999!"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(df).first().personal_data
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert redact_personal_data(df).first().text == (
        "é😀 [EMAIL], [IP] and 300.1.1.1; card [CARD], not 4111 1111 1111 1112. [PHONE]!")
    assert [r.text for r in redact_personal_data(odd).orderBy("doc_id").collect()] == ODD
    assert find_personal_data(empty).count() == 0


def test_packing_plans_hold_every_item():
    rng = random.Random(5)
    for _ in range(100):
        room = rng.choice([10, 60, 200])
        counts = {rng.randint(1, room): rng.choice([1, 2, 3, 500]) for _ in range(rng.randint(1, 25))}
        held = Counter()
        for copies, pattern in plan_sequences(counts, room):
            assert sum(n * times for n, times in pattern) <= room
            held.update({n: copies * times for n, times in pattern} if len(dict(pattern)) == len(pattern) else
                        Counter(n for n, times in pattern for _ in range(copies * times)))
        assert held == counts


def test_packed_pieces_leave_no_gaps(odd, empty):
    rows = pack_documents(odd, capacity=64).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert pack_documents(empty).count() == 0


def test_pieces_equal_the_library(odd, empty):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    for r in encode_pieces(odd).collect():
        ids = library.encode(ODD[r.doc_id] or "", add_bos=True, add_eos=True)
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert encode_pieces(empty).count() == 0


def test_fingerprints_near_and_all_pairs(spark, odd, empty):
    base = prose(8, 300)
    df = spark.createDataFrame([(1, base), (2, base + " and more"), (3, prose(9, 300))], "doc_id long, text string")
    prints = add_fingerprints(df, {"text": "fingerprint"})
    a, b, c = (r.fingerprint for r in prints.orderBy("doc_id").collect())
    apart = lambda x, y: bin(int(x, 16) ^ int(y, 16)).count("1")
    assert apart(a, b) < 15 < 40 < apart(a, c)
    rng = random.Random(8)
    near = [a, b, c] + [f"{int(a, 16) ^ sum(1 << k for k in rng.sample(range(128), rng.randint(1, 7))):032x}" for _ in range(60)]
    posted = spark.createDataFrame([(x,) for x in [None, *near * 2]], "fingerprint string")
    for radius, blocks in ((0, 1), (2, 5), (3, 4), (RADIUS, BLOCKS)):
        pairs = near_fingerprints(posted, radius, blocks)
        want = [(x, y) for x in sorted(set(near)) for y in set(near) if x < y and apart(x, y) <= radius]
        assert sorted((r.a, r.b) for r in pairs.collect()) == sorted(want), radius
    assert pairs.where(distance(F.col("a"), F.col("b")) != F.col("distance")).count() == 0
    assert add_fingerprints(odd, {"text": "fingerprint"}).where("fingerprint IS NULL").count() == 0
    assert add_fingerprints(empty, {"text": "fingerprint"}).count() == 0


def test_near_fingerprints_never_pass_through_the_driver(spark):
    """The tables hold many copies of each fingerprint, which the planner's estimate leaves out."""
    prints = spark.range(4).selectExpr("lpad(hex(id), 32, '0') AS fingerprint")
    plan = near_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_languages_of_unseen_texts(spark, odd, empty):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["strz", "wy", "cho"], "cc": ["eau", "que", "lle"]}
    row = lambda name: " ".join("".join(rng.choices(sounds[name], k=3)) for _ in range(20))
    learn = spark.createDataFrame([(row(n), n) for n in sounds for _ in range(10)] + [("x", None)],
                                  "text string, lang string")
    unseen = spark.createDataFrame([(n, row(n)) for n in sounds], "doc_id string, text string")
    model = language.train(learn)
    assert all(r.doc_id == r.lang_pred for r in language.predict_languages(unseen, model).collect())
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(odd, model).collect()}
    assert [got[i] == "und" for i in range(len(ODD))] == [True] * 4 + [False] * 6
    assert language.predict_languages(empty, language.train(learn.where("false"))).count() == 0


def test_quality_votes_of_unseen_texts(spark, odd, empty):
    texts = [(i, prose(i) if i % 2 else prose(i).replace(" ", "### ")) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    model = quality_votes.train(docs.where("doc_id < 40"), labels.where("doc_id < 40"))
    got = quality_votes.score_quality(docs.where("doc_id >= 40"), model).collect()
    assert all(r.predicted == r.doc_id % 2 for r in got) and len(got) == 20
    assert quality_votes.score_quality(odd, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert quality_votes.score_quality(odd, quality_votes.train(docs, labels.where("false"))).count() == len(ODD)


def test_licences_in_any_print(spark, odd):
    mit = dict((k, t) for k, t in licenses.KNOWN if len(t) > 200)["MIT"]
    rows = [(1, f"(c) 2020 Someone\n\n{mit.upper()}"), (2, "Text.\nLicensed under the Apache Licence, version 2.0\nEnd."),
            (3, "Under the MIT tree.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.line) for r in got} == {(1, "MIT", None), (1, "MIT", 2), (2, "Apache-2.0", 1)}
    assert licenses.find_licenses(odd).count() == 0


def test_pipeline_keeps_one_of_copies_that_are_80_percent_alike(spark):
    base = prose(21, 200).split()
    copy = [w if i not in (40, 90, 140, 180) else "changed" for i, w in enumerate(base)]
    shingles = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (base, copy)]
    assert 0.80 <= len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]) < 0.85
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(copy)), (3, prose(22))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicate_documents(spark, docs, "").collect()} == {1, 3}


def test_pipeline_returns_the_tokens_of_every_sequence(spark, odd):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    pieces = {}
    for r in corpus_pipeline.packing(spark, odd, "").collect():
        assert len(r.ids) == r.length
        pieces.setdefault(r.doc_id, {})[r.piece] = r.ids
    for i, text in enumerate(ODD):
        ids = [x for _, part in sorted(pieces[i].items()) for x in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_shouting_is_judged_by_the_letters_of_every_script():
    calm = ["Сегодня компания IBM открыла новый большой офис.", "Η εταιρεία NASA έστειλε ένα νέο σκάφος.",
            "أعلنت وكالة NASA عن مهمة جديدة اليوم.", "今天 NASA 宣布 了 新的 任务 𐐨."]
    loud = ["СЕГОДНЯ КОМПАНИЯ IBM ОТКРЫЛА НОВЫЙ ОФИС.", "THE WHOLE LINE IS IN CAPITALS."]
    failed = measure(pa.array(["\n".join(calm + loud)]))["lines"][2]
    assert failed.tolist() == [False] * len(calm) + [True] * len(loud)


def test_whole_licence_files_in_any_wrapping(spark):
    rows, want = [], set()
    for name, terms, appendix, _ in licenses.WHOLE:
        text = (Path(licenses.__file__).parent / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")
        start, end = text.index(terms), text.rindex(appendix) if appendix else len(text)
        body = text[start:end]
        wrapped = ["\n\n".join(textwrap.fill(p, width) for p in body.split("\n\n")) for width in (40, 61, 79, 10_000)]
        for t in (text, text[:end], text[start:], body, *wrapped):
            want.add((len(rows), name))
            rows.append((len(rows), f"Copyright 2020 Someone\n\n{t}"))
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("line IS NULL")
    assert {(r.doc_id, r.license) for r in got.collect()} == want


def test_a_line_in_two_places_stays_once(spark, tmp_path):
    rows = [(i, f"{prose(i + 30)}\n{prose(29)}") for i in range(2)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in line_dedup.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {0: rows[0][1], 1: prose(31)}


def test_prose_may_speak_of_boilerplate():
    """Texts made up for the test; a phrase does not reach from one text into the next."""
    prose_line = "Before they signed, the lawyers read the privacy policy of any company that their clients had named to them in its letters, and they wrote a long report about all of it afterwards."
    texts = [prose_line, "Read our privacy policy.\n" + prose(3), prose(4)[:-1] + " enable java", "script " + prose(5)]
    assert measure(pa.array(texts))["lost_chars"].tolist() == [0, 21, 0, 0]


def test_account_numbers_end_where_their_country_says(spark):
    """Account numbers from public examples, followed by text in capitals."""
    texts = ["Pay BE68 5390 0754 7034 EUR 50", "GB29NWBK60161331926819 NOW", "DE89 3704 0044 0532 0130 00", "ZZ89 3704 0044 0532 0130 00"]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, personal_data string")
    got = [tuple(r) for r in redact_personal_data(df).orderBy("doc_id").collect()]
    assert got == [(0, "Pay [IBAN] EUR 50", "own"), (1, "[IBAN] NOW", "own"), (2, "[IBAN]", "own"), (3, texts[3], "own")]


def test_thousands_of_addresses_in_one_text(spark):
    """Made-up addresses; their places run on over all blocks of matches."""
    text = " ".join(f"é{i} a{i}@b.example" for i in range(5000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = find_personal_data(df).first().personal_data
    assert [text[s.start:s.end] for s in spans] == [f"a{i}@b.example" for i in range(5000)]
    assert redact_personal_data(df).first().text == " ".join(f"é{i} [EMAIL]" for i in range(5000))


def test_long_texts_hash_like_short_ones():
    from cohortflow.llm.words import HASH_BYTES, find_words
    word, long = "größer", "x" * (3 * HASH_BYTES)
    filler = "a b " * HASH_BYTES
    hashes = find_words(pa.array([f"{word} {filler}{word} {long} {word} {long}", word])).hashes()
    assert len({hashes[0], hashes[-1], hashes[-3]}) == 1 and hashes[-2] == hashes[-4] != hashes[0]


def test_the_space_symbol_in_texts(spark):
    from itertools import product

    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["".join(t) for n in range(5) for t in product("a ▁.", repeat=n)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.ids == library.encode(texts[r.doc_id], add_bos=True, add_eos=True) for r in encode_pieces(df).collect())


def test_pipeline_keeps_all_columns_until_packing(spark, data_root):
    """Own columns with the names that operators add come through every stage unchanged."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("kept", "n_words", "personal_data", "component_id")})
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_root).checkpoint()
        rows = docs.collect()
        assert rows and docs.columns == list(before[rows[0].doc_id].asDict())
        assert all(r.kept == f"kept{r.doc_id}" and r.n_words == f"n_words{r.doc_id}"
                   and r.personal_data == f"personal_data{r.doc_id}" and r.n_chars == len(r.text) for r in rows), name
