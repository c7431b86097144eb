"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter

import pytest

from cohortflow.llm import phrases


def by_counting_all(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang, *words[i:i + k]] += 1
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inner = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)
             if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] == a}
    out = []
    for p, a in found.items():
        if p in inner:
            continue
        score, _, l, r = min((1000 * a * totals[p[0]] // (counts[p[:k]] * counts[(p[0], *p[k:])]), k, counts[p[:k]],
                              counts[(p[0], *p[k:])]) for k in range(2, len(p)))
        out.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r, totals[p[0]]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= most:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which some words often follow each other."""
    rng = random.Random(11)
    chains = [["New", "york", "city", "hall"], ["é x", "ß"], ["a", "a", "a"], ["in", "spite", "of", "the", "rain", "today"]]
    out = [(None, None), ("en", ""), ("en", "one"), (None, "x y. x y " * 30), ("und", "x\ty\n" * 9)]
    for i in range(300):
        words = []
        for _ in range(40):
            words += rng.choice(chains) if rng.random() < 0.2 else [f"w{int(rng.paretovariate(0.8)) % 50}"]
            words[-1] += rng.choice(["", "", "", "", ".", ", ", "\r\n", "  "])
        out.append((rng.choice(["en", "en", "fr"]), " ".join(words)))
    return out


@pytest.mark.parametrize("share", [2, 1000])   # the second sample is empty, so all comes from further passes
def test_collocations_equal_full_counts(spark, rows, share):
    df = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)],
                               "doc_id long, text string, lang string, phrase string").repartition(4)
    got = phrases.collocations(df, least=20, most=60, sample_share=share).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == by_counting_all(rows, 20, 60)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
