"""The shingle join against a comparison of all pairs."""

import random
import re

import numpy as np

from cohortflow.llm import ngram_join
from cohortflow.llm.ngram_join import similar_document_groups, similar_documents
from cohortflow.llm.words import mix


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_all_pairs(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets, key=lambda i: len(sets[i]))
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if 100 * len(sets[i]) < percent * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    """Made-up texts of all lengths with edits that put pairs on both sides of the limit."""
    rng, texts = random.Random(5), []
    for size in [5, 8, 12, 20, 40, 90, 200, 400, 900]:
        for _ in range(6):
            base = [f"w{rng.randrange(4000)}" for _ in range(size)]
            texts.append(base)
            for share in (0, 0.01, 0.02, 0.03, 0.04, 0.05):
                texts.append([w if rng.random() >= share else "new" for w in base])
            texts.append(base[:int(len(base) * 0.87)])
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, " ".join(t)) for i, t in zip(ids, texts)] + [(10_001, None), (10_002, " \n"), (10_003, "A b"), (10_004, "a B")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df).collect()}
    assert got == by_all_pairs(rows)


def test_partners_share_a_signature_at_the_limit():
    """Sets that differ as much as links allow, for every size up to where all parts are in use."""
    rng = np.random.default_rng(1)
    for size in [*range(6, 60), 100, 150, 250]:
        for larger in {size, size * 100 // 85}:
            shared = -(-85 * (size + larger) // 185)
            if shared > size:
                continue
            pool = mix(rng.integers(0, 1 << 62, size + larger - shared).astype(np.uint64))
            a, b = np.sort(pool[:size]), np.sort(pool[size - shared:])
            if len(a) == len(b) == shared:
                continue
            assert np.intersect1d(ngram_join.signatures(a, 85), ngram_join.signatures(b, 85)).size, (size, larger)


def test_documents_with_nulls_and_repeats(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    expected = by_all_pairs([r for r in rows if r[0] is not None])
    got = similar_document_groups(spark, folder).collect()
    assert len(got) == len(rows) == len({i for i, _ in rows})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
