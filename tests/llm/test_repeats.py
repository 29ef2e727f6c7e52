"""Removal of repeated byte strings against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chunkwise.llm import repeats


def brute(texts, width):
    raws = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + width] for r in raws for i in range(len(r) - width + 1))
    out = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - width + 1):
            if count[r[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        rest = bytes(b for b, g in zip(r, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return out


def made_up(seed):
    """Random letters with shared passages at random places, copies, runs of one letter, and wide characters."""
    r = random.Random(seed)
    letters = lambda n: "".join(r.choices("abcdefgh é\n𝒳", k=n))
    passages = [letters(r.choice([20, 45, 70, 150])) for _ in range(8)]
    texts = [None, "", "a", "z" * 200, letters(49), "y" * 51]
    for _ in range(60):
        parts = [letters(r.choice([0, 3, 30, 90]))]
        for _ in range(r.choice([0, 1, 3])):
            whole = r.choice(passages)
            parts += [whole[r.choice([0, 0, 5]):], letters(r.choice([0, 10, 60]))]
        texts += ["".join(parts)] * r.choice([1, 1, 1, 2])
    return texts


@pytest.mark.parametrize("seed,block", [(1, 20_000), (2, 3)])
def test_removed_bytes_match_brute_force(spark, seed, block):
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in repeats.without_repeats(docs, width=50, anchor=12, block=block, digest=True).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 50)


def test_texts_are_cut_and_columns_stay(spark):
    same = "This made-up sentence is in two of the texts. " * 2
    rows = [(1, "First. " + same + "End.", None, "a"), (2, same + "Other.", "en", "b"), (3, "Alone.", "en", None), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, start string")
    got = repeats.without_repeats(docs, width=60, anchor=16).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["First. End.", "Other.", "Alone.", None]
    assert [r.start for r in got] == ["a", "b", None, None]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def brute_words(texts, words):
    """The words that are left of every text."""
    split = [re.findall(r"[一-鿿]|[^\s一-鿿]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + words + 1]) for w in split for i in range(len(w) - words))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - words) if count[tuple(w[i:i + words + 1])] > 1 for k in range(words + 1)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(3)
    some = lambda n: "".join(r.choice(["a", "bc", "Bc", "é", "word", "longer-word", "日", "本語"]) + r.choice(" \n ") for _ in range(n))
    passages = [some(n) for n in (6, 11, 12, 13, 30)]
    texts = [None, "", " ", "x " * 40] + [some(r.choice([0, 5, 20])) + r.choice(passages) + r.choice(["", some(9)]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in repeats.without_repeats(docs, words=12, anchor=18).collect()}
    assert [re.findall(r"[一-鿿]|[^\s一-鿿]+", got[i] or "") for i in range(len(texts))] == brute_words(texts, 12)


def test_pipeline_cuts_passages_of_over_50_words(spark):
    words = [f"w{i}" for i in range(200)]
    long, short = " ".join(words[:51]), " ".join(words[100:150])  # both are under 400 bytes
    docs = spark.createDataFrame([(i, f"{a} {long} {b} {short} {c}") for i, (a, b, c) in enumerate(["abc", "def"])],
                                 "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    got = corpus_pipeline.cut_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"a b {short} c", f"d e {short} f"]
    assert [r.n_chars for r in got] == [len(r.text) for r in got]
