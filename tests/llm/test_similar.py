"""Near duplicates and components against brute force on small made-up texts."""

import random
import re

import pytest

from chunkwise.llm import similar
from chunkwise.llm.components import components
from chunkwise.plans.store import RunStore

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up(seed, n=160):
    """Families of near copies with a few words changed, short texts, copies and a shared passage."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(r.choices(words, k=30))
    texts = [None, "", "  \n", "One", "one", "ONE two", "É a b c d e", "é a b c d e", "a\x0bb c d e f"]
    while len(texts) < n:
        base = r.choices(words, k=r.choice([4, 6, 20, 60, 150]))
        for _ in range(r.choice([1, 2, 12])):
            copy = [r.choice(words) if r.random() < 0.015 else w for w in base]
            texts.append(" ".join(copy) + (" " + passage if r.random() < 0.3 else ""))
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,block", [(1, 10_000), (2, 4)])
def test_components_match_brute_force(spark, seed, block):
    rows = made_up(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, sign string, token int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.near_duplicates(docs.repartition(3), block=block).collect()}
    assert got == brute(rows)


def test_empty_table(spark):
    assert similar.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    order = list(range(40))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "x long, y long")
    got = {(r.a, r.b) for r in components(edges, RunStore(spark, "chain")).collect()}
    assert got == {(i, 0) for i in range(1, 40)} | {(101, 100)}


def test_a_file_delivered_twice_links_nothing_new(spark):
    """Two texts with half of their shingles in common, in two equal partitions."""
    words = [f"w{i}" for i in range(140)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words[34:134])), (3, " ".join(words[:98]))]
    once = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {tuple(r) for r in similar.near_duplicates(once.union(once)).collect()}
    assert got == {(i, n, c) for i, (n, c) in brute(rows).items()} and {c for *_, c in got} == {1, 2}
