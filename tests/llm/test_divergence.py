"""Frequent terms and the divergence of sources against plain counting on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from chunkwise.llm import divergence
from chunkwise.llm.divergence import frequent_terms, source_divergence
from chunkwise.plans.store import RunStore

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, n int"


def found(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def made_up():
    r = random.Random(5)
    words = ["a", "ab", "abc", "abcd", "abcde", "É", "ÉÉté", "ZEBRA", "zebra9", "漢字", "漢", "x" * 700, "x" * 701] + [
        f"pre{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = [(" ".join(r.choice(words[:r.choice([8, 20, len(words)])]) + r.choice(["", "", "-", "\x00", "1"])
                      for _ in range(r.randrange(60))), r.choice(["en", "de"]), r.choice(["s1", "s2", "S3"]), "t", 1)
            for _ in range(150)]
    return rows + [(None, "en", "s1", "t", 1), ("abc " * 900, "en", None, "t", 1), ("abc", None, "s1", "t", 1), ("", "fr", "s1", "t", 1),
                   ("12 34", "fr", "s2", "t", 1), ("", "en", "silent", "t", 1), rows[0], rows[0]]


def brute(rows, least, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        held[lang or ""].update(set(found(text)))
        counts[lang or "", source or ""].update(found(text))
    out = set()
    for lang, by_term in held.items():
        kept = [t for t, n in by_term.items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        own = {s: share(c) for (k, s), c in counts.items() if k == lang}
        whole = share(sum((c for (k, _), c in counts.items() if k == lang), Counter()))
        for s, p in own.items():
            far = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            typical = sorted((whole[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t])[:top]
            for part, items in (("pair", far), ("term", typical)):
                out |= {(lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(items, 1)}
    return out


def test_divergence_equals_plain_counting(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_divergence(docs, least=12, top=9)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = {tuple(r) for r in got.collect()}
    assert got == brute(rows, 12, 9)
    assert ("fr", "s1", "pair", "s2", 0, 1) in got


@pytest.mark.parametrize("slice_bytes", [1, 3000, 1 << 24])
def test_refined_prefixes_leave_the_frequent_terms(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(divergence, "SLICE", slice_bytes)
    texts = pa.array([text for text, *_ in made_up()])
    number = pa.array([7] * len(texts), pa.int64())
    slices = [row for part in divergence._sliced([pa.record_batch([texts, number, number], ["text", "lang", "group"])])
              for row in part.to_pylist()]
    slices = spark.createDataFrame(slices, divergence._SLICES_SQL)
    counts = Counter(t for text in texts.to_pylist() for t in set(found(text)))
    for least in (1, 5, 40):
        kept = {r.term.decode() for r in frequent_terms(slices, least, RunStore(spark, f"terms-{least}")).collect()}
        assert kept == {t for t, n in counts.items() if n >= least}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
