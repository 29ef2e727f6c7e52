"""Tokenisers against their libraries, and held-out accuracy of the learned models."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chunkwise.llm import additive_quality, byte_bpe, language, token_grammar
from chunkwise.llm.tables import read
from chunkwise.plans.store import RunStore

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts(n=400):
    """Made-up texts with odd white space, contractions, wide characters and very long words."""
    r = random.Random(4)
    texts = [None, "", " ", "  two  spaces ", "a \n b", "don't we'll 'S", "x\x1c y\x85 z", "q" * 5000, "<|endoftext|> is text",
             "日本 語" * 300, "word " * 3000]
    return texts + ["".join(r.choices(" \n\t \x1c abcdé'1!$s日𝒳", k=60)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i * 2, t, "x") for i, t in enumerate(odd_texts())],
                                 "doc_id long, text string, ids string").repartition(3)


def test_perfect_hash_is_minimal_and_exact():
    keys = [str(i * i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(5000)) and len(table.keys) == 5000
    assert table.find(b"none") == table.find(b"") == byte_bpe.PerfectHash([]).find(b"x") == -1


def test_bpe_equals_library(documents):
    path = os.path.join(FOLDER, byte_bpe.RANKS)
    own = byte_bpe.Codec(path, remembered=50)  # so that pieces are forgotten and found again
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: r for r, t in own.tokens.items()})
    texts = odd_texts(5000)
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert own.decode(ids) == (text or "").encode()
    got = {r.doc_id: r.ids for r in byte_bpe.encode(documents, path).collect()}
    assert got == {i * 2: library.encode_ordinary(t or "") for i, t in enumerate(odd_texts())}
    assert byte_bpe.round_trip(documents.limit(0), path).count() == 0


def test_token_files_hold_what_the_library_encodes(spark, documents):
    path = os.path.join(FOLDER, token_grammar.VOCABULARY)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    blocks = token_grammar.write_tokens(documents, path, RunStore(spark, "tokens"), block=4000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_grammar.read_tokens(blocks).collect()}
    start = 0
    for i, text in enumerate(odd_texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_grammar.END], "<u4")
        assert got[i * 2] == (start, len(ids), zlib.crc32(ids)), i
        start += len(ids)
    assert blocks.count() > 3


def test_grammar_round_trip():
    r = np.random.default_rng(1)
    for ids in (r.integers(3, 9, 20_000), np.full(5001, 7), np.array([2]), r.integers(0, 50_000, 3000)):
        rules, lengths, rest = token_grammar.compress(ids, 50_257)
        assert (token_grammar.expand(rest, rules, 50_257) == ids).all()
        assert sum(lengths[s - 50_257] if s >= 50_257 else 1 for s in rest.tolist()) == len(ids)
    assert len(token_grammar.compress(np.full(5001, 7), 50_257)[2]) < 500


def test_grammar_leaves_no_frequent_pair(monkeypatch):
    r = np.random.default_rng(2)
    passage = r.integers(3, 50_000, 1000)
    ids = np.concatenate([np.append(passage, k) for k in range(3, 43)])
    for slots in (20, 6):  # with few slots, many pairs have to wait
        monkeypatch.setattr(token_grammar, "_SLOTS", slots)
        rules, lengths, rest = token_grammar.compress(ids, 50_257)
        assert (token_grammar.expand(rest, rules, 50_257) == ids).all()
        assert lengths.max() == 1000 and len(rest) == 80


def test_languages(spark, data_dir):
    documents = read(spark, f"{data_dir}/sf0.01", "documents")
    out = language.held_out(2, 4)
    model = language.fit(documents.filter(~out), per_language=60)
    right = (language.identify(documents.filter(out), model).join(documents, "doc_id")
             .filter("length(text) > 50").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (None, "the and of")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify(odd, model).collect()][:3] == ["und"] * 3
    assert language.identify(odd, language.fit(documents.limit(0))).count() == 4


def test_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    documents, labels, out = read(spark, folder, "documents"), read(spark, folder, "labels"), additive_quality.held_out(0, 5)
    model = additive_quality.fit(documents, labels.filter(~out))
    rows = additive_quality.score(documents, model).join(labels.filter(out), "doc_id").select("score", "quality").collect()
    score, good = np.array([r.score for r in rows]), np.array([r.quality for r in rows]) == 1
    assert ((score >= 0.3) == good).mean() > 0.97
    odd = spark.createDataFrame([(1, None, 3), (2, "", 4)], "doc_id long, text string, score int")
    assert all(0 <= r.score <= 1 for r in additive_quality.score(odd, model).collect())
    assert additive_quality.score(odd, additive_quality.fit(documents, labels.limit(0))).count() == 2


def test_model_finds_an_interaction():
    x = np.random.default_rng(2).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = additive_quality.boost(x, y, pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.margin(model.bins(x)) > 0) == (y > 0)).mean() > 0.95
