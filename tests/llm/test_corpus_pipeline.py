"""The stages of the corpus pipeline in sequence on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from chunkwise.llm.curriculum import plan_mix, training_order


def test_repeated_rows_keep_their_text_once(spark):
    text = lambda start: " ".join(f"w{start + i}" for i in range(120))
    rows = [(1, text(0), "a"), (1, text(0), "a"), (2, text(1000), "b"), (None, text(2000), "a"), (None, text(2000), "a"),
            (None, text(3000), "b"), (3, text(4000), "a"), (None, text(4000), "a"), (4, None, "a"), (None, None, "b")]
    docs = spark.createDataFrame([(i, t, "en", s, t and len(t)) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        if name in ("near duplicates", "repeated strings"):
            docs = stage(spark, docs, "")
    assert docs.columns == columns
    got = sorted(((r.doc_id, r.text, r.source) for r in docs.collect()), key=str)
    assert got == sorted([rows[0], rows[2], rows[3], rows[5], rows[6], rows[8], rows[9]], key=str)


CLASHING = ("key", "_key", "cuts", "_cuts", "positions", "_position", "row", "id", "_id", "batch")


def test_all_stages_with_odd_rows(spark, tmp_path):
    """From tables with null ids, repeated rows and columns named like the stages' own to token ids."""
    r = random.Random(8)
    text = lambda: " ".join(f"{r.choice('bcdfglmnprst')}{r.choice('aeiou')}{r.choice('lmnrst')}{r.choice('aeiouy')}" for _ in range(90))
    rows = [(i, text() if i % 3 else "%% $$ || " * 40, "en", f"s{i % 4}") for i in range(240)]
    rows += [(None, text(), "en", "s1"), (None, None, "en", "s2"), (500, text(), None, None)]
    rows += [rows[-3], rows[-1], rows[1]]
    docs = spark.createDataFrame([(*row, row[1] and len(row[1])) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit(c) for c in CLASHING}).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 240, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality", "near duplicates", "repeated strings"):
        docs = stages[name](spark, docs, str(tmp_path))
    good = {i: t for i, t, *_ in rows if t and "%" not in t}
    left = [(row.doc_id, row.text) for row in docs.collect() if row.text]
    assert sorted(left, key=str) == sorted(good.items(), key=str)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = {row.doc_id for row in tokens}  # the mix takes only a part of the sources with low weights
    assert taken <= set(good) and None in taken and len(taken) > len(good) / 2
    assert all(row.n_tokens == len(row.ids) > 90 for row in tokens)


def test_rows_without_an_id_meet_the_targets(spark):
    rows = [(None, "a b c", "x"), (None, "a b c", "x"), (None, "d e", "x"), (1, "f g h i", "x"), (1, "f g h i", "y"), (2, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs.withColumn("doc_id", F.xxhash64("doc_id", "text", "source")))
    taken = plan.select(F.sum(F.size("positions"))).first()[0]
    mixed = [tuple(r) for r in training_order(docs).collect()]
    assert set(mixed) <= set(rows) and (None, "a b c", "x") in mixed
    assert abs(len(mixed) - taken) <= 2  # which document is cut at the target depends on the order
