"""From raw documents to token ids: filter, deduplicate, cut repeats, mix and encode.

``run`` applies the stages to a documents table.  Each stage's result is written
as Parquet and read again as the input of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm import additive_quality, byte_bpe, curriculum, repeats, similar
from chunkwise.llm.features import held_out
from chunkwise.llm.tables import read, row_hash, unused
from chunkwise.plans.store import RunStore


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from four fifths of the labels, doesn't reject."""
    labels = read(spark, sf_dir, "labels").filter(~held_out(0, 5))
    return additive_quality.good_documents(docs, additive_quality.fit(docs, labels))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar word shingles, the one with the smallest id, once.

    Of rows that share an id, the one with the longest text stays.  Rows without
    an id go by a hash of the row, above usual ids, so that their copies are found too.
    """
    name = unused("id", docs.columns)
    own = F.shiftrightunsigned(row_hash(docs), 2) + F.lit(1 << 62)
    keyed = docs.withColumn(name, F.coalesce("doc_id", own))
    copies = (similar.near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"))
              .filter("component_id < doc_id").select(F.col("doc_id").alias(name)))
    row = F.struct(F.length("text"), F.struct(*docs.columns).alias("row"))
    return keyed.join(copies, name, "left_anti").groupBy(name).agg(F.max(row)["row"].alias("row")).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere too."""
    return (repeats.without_repeats(docs, words=50).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, once for each time that the mix takes them."""
    return curriculum.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, and the BPE ids of the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    return (byte_bpe.encode(docs.select("doc_id", "source", "text"), path)
            .select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated strings", cut_repeats),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``sf_dir``."""
    store, docs = RunStore(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
