"""Document fingerprints: a Merkle tree over paragraphs and sections.

Paragraphs are lines, long lines being cut every 64 characters.  A section is a
run of paragraphs that ends where a paragraph's own hash says so, so an edit
moves no later section border.  The fingerprint is text,

    root:section=paragraph,paragraph;section=paragraph...

with each section's hash taken over its paragraphs and the root's over the
sections.  Equal roots mean equal texts; sections and paragraphs that differ
show where a text was edited.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.llm.tables import read

#: Documents that share a window when neighbours by id are looked up, and the most windows there are.
CELL_ROWS, MOST_CELLS = 1000, 100_000


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty, which has a root and no sections."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^\n]{1,64}\n?|\n"), F.lit(0))
    leaves = F.transform(pieces, lambda p: F.right(F.lpad(F.hex(F.xxhash64(p)), 16, "0"), F.lit(12)))
    sections = F.filter(F.split(F.array_join(leaves, ","), "(?<=[08]),"), lambda s: s != "")
    named = F.transform(sections, lambda s: F.concat(F.left(F.md5(s), F.lit(8)), F.lit("="), s))
    return F.element_at(F.transform(F.array(F.array_join(named, ";")),
                                    lambda body: F.concat(F.md5(body), F.lit(":"), body)), 1)


def paragraphs(print_: Column) -> Column:
    """The distinct paragraph hashes in a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(print_, F.lit(r"\b[0-9A-F]{12}\b"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: twice the shared paragraphs over all paragraphs of two fingerprints; equal roots give 1."""
    def shared(both: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(both[0], both[1])) / F.greatest(
            F.size(both[0]) + F.size(both[1]), F.lit(1))
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.element_at(F.transform(F.array(F.array(paragraphs(a), paragraphs(b))), shared), 1))


def edited_sections(a: Column, b: Column) -> Column:
    """The numbers (from 0) of the sections of ``a`` that ``b`` lacks: where the text was edited."""
    sections = lambda p: F.filter(F.split(F.substring_index(p, ":", -1), ";"), lambda s: s != "")
    there = F.transform(sections(b), lambda s: F.left(s, F.lit(8)))
    numbered = F.transform(sections(a), lambda s, i: F.when(
        ~F.array_contains(there, F.left(s, F.lit(8))), i))
    return F.filter(numbered, lambda i: i.isNotNull())


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the document with the next smaller id.

    The document after the last is the first, so a single one follows itself.
    Null ids come last; rows with equal ids are ordered by their columns.  Ids
    are cut into cells of neighbours that are windows of their own.  Each cell
    also gets the first document of the cell below it, found through a table of
    at most ``MOST_CELLS`` ids, which is small enough to broadcast.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    keyed = documents.withColumn("_key", key)
    stats = keyed.agg(F.count("*").alias("n"), F.percentile_approx(
        "_key", [k / 100 for k in range(101)], 10_000).alias("cuts")).first()
    cuts = sorted(set(stats["cuts"] or [0]))
    parts = max(1, min(MOST_CELLS, stats["n"] // CELL_ROWS) // len(cuts) + 1)
    # Between two percentiles ids are cut evenly; the cells' numbers rise with the ids.
    steps = [F.struct(F.lit(k * (parts + 1)).alias("first"), F.lit(lo).alias("lo"),
                      F.lit(float(hi - lo) or 1.0).alias("span"))
             for k, (lo, hi) in enumerate(zip(cuts, cuts[1:] + [2**63 - 1], strict=True), 1)]
    step = F.element_at(F.filter(F.array(*steps), lambda s: s["lo"] <= F.col("_key")), -1)
    cell = F.coalesce(step["first"] + F.floor(F.least(
        (F.col("_key").cast("double") - step["lo"].cast("double")) / step["span"], F.lit(1.0)) * parts), F.lit(0))
    keyed = keyed.withColumn("_cell", cell)
    heads = keyed.groupBy("_cell").agg(F.max("_key").alias("_key"))
    down = Window.orderBy("_cell")
    below = heads.select(F.col("_cell").alias("_to"), F.coalesce(
        F.lag("_key").over(down), F.max("_key").over(Window.partitionBy(F.lit(0)))).alias("_key"))
    extra = (keyed.join(F.broadcast(below), "_key").withColumn("_cell", F.col("_to")).drop("_to")
             .withColumn("_own", F.lit(False)))
    order = Window.partitionBy("_cell").orderBy(F.desc("_own"), F.desc("_key"), *columns)
    return (keyed.withColumn("_own", F.lit(True)).unionByName(extra)
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .filter("_own").drop("_own", "_key", "_cell"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited text, and how like they are.

    The edited text has the second half of its characters replaced by as many
    from the start of the next document, in falling order of doc_id.
    """
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("fingerprint", fingerprint(F.col("text")))
    paired = with_next(own, ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next.text", half))
    # The digest and the second fingerprint share the edited text.
    both = F.transform(F.array(edited), lambda t: F.struct(
        F.sha2(t, 256).alias("sha"), fingerprint(t).alias("print")))[0]
    return (paired.select("doc_id", "n_chars", "fingerprint", F.col("next.fingerprint").alias("_next"), both.alias("_e"))
            .select("doc_id", "n_chars", F.col("_e.sha").alias("edited_sha256"), "fingerprint",
                    F.col("_e.print").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("_e.print")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("_next")).alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document beside those of its edited text and its neighbour."""
    return compare_with_edits(read(spark, folder, "documents"))
