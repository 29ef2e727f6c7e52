"""Landing folders of text datasets: file listing, rounds and line parsing.

Text datasets land as headerless files ``landing/<name>/chunk_NNNN/...``;
the chunk folder is the round.  The listing and the lines can come from the
``chunk_files``/``point_lines`` tables or from a real folder scan
(:func:`scan_folder`); both produce the same ``(file_id, dataset_id, path,
line_no, line)`` shape so the parsing below is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.functions.lines import clean_line, parse_line

CHUNK_PATTERN = r"(^|/)chunk_([0-9]+)/"
NESTED_PATTERN = r"(^|/)chunk_[0-9]+/[^/]+/"


def file_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def chunk_round(path: F.Column) -> F.Column:
    """The NNNN of the path's chunk_NNNN folder, as an integer (null when absent)."""
    s = F.regexp_extract(path, CHUNK_PATTERN, 2)
    return F.when(s != "", s.cast("int"))


def is_readable(path: F.Column) -> F.Column:
    """Files whose name starts with _ or a dot are markers or hidden and hold no points."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def file_listing(files: DataFrame) -> DataFrame:
    """Classify every listed file: name, round, readable, empty, nested, extension."""
    name = file_name(F.col("path"))
    return files.select(
        "file_id", "dataset_id", name.alias("name"),
        chunk_round(F.col("path")).alias("round_id"),
        is_readable(F.col("path")).alias("readable"),
        (F.col("size_bytes") == 0).alias("is_empty"),
        F.col("path").rlike(NESTED_PATTERN).alias("nested"),
        F.lower(F.regexp_extract(name, r"^.+\.([^.]*)$", 1)).alias("extension"))


def data_files(files: DataFrame) -> DataFrame:
    """Readable, non-empty files with their chunk round."""
    return (files.where(is_readable(F.col("path")) & (F.col("size_bytes") > 0))
            .withColumn("chunk_round", chunk_round(F.col("path"))))


def assign_rounds(files: DataFrame) -> DataFrame:
    """Number each dataset's data files by chunk folder and by path order.

    The window is per dataset over its file listing (metadata, one row per
    file), never over points.
    """
    w = Window.partitionBy("dataset_id").orderBy(F.col("path").cast("binary"))
    return data_files(files).select(
        "file_id", "dataset_id", "path", "chunk_round",
        F.row_number().over(w).cast("int").alias("file_round"))


def arrival_order(files: DataFrame) -> DataFrame:
    """Data files in the order a file stream sees them, with their effective round.

    ``arrival_rank`` orders by (modified_at, path); ``effective_round`` is the
    largest chunk round delivered up to and including the file; ``late``
    marks files modified after some file of a later chunk.  Lateness needs
    only the earliest modification time of every later chunk, a per-chunk
    table, so no pairs of files are formed.
    """
    f = data_files(files)
    order = [F.col("modified_at"), F.col("path").cast("binary")]
    w = Window.partitionBy("dataset_id").orderBy(*order)
    ranked = f.withColumn("arrival_rank", F.row_number().over(w).cast("int")).withColumn(
        "effective_round", F.max("chunk_round").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    per_chunk = f.groupBy("dataset_id", "chunk_round").agg(F.min("modified_at").alias("_first"))
    later = Window.partitionBy("dataset_id").orderBy(F.desc("chunk_round")).rowsBetween(
        Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_later_first", F.min("_first").over(later)).select(
        "dataset_id", "chunk_round", "_later_first")
    return ranked.join(per_chunk, ["dataset_id", "chunk_round"], "left").withColumn(
        "late", F.coalesce(F.col("_later_first") < F.col("modified_at"), F.lit(False))
    ).drop("_later_first")


def landing_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of readable files with their file's dataset, path and chunk round."""
    f = files.where(is_readable(F.col("path"))).select(
        "file_id", "dataset_id", "path", chunk_round(F.col("path")).alias("round_id"))
    return lines.join(f, "file_id")


def parsed_lines(files: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every non-blank line of readable files, parsed against the catalog dimension.

    Columns: file_id, line_no, dataset_id, path, round_id, line, point_id,
    features, good, width, reason.
    """
    return parse_lines(landing_lines(files, lines), catalog)


def parse_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The non-blank ones of ``file_id, line_no, dataset_id, path, round_id, line``, parsed."""
    cat = F.broadcast(catalog.select("dataset_id", "dims"))
    ll = lines.join(cat, "dataset_id", "left")
    cleaned = ll.withColumn("_c", clean_line(F.col("line"))).where(F.col("_c") != "")
    p = cleaned.withColumn("_p", parse_line(F.col("_c"), F.col("dims")))
    return p.select("file_id", "line_no", "dataset_id", "path", "round_id", "line",
                    F.col("_p.point_id").alias("point_id"),
                    F.col("_p.features").alias("features"), F.col("_p.good").alias("good"),
                    F.col("_p.width").alias("width"), F.col("_p.reason").alias("reason"))


def read_points(files: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per non-blank line of readable files: id, features (null unless good), good."""
    return parsed_lines(files, lines, catalog).select(
        "file_id", "line_no", "dataset_id", "point_id", "features", "good")


def quarantine_lines(files: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-blank lines that cannot become a point, with the first rule they break."""
    return parsed_lines(files, lines, catalog).where(~F.col("good")).select(
        "file_id", "line_no", "dataset_id", "line", "reason")


def line_counts(files: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per read file: good, bad and blank lines."""
    cat = F.broadcast(catalog.select("dataset_id", "dims"))
    ll = landing_lines(files, lines).join(cat, "dataset_id", "left")
    c = clean_line(F.col("line"))
    p = ll.withColumn("_c", c).withColumn("_p", parse_line(F.col("_c"), F.col("dims")))
    blank = F.col("_c") == ""
    return p.groupBy("file_id", "dataset_id").agg(
        F.count(F.when(~blank & F.col("_p.good"), 1)).alias("n_good"),
        F.count(F.when(~blank & ~F.col("_p.good"), 1)).alias("n_bad"),
        F.count(F.when(blank, 1)).alias("n_blank"))


def infer_dimension(files: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per read file: the width of its first non-blank line, the catalog's and ragged lines.

    Lines are counted by file and width first, so only a few rows per file go on.
    """
    widths = parsed_lines(files, lines, catalog).groupBy("file_id", "dataset_id", "width").agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n"))
    per_file = widths.groupBy("file_id", "dataset_id").agg(
        F.min(F.struct("line_no", "width"))["width"].alias("first_dim"),
        F.sum("n").alias("n_lines"), F.collect_list(F.struct("width", "n")).alias("_widths"))
    same = F.aggregate("_widths", F.lit(0).cast("bigint"), lambda total, w: total + F.when(
        w["width"] == F.col("first_dim"), w["n"]).otherwise(F.lit(0)))
    cat = F.broadcast(catalog.select("dataset_id", F.col("dims").alias("catalog_dims")))
    return per_file.join(cat, "dataset_id", "left").select(
        "file_id", "dataset_id", F.col("first_dim").cast("int"), "catalog_dims", "n_lines",
        (F.col("n_lines") - same).alias("n_ragged"))


def last_line_wins(points: DataFrame, round_col: str = "round_id") -> DataFrame:
    """One point per (dataset_id, round, point_id): the greatest path, then line_no."""
    latest = F.max(F.struct(F.col("path").cast("binary").alias("p"), F.col("line_no"),
                            F.col("features"))).alias("_w")
    return (points.groupBy("dataset_id", round_col, "point_id").agg(latest)
            .select("dataset_id", F.col(round_col).cast("int").alias("round_id"), "point_id",
                    F.col("_w.features").alias("features")))


def text_points(files: DataFrame, lines: DataFrame, catalog: DataFrame,
                round_col: str = "round_id") -> DataFrame:
    """Good text points, one per (dataset, round, point_id), last line winning."""
    good = parsed_lines(files, lines, catalog).where(F.col("good"))
    return last_line_wins(good, round_col)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file under ``folder`` with their file, its path in the folder and their place.

    The listing is recursive; Spark's file index already skips names that
    start with _ or a dot.  ``line_no`` is the pair (block start, position
    within the split): it orders the lines of a file without gathering them,
    so "last line wins" works on files that Spark splits across tasks.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_size").alias("size_bytes"),
                   F.col("_metadata.file_modification_time").alias("modified_at"),
                   F.struct(F.col("_metadata.file_block_start").alias("_block"),
                            F.monotonically_increasing_id().alias("_pos")).alias("line_no")))
    raw = raw.withColumn("file_id", F.xxhash64("path"))
    prefix = folder.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith("file:" + prefix),
                 F.expr(f"substr(path, {len('file:' + prefix) + 1})")).when(
        F.col("path").startswith(prefix), F.expr(f"substr(path, {len(prefix) + 1})")).otherwise(
        F.col("path"))
    return raw.withColumn("path", rel)


def scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scan a real landing folder into (files, lines) frames of the table shapes."""
    raw = folder_lines(spark, folder)
    files = raw.groupBy("file_id", "path").agg(F.max("size_bytes").alias("size_bytes"),
                                              F.max("modified_at").alias("modified_at"))
    return files, raw.select("file_id", "line_no", "line")


def dataset_of_path(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the dataset whose landing folder holds the chunk folder of ``path``; other lines go."""
    names = catalog.where(F.col("fmt") == "text").select(
        "dataset_id", F.regexp_extract("landing_path", r"([^/]+)/?$", 1).alias("_folder"))
    return lines.withColumn("_folder", F.regexp_extract("path", r"(?:^|/)([^/]+)/chunk_[0-9]+/", 1)).join(
        F.broadcast(names), "_folder").drop("_folder")
