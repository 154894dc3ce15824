"""The corpus pipeline: from raw documents to a deduplicated, mixed and tokenized corpus.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet and read
again as the next stage's ``docs``, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm import byte_pairs, exact_copies, line_cleaning, near_copies, source_mixing
from tillscope.llm.queries import documents, round_trip_digests, tokenizer_file
from tillscope.session import checkpoint_reliably, work_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that fail the quality rules, and documents that are rejected."""
    kept = line_cleaning.clean_lines(docs).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(
        *(changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns)
    )


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of its own for every row, and that column's name.

    Ids may be repeated or null, so they cannot tell which row a decision is about. Rows read
    from Parquet are numbered by file and position, which stay the same however often a lost
    task reads them again; ``docs`` must not have multiplied them since. Rows from elsewhere are
    written first.
    """
    row = free_name(docs, "_row")
    try:
        place = docs.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:  # not read from Parquet
        numbered = docs.withColumn(row, F.monotonically_increasing_id())
        return written(numbered, "numbered"), row
    file = free_name(docs, "_file")
    order = F.row_number().over(Window.orderBy(file)).cast("long")
    files = place.select(F.col("file_path").alias(file)).distinct()
    files = written(files.select(file, F.shiftleft(order, 40).alias(row)), "files")
    placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(f"{file}_at"))
    return placed.join(files, file).withColumn(row, F.col(row) + F.col(f"{file}_at")).drop(file, f"{file}_at"), row


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared work folder and read again: Spark then knows its size."""
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def keep_firsts(numbered: DataFrame, row: str, groups: DataFrame) -> DataFrame:
    """Drop all rows of each group but the one with the smallest id (null last).

    ``groups`` has the row number as ``row`` and its ``group``; rows that are not in it stay.
    """
    ids = numbered.select(F.col(row).alias("row"), "doc_id")
    members = checkpoint_reliably(groups.join(ids, "row"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    firsts = members.groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    dropped = written(members.join(firsts, "row", "left_anti").select(F.col("row").alias(row)), "dropped")
    return numbered.join(dropped, row, "left_anti").drop(row)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text."""
    numbered, row = number_rows(docs)
    copies = exact_copies.mark_copies(numbered, row).where("group_size > 1")
    return keep_firsts(numbered, row, copies.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near copies."""
    numbered, row = number_rows(docs)
    copies = near_copies.link_near_copies(numbered, row).where("class_size > 1")
    return keep_firsts(numbered, row, copies.select(F.col("doc_id").alias("row"), F.col("class_id").alias("group")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    numbered, row = number_rows(docs)
    mixed = source_mixing.mix_sources(numbered, source_mixing.cycling_weights(docs), doc_id=row, ties="doc_id")
    copy = free_name(docs, "_copy")
    repeats = mixed.select(F.col("doc_id").alias(row), F.array_repeat(F.lit(1), F.col("copies")).alias(copy))
    return numbered.join(repeats, row).withColumn(copy, F.explode(copy)).drop(row, copy)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids and decode them again; one row of digests per document."""
    return round_trip_digests(docs, byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("clean", clean),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
