"""Prepares the documents of a folder as language-model training data, stage by stage.

Poor documents go, of near-duplicates one stays, passages that were seen before are cut out, small
sources are read more often, and what is left is encoded. Every row is judged by itself, whether its
id is missing or repeated. ``run`` writes each stage's documents to the shared folder, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.llm import mixing, pieces, quality, simhash, substrings
from kurikat.llm.queries import MAX_REPEATS, piece_encoder
from kurikat.session import scratch_path


def with_row_numbers(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, written so that every use sees the same numbers, and
    the name of that column, which no column of the documents has."""
    row = "_" * max(len(c) + 1 for c in docs.columns) + "row"
    path = scratch_path(spark, "numbered-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), row


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows, row = with_row_numbers(spark, docs)
    scored = quality.score_documents(rows, spark.read.parquet(f"{tables_dir}/labels.parquet"), row_col=row)
    return rows.join(scored.filter("predicted = 0").select(row), row, "left_anti").select(docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any if none has an id."""
    rows, row = with_row_numbers(spark, docs)
    groups = simhash.near_duplicates(rows, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row))
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(smallest[row].alias(row))
    return rows.join(first.select(row), row, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cut = substrings.remove_repeats(docs)
    return cut.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of small sources as often as the mixture reads them."""
    return mixing.mix(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their piece ids."""
    return docs.withColumn("piece_ids", pieces.encode("text", piece_encoder()))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
