"""The operators with production parameters, each over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.llm import alignment, language_model, merkle, minhash, mixing, neighbours, pieces, quality, rules, simhash, substrings, tokens, warc
from kurikat.session import scratch_path

MAX_REPEATS = 2.0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the first document of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page as a WARC transaction, repeated payloads as revisits, and reports what
    the archives hold when read back."""
    path = scratch_path(spark, "warc")
    warc.write_captures(_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    return warc.resolve_revisits(warc.assemble_transactions(warc.read_records(spark, path, keep_payload=False)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return quality.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether readable learned rules keep it."""
    return rules.judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order of all documents, with small sources read up to twice."""
    mixture = mixing.mix(_table(spark, tables_dir, "documents"), max_repeats=MAX_REPEATS)
    return mixture.select("doc_id", "source", "mix_tokens", "mix_weight", "mix_pass", "mix_place")


def piece_encoder(tokenizer_dir: str | None = None) -> pieces.PieceEncoder:
    """The 32,000-piece vocabulary in ``tokenizer_dir`` (default: where TOKENIZER_DIR points)."""
    return pieces.PieceEncoder.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the same text again."""
    encoder = piece_encoder(tokenizer_dir)
    encoded = _table(spark, tables_dir, "documents").select("doc_id", "text", pieces.encode("text", encoder).alias("piece_ids"))
    same = pieces.decode("piece_ids", encoder) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("decodes"))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as one token-id corpus and reports each document as read from it."""
    path = scratch_path(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_documents(_table(spark, tables_dir, "documents"), path, tokenizer_file)
    read = tokens.read_tokens(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"))


def likely_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a language model of the corpus, and under word counts."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when strings of 100 bytes that occur earlier are cut out."""
    cut = substrings.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def sealed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seals all documents in a Merkle manifest, then checks each against it, some with a wrong length."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    wrong = merkle.leaf(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    rows = docs.select("doc_id", "lang", merkle.leaf(*columns).alias("leaf"), F.when(altered, wrong).alias("found"))
    path = scratch_path(spark, "merkle")
    merkle.write_manifest(rows, path, "leaf", "lang", "doc_id")
    root = F.lit(merkle.read_root(spark, path))
    folded = merkle.fold(F.coalesce("row.found", "digest"), "path")
    checked = merkle.read_paths(spark, path).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(merkle.siblings("path"), 256).alias("proof_sha256"), folded.alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of tokens are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model_file = os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), model_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.regexp_count("groups", F.lit(";")) + 1).cast("long")
    path = scratch_path(spark, "aligned")
    written = aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "links")
    written.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    weighed = alignment.weigh_links(aligned, alignment.count_links(aligned), model_file)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
