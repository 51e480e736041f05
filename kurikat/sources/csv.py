"""Reading CSV exports by header into string columns.

Exports are read with the CSV reader in multi-line mode (quoted newlines and doubled quotes
survive, backslashes are ordinary characters), every field as a string. The header is the
first record of each file and is read by the same scan, so files with different column
orders are mapped by name, and a file lacking required columns fails the job by name.
A multi-line CSV file cannot be split, so one file is one task: record numbers come from the
order inside that task, and scale comes from many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cells the exporter's CSV writer/reader treats as missing (besides the empty cell).
MISSING_VALUE_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
BYTE_ORDER_MARK = "﻿"
FIRST_COLUMNS = 64  # fields read at first; wider files are read again with more

MATERIAL_REQUIRED = ["resource_title", "description", "subject", "cyklus", "keywords", "standard", "link"]
STANDARD_REQUIRED = ["id", "predmet", "cyklus", "typ", "definicia"]
# Optional standards columns: header name -> column name.
STANDARD_OPTIONAL = {"komponent": "komponent", "tematický celok": "tematicky_celok", "typ štandardu": "typ_standardu"}


def _as_paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _records(spark: SparkSession, paths: list[str], max_columns: int) -> DataFrame:
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max_columns)])
    df = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("maxColumns", max(20_480, max_columns))
        .csv(paths)
    )
    return df.withColumn("_path", F.col("_metadata.file_path")).withColumn("_seq", F.monotonically_increasing_id())


def _numbered(records: DataFrame) -> DataFrame:
    # A file is read by one task in record order, so this window never splits a file.
    w = Window.partitionBy("_path").orderBy("_seq")
    return records.withColumn("_record", F.row_number().over(w)).drop("_seq")


def _header_cells(line: list[str | None]) -> list[str]:
    cells = [c if c is not None else "" for c in line]
    while cells and cells[-1] == "":
        cells.pop()
    if cells and cells[0].startswith(BYTE_ORDER_MARK):
        cells[0] = cells[0][len(BYTE_ORDER_MARK) :]
    return cells


def read_csv_exports(
    spark: SparkSession,
    paths: str | Sequence[str],
    required: Sequence[str],
    optional: dict[str, str] | None = None,
    keep_extra: bool = True,
    max_columns: int = FIRST_COLUMNS,
) -> DataFrame:
    """Read CSV files by header: ``file`` (name), ``line`` (1-based record number) and string columns.

    Empty cells and the missing-value tokens are null; other cells are kept byte for byte.
    A file whose header lacks a required column fails, naming the file and the sorted names.
    ``optional`` maps optional header names to output names; absent ones are returned as null.
    """
    optional = optional or {}
    scanned = _records(spark, _as_paths(paths), max_columns)
    cells = [f"_c{i}" for i in range(max_columns)]
    # One header row per file (the first record), found with a partial aggregation and
    # collected as metadata: bounded by the number of files.
    firsts = scanned.groupBy("_path").agg(F.min_by(F.struct(*cells), F.col("_seq")).alias("h"))
    headers = firsts.select("_path", *[F.col(f"h.{c}") for c in cells]).collect()
    records = _numbered(scanned)
    if not headers:
        raise FileNotFoundError(f"no CSV records under {paths}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in headers:
        cells = _header_cells(list(row[1:]))
        if len(cells) >= max_columns:
            return read_csv_exports(spark, paths, required, optional, keep_extra, 8 * max_columns)
        missing = sorted(set(required) - set(cells))
        if missing:
            name = row[0].rsplit("/", 1)[-1]
            raise ValueError(f"{name}: missing required columns: {', '.join(missing)}")
        layouts.setdefault(tuple(cells), []).append(row[0])
    out_names = list(required) + list(optional.values())
    parts = []
    for cells, files in layouts.items():
        cols = {}
        for i, name in enumerate(cells):
            target = optional.get(name, name)
            if target in cols:
                continue
            if target in out_names or keep_extra:
                cols[target] = F.col(f"_c{i}")
        for name in out_names:
            cols.setdefault(name, F.lit(None).cast("string"))
        selected = records.filter(F.col("_path").isin(files) & (F.col("_record") > 1)).select(
            F.element_at(F.split("_path", "/"), -1).alias("file"),
            (F.col("_record") - 1).cast("long").alias("line"),
            *[_missing_as_null(c).alias(n) for n, c in cols.items()],
        )
        parts.append(selected)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p, allowMissingColumns=True)
    ordered = ["file", "line"] + out_names
    return result.select(*ordered, *[c for c in result.columns if c not in ordered])


def _missing_as_null(c):
    return F.when(c.isNull() | (c == "") | c.isin(MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def read_material_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read_csv_exports(spark, paths, MATERIAL_REQUIRED, {"resource_type": "resource_type"})


def read_standard_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read_csv_exports(spark, paths, STANDARD_REQUIRED, STANDARD_OPTIONAL, keep_extra=False)


def with_export_order(lines: DataFrame) -> DataFrame:
    """Number CSV records in export order (file name, then line) from 0 as ``row_id``."""
    from kurikat.operators.ordering import number_rows

    numbered = number_rows(lines, [F.col("file").asc(), F.col("line").asc()], name="_ordinal")
    return numbered.withColumn("row_id", F.col("_ordinal") - 1).drop("_ordinal")
