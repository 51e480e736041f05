"""Quality classifier: ridge regression on random Fourier features of document statistics.

Random Fourier features approximate a Gaussian kernel over the standardised statistics, so a linear
fit can follow curved boundaries. The normal equations are sums over documents: every task adds up
its own, a few tasks add those, and the driver solves one small system, whatever the number of
documents. Scores are then calibrated by isotonic regression on predictions for documents that the
predicting fit had not seen (one fit per fold).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.llm.batches import as_bytes
from kurikat.session import shared_dir

FOLDS = 3
SUM_TASKS = 8
BINS = 400  # of scores from -1 to 2, for calibration
_CLASSES = {name: np.frombuffer(chars, np.uint8) for name, chars in {
    "upper": bytes(range(65, 91)), "digit": b"0123456789", "symbol": b"#*$%&|<>@^~=_+\\/{}[]", "stop": b".,;:?",
    "shout": b"!", "other": bytes(range(128, 256)),
}.items()}


def statistics(text: bytes) -> list[float]:
    """What a score depends on: size, character classes, repetition of words and lines."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    solid = len(text) - int(chars[[9, 10, 11, 12, 13, 32]].sum())
    n = len(words)
    return [
        np.log1p(n), solid / n, len(counts) / n, max(counts.values()) / n, np.sqrt(n) / len(counts),
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), np.log1p(max(map(len, counts))),
        sum(map(len, counts)) / len(counts),
        *(np.sqrt(chars[c].sum() / solid) for c in _CLASSES.values()),
    ]


N_STATISTICS = 9 + len(_CLASSES)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """doc_id and the statistics of its whole text, and the row number in ``row_col`` if there is one;
    a text without words has all zeros."""
    row = [row_col] if row_col else []

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = pa.array([statistics(t) for t in as_bytes(b.column(1))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(0), rows, *b.columns[2:]], ["doc_id", "stats", *row])

    schema = ", ".join(["doc_id long, stats array<double>", *(f"{c} long" for c in row)])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col, *row).mapInArrow(measure, schema)


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random projections, ridge weights (one column per fold, then of all folds)
    and the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([-1.0, 2.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.center) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats)[:, -1], *self.curve)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def isotonic(x: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over score bins: the knots of a non-decreasing curve from 0 to 1."""
    blocks: list[list[float]] = []
    for xi, p, n in zip(x, positive, total):
        blocks.append([xi * n, p, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    knots = [(sx / n, p / n) for sx, p, n in blocks]
    xs, ys = zip((-1.0, 0.0), *knots, (2.0, 1.0))
    return np.array(xs), np.array(ys)


def fit(stats: DataFrame, waves: int = 256, width: float = 4.0, penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learns from rows of (doc_id, stats, label); a null label takes part in standardisation only.

    ``width`` is the kernel's width in standard deviations and ``penalty`` the ridge penalty per
    labelled row. Without any label every score is one half; a single class gives scores at its end.
    """
    moments = stats.select(F.posexplode("stats").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v")).orderBy("i").collect()
    center = np.array([r[1] for r in moments] or [0.0] * N_STATISTICS)
    scale = np.array([r[2] or 1.0 for r in moments] or [1.0] * N_STATISTICS)
    rng = np.random.default_rng(seed)
    size = waves + 1
    model = QualityModel(center, scale, rng.normal(0, 1 / width, (N_STATISTICS, waves)), rng.uniform(0, 2 * np.pi, waves), np.zeros((size, FOLDS + 1)))
    labelled = stats.filter(F.col("label").isNotNull()).select("stats", F.col("label").cast("double"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))

    def total(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    def add_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for b in batches:
            x, y, fold = model.features(_matrix(b.column(0))), b.column(1).to_numpy(), b.column(2).to_numpy()
            for k in range(FOLDS):
                own = x[fold == k]
                sums[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield from total(sums)

    def add_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for b in batches:
            for part in b.column(0):
                sums += np.frombuffer(part.as_py()).reshape(sums.shape)
        yield from total(sums)

    parts = labelled.mapInArrow(add_documents, "sums binary").repartition(SUM_TASKS).mapInArrow(add_sums, "sums binary").collect()
    sums = sum(np.frombuffer(r.sums).reshape(FOLDS, size, size + 1) for r in parts)
    n = sums[:, -1, -2].sum()  # the constant feature's square counts the rows
    if not n:
        return QualityModel(center, scale, model.frequencies, model.phases, model.weights, (np.array([-1.0, 2.0]), np.array([0.5, 0.5])))
    ridge = np.diag([penalty * n / waves] * waves + [1e-9 * n])
    systems = [sums.sum(0) - sums[k] for k in range(FOLDS)] + [sums.sum(0)]
    weights = np.column_stack([np.linalg.lstsq(s[:, :-1] + ridge, s[:, -1])[0] for s in systems])
    model = QualityModel(center, scale, model.frequencies, model.phases, weights)

    def predict_unseen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = model.raw(_matrix(b.column(0)))[np.arange(b.num_rows), b.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(raw * BINS / 3).astype(np.int64)), b.column(1)], ["bin", "label"])

    bins = labelled.mapInArrow(predict_unseen, "bin long, label double").groupBy("bin").agg(F.sum("label"), F.count(F.lit(1))).orderBy("bin").collect()
    x, positive, count = np.array([tuple(r) for r in bins], float).T
    curve = isotonic((x + 0.5) * 3 / BINS, positive, count)
    return QualityModel(center, scale, model.frequencies, model.phases, weights, curve)


def score_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, holdout: tuple[int, int] = (4, 2), id_col: str = "doc_id", text_col: str = "text",
    row_col: str | None = None,
) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) of every document.

    ``labels`` has doc_id and quality (1 good, 0 poor). Documents whose crc32 of the id as text
    leaves remainder ``holdout[1]`` modulo ``holdout[0]`` never teach. Null and empty texts are
    scored too; rows are kept as they are, repeated ids and null ids (not held out) included, and
    other columns are ignored. An empty table gives an empty one. ``row_col`` names a column of row
    numbers to pass on, for callers whose ids do not tell rows apart.
    """
    row = [row_col] if row_col else []
    modulus, remainder = holdout
    shared_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))
    stats = document_statistics(docs, id_col, text_col, row_col).withColumn("held_out", held_out).checkpoint(eager=True)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = fit(stats.join(known, "doc_id", "left").withColumn("label", F.when(~F.col("held_out"), F.col("label"))))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array(model.score(_matrix(b.column(2))) if b.num_rows else [], pa.float64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), scores, *b.columns[3:]], ["doc_id", "held_out", "score", *row])

    schema = ", ".join(["doc_id long, held_out boolean, score double", *(f"{c} long" for c in row)])
    scored = stats.select("doc_id", "held_out", "stats", *row).mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
