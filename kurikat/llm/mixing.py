"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the shares, 0 makes
all sources equal. The exponent is found by bisection, as the one closest to 0 that stays within a
repetition limit, or the one that reaches a target entropy. The weights are then realised: each
source's documents are dealt into blocks, every pass over the source takes its blocks in a new
random order, and passes go on until the source's share of the token budget is spent.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurikat.session import shared_dir

BLOCKS = 512


def token_count(text: Column) -> Column:
    """White-space separated words, plus one for the end of the document."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + F.lit(1)


def weights_at(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    largest = max(tokens.values())
    powered = {s: (n / largest) ** exponent for s, n in tokens.items()}
    norm = sum(powered.values())
    return {s: p / norm for s, p in powered.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * log(w) for w in weights.values() if w > 0)


def repeats(tokens: dict[str, int], weights: dict[str, float]) -> float:
    """Passes over the most repeated source when the least repeated one is read once."""
    passes = [weights[s] / n for s, n in tokens.items()]
    return max(passes) / min(passes)


def _smallest(fits: Callable[[float], bool]) -> float:
    """The smallest exponent that fits, where larger ones fit too and some exponent does."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    while not fits(high):
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def target_weights(tokens: dict[str, int], max_repeats: float | None = None, target_entropy: float | None = None) -> dict[str, float]:
    """Weights as even as ``max_repeats`` allows, or with ``target_entropy`` (in nats). More
    than the entropy of equal weights gives equal weights. No exponent goes as low as the entropy of
    the largest source alone (or of several that are equally large); such a target leaves the shares."""
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    if not tokens:
        return {}
    if max_repeats is not None:
        exponent = _smallest(lambda x: repeats(tokens, weights_at(tokens, x)) <= max(1.0, max_repeats) * (1 + 1e-12))
    elif target_entropy <= log(list(tokens.values()).count(max(tokens.values()))) + 1e-9:
        exponent = 1.0
    else:
        exponent = _smallest(lambda x: entropy(weights_at(tokens, x)) <= target_entropy)
    return weights_at(tokens, exponent)


def mix(
    docs: DataFrame,
    max_repeats: float | None = None,
    target_entropy: float | None = None,
    budget: int | None = None,
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 11,
) -> DataFrame:
    """The mixture as rows of ``docs``, repeated as often as they are read, with mix_tokens,
    mix_weight (of the source), mix_pass (from 1) and mix_place (0 to 1: reading in this order keeps
    the weights throughout).

    Without a ``budget`` (in tokens) it is the smallest that reads every document at least once;
    a smaller one samples whole blocks. A source's tokens are met to within half a block. A null
    source is a source of its own, empty texts count one token, equal rows are separate documents,
    and columns of ``docs`` keep their names (own columns of the same name are replaced).
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    shared_dir(docs.sparkSession)
    lot = F.xxhash64(F.lit(seed), *[F.col(c) for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))])
    added = ["mix_tokens", "mix_weight", "mix_pass", "mix_place"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])  # apart, so that no name can clash
    tokens_in = token_count(F.col(text_col)).cast("long")
    rows = docs.select(row.alias("row"), key.alias("_source"), lot.alias("_lot"), F.pmod(lot, F.lit(BLOCKS)).alias("_block"), tokens_in.alias("mix_tokens"))
    blocks = rows.groupBy("_source", "_block").agg(F.sum("mix_tokens").alias("_size")).checkpoint(eager=True)
    # One number per source reaches the driver.
    tokens = {r[0]: r[1] for r in blocks.groupBy("_source").agg(F.sum("_size")).collect()}
    weights = target_weights(tokens, max_repeats, target_entropy)
    total = budget if budget is not None else max((n / weights[s] for s, n in tokens.items()), default=0)
    plan = docs.sparkSession.createDataFrame(
        [(s, float(n), weights[s], weights[s] * total) for s, n in tokens.items()], "_source string, _tokens double, mix_weight double, _share double"
    )
    order = Window.partitionBy("_source", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "_source", "mix_pass", "_block"), "_block")
    passes = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.col("_share") / F.col("_tokens") - 1e-9)).cast("int"))
    dealt = (
        blocks.join(plan, "_source")
        .withColumn("mix_pass", F.explode(passes))
        .withColumn("_before", (F.col("mix_pass") - 1) * F.col("_tokens") + F.sum("_size").over(order) - F.col("_size"))
        .filter(F.col("_before") + F.col("_size") / 2 <= F.col("_share") * (1 + 1e-9))
        .select("_source", "_block", "mix_weight", "mix_pass", (F.col("_before") / F.col("_share")).alias("_start"), (F.col("_size") / F.col("_share")).alias("_span"))
    )
    inside = F.pmod(F.xxhash64("mix_pass", "_lot"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    mixed = rows.join(dealt, ["_source", "_block"])
    return mixed.withColumn("mix_place", F.least(F.lit(1.0), F.col("_start") + F.col("_span") * inside)).select("row.*", *added)
