"""Quality rules: a learned decision list over document statistics, all in DataFrame expressions.

Rules that reject poor documents are learned by sequential covering. Each rule grows, one threshold
condition at a time, by information gain on two thirds of the labelled documents; the other third
prunes it back to its most precise beginning and decides whether it is kept. Documents that a rule
covers are set aside and the next rule is grown from the rest. Every step is one aggregation of
binned statistics, so the driver only sees counts per bin. The result is a chain of Spark
conditions that a person can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurikat.session import shared_dir

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FEATURES = ["n_words", "word_length", "symbol_share", "repeat_share", "duplicate_lines", "upper_share", "mark_share", "variety", "words_per_line"]


def _without(pattern: str) -> Column:
    return F.length(F.regexp_replace("_text", pattern, "")).cast("long")


def _repeat_words() -> Column:
    """Words inside 5-word windows that occur twice or more in the text (windows compared by a
    64-bit hash). Texts whose windows all differ, nearly all texts, stop at the first comparison."""
    hashes = F.col("_windows")
    tagged = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, at)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(sorted_windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    # Each repeated window covers its words up to the start of the next repeated one.
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def once(value: Column, then) -> Column:  # binds a value to a name, so that it is computed once
        return F.get(F.transform(F.array(value), then), F.lit(0))

    counted = once(tagged, lambda s: once(repeated(s), covered))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), counted).otherwise(F.lit(0)).cast("long")


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and the shares
    that rules are made of. A null text has no words and zeros throughout."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    words = texts.withColumn("_words", F.filter(F.split("_text", WHITE), lambda w: w != ""))
    last = F.size("_words") - WINDOW
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)]))
    words = words.withColumn("_windows", F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>")))
    lines = words.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counted = lines.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        _without(WHITE).alias("word_chars"),
        _without(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words().alias("n_repeat_words"),
        _without(r"[^\p{Lu}]+").alias("_upper"),
        _without(r"[^!?.,;:]+").alias("_marks"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        F.size("_lines").alias("_n_lines"),
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    shares = {
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "duplicate_lines": share("n_dup_lines", "_n_lines"),
        "upper_share": share("_upper", "word_chars"),
        "mark_share": share("_marks", "word_chars"),
        "variety": share("_distinct", "n_words"),
        "words_per_line": share("n_words", "_n_lines"),
    }
    return counted.withColumns(shares).drop("_upper", "_marks", "_distinct", "_n_lines")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _counts(rows: DataFrame, *conditions: Column) -> list[tuple[int, int]]:
    """(poor, good) documents under each condition, in one pass."""
    sums = [F.coalesce(F.sum((c & F.col("poor").eqNullSafe(p)).cast("long")), F.lit(0)) for c in conditions for p in (True, False)]
    got = rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
    return list(zip(got[::2], got[1::2]))


def _bin(feature: str, thresholds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: F.col(feature) > t))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest information gain for poor documents among ``rows``."""
    bins = F.array(*[_bin(feature, thresholds) for feature, thresholds in cuts.items()])
    table = rows.select("poor", F.posexplode(bins).alias("feature", "bin")).groupBy("feature", "bin").agg(
        F.sum(F.col("poor").cast("long")), F.sum((~F.col("poor")).cast("long"))
    )
    found = {(r[0], r[1]): (r[2], r[3]) for r in table.collect()}
    best, best_gain = None, 1e-9
    for i, (feature, thresholds) in enumerate(cuts.items()):
        by_bin = [found.get((i, b), (0, 0)) for b in range(len(thresholds) + 1)]
        poor, good = (sum(x) for x in zip(*by_bin))
        if not poor:
            return None
        before = log2(poor / (poor + good))
        for k, threshold in enumerate(thresholds):
            below = tuple(sum(x) for x in zip(*by_bin[: k + 1]))
            for above, (p, n) in ((False, below), (True, (poor - below[0], good - below[1]))):
                if p and (gain := p * (log2(p / (p + n)) - before)) > best_gain:
                    best, best_gain = Condition(feature, above, threshold), gain
    return best


def learn_rules(labelled: DataFrame, max_conditions: int = 3, min_precision: float = 0.9, cuts: int = 48) -> list[Rule]:
    """Rules for poor documents from rows with the statistics, ``poor`` (boolean) and ``doc_id``.

    A rule is kept when at least ``min_precision`` of the pruning documents it covers are poor,
    and learning goes on until a rule is not.
    No labels, or labels of one class only, give no rules.
    """
    at = [i / cuts for i in range(1, cuts)]
    quantiles = labelled.agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in FEATURES]).first()
    thresholds = {f: sorted(set(quantiles[f] or [])) for f in FEATURES}
    thresholds = {f: c for f, c in thresholds.items() if c}
    pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    rest = labelled
    while thresholds:  # every rule takes poor pruning documents away, so this ends
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition = _best_condition(rest.filter(~pruning & covers(rule)), thresholds)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        starts = [rule[: n + 1] for n in range(len(rule))]
        held = _counts(rest.filter(pruning), *map(covers, starts))
        # Laplace's correction keeps a start with two lucky documents from looking perfect.
        worth = [(p + 1) / (p + n + 2) for p, n in held]
        best = max(range(len(rule)), key=lambda i: (round(worth[i], 3), -i))
        if not held[best][0] or held[best][0] < min_precision * sum(held[best]):
            break
        rules.append(starts[best])
        rest = rest.filter(~covers(starts[best]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: false for what a rule rejects, true for the rest."""
    if not rules:
        return F.lit(True)
    return reduce(lambda chain, rule: chain.when(covers(rule), F.lit(False)), rules[1:], F.when(covers(rules[0]), F.lit(False))).otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of ``docs``.

    base_failed: under 10 words, or over 20 % of the words inside repeated 5-word windows. Others
    are judged by rules learned from ``labels`` (doc_id, quality) on the documents that pass the
    base rule. Null and empty texts fail; repeated and null ids are kept as rows; other columns are
    ignored whatever their names; an empty table gives an empty one.
    """
    shared_dir(docs.sparkSession)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = document_statistics(docs, id_col, text_col).withColumn("base_failed", base_failed).checkpoint(eager=True)
    known = labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("poor")).filter("poor is not null")
    labelled = stats.filter(~F.col("base_failed")).join(known, "doc_id").checkpoint(eager=True)
    kept = ~F.col("base_failed") & verdict(learn_rules(labelled))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
