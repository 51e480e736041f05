"""Learned helpers for catalog clean-up: subject inference, standard suggestions, near duplicates.

* Subject inference trains Spark ML's multinomial Naive Bayes on hashed tokens of the folded
  text, the standard IDs and the keywords of materials with a known subject (one distributed
  aggregation per label), and predicts for held-out rows and rows without a subject.
* Standard suggestions learn from tagged materials how strongly each word of a text, and each
  subject and cycle, speaks for a standard, and add that up for materials without links
  (keyed aggregations and joins, with a bounded list of standards per word).
* Near duplicates compare MinHash signatures (one vectorized UDF per batch of texts) in LSH
  bands. Every text in a band bucket is linked to the bucket's smallest member only (never
  all pairs), the link is kept when the signatures agree enough, and clusters are connected
  components of the kept links. Exact copies are collapsed first and take part once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurikat.functions.text import collapse_whitespace, strip
from kurikat.operators.graph import components
from kurikat.functions.lists import explode_items
from kurikat.session import written

TOKEN_PATTERN = r"[^\p{L}\p{N}_-]+"
HASH_FEATURES = 1 << 16
# Standard suggestions: materials added to a word's count, so that one or two prove little; the least share
# of a word's materials; what a subject and cycle weigh against words; what overall popularity weighs.
DOUBT = 5
LEAST_SHARE = 0.05
SUBJECT_WEIGHT = 15.0
FALLBACK_WEIGHT = 1e-6


def _features_text() -> F.Column:
    return F.concat_ws(
        " ",
        F.col("_search_text"),
        F.array_join(F.col("_standard_ids"), " "),
        F.array_join(F.col("_keyword_list"), " "),
    )


def infer_subjects(materials: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """row_id, held_out, predicted_subject for held-out rows and rows without a known subject."""
    known = strip(F.col("subject"))
    data = materials.select(
        "row_id",
        _features_text().alias("text"),
        F.when(known != "", known).alias("known_subject"),
    ).withColumn("held_out", F.col("known_subject").isNotNull() & (F.col("row_id") % holdout_modulus == 0))
    train = data.filter(F.col("known_subject").isNotNull() & ~F.col("held_out"))
    target = data.filter(F.col("held_out") | F.col("known_subject").isNull())
    indexer = StringIndexer(inputCol="known_subject", outputCol="label", stringOrderType="frequencyDesc")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=True, minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.stages[-1].transform(model.stages[2].transform(model.stages[1].transform(target)))
    named = IndexToString(inputCol="prediction", outputCol="predicted_subject", labels=labels).transform(scored)
    return named.select("row_id", "held_out", "predicted_subject")


def _features() -> F.Column:
    """What a material is judged by: the distinct words of its text, and its subject with each cycle."""
    words = F.array_distinct(F.regexp_extract_all("_search_text", F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    cycles = F.when(F.size("_cycles") > 0, F.array_distinct("_cycles")).otherwise(F.array(F.lit("")))
    subject = F.lower(F.coalesce(strip(F.col("subject")), F.lit("")))
    return F.concat(
        F.transform(words, lambda w: F.struct(F.lit(True).alias("is_word"), w.alias("name"))),
        F.transform(cycles, lambda c: F.struct(F.lit(False).alias("is_word"), F.concat_ws("|", c, subject).alias("name"))),
    )


def standard_evidence(tagged: DataFrame) -> DataFrame:
    """(feature, id, weight): how strongly a word, or a subject and cycle, speaks for a standard.

    That is the share of the tagged materials with the feature that list the standard. Words count by their
    rarity, and only for standards that they make at least twice as likely. Weak shares are left
    out, so a word speaks for at most a few hundred standards, whatever the size of the catalog."""
    spark = tagged.sparkSession
    rows = tagged.select(_features().alias("features"), F.array_distinct("_standard_ids").alias("ids"))
    rows = written(spark, rows.withColumn("row", F.monotonically_increasing_id()), "tagged")
    total = rows.count()
    sizes = rows.select(F.explode("features").alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("with_feature"))
    sizes = written(spark, sizes, "features")
    links = rows.select("row", F.explode("ids").alias("id"))
    linked = links.groupBy("id").agg(F.count(F.lit(1)).alias("linked"))
    counted = links.join(linked, "id").groupBy("row").agg(F.collect_list(F.struct("linked", "id")).alias("ids"))

    is_word = F.col("feature.is_word")
    materials_with = F.col("with_feature") + F.when(is_word, F.lit(DOUBT)).otherwise(F.lit(0))
    pairs = rows.drop("ids").join(counted, "row").select("ids", F.explode("features").alias("feature")).join(sizes, "feature")
    # A standard linked by too few materials cannot have the least share of a common word: such pairs are never counted.
    likely = F.filter("ids", lambda s: ~is_word | (s.linked / materials_with >= LEAST_SHARE))
    pairs = pairs.select("feature", "with_feature", F.explode(likely).alias("s")).groupBy("feature", "with_feature", "s.id", "s.linked")
    weighed = pairs.agg(F.count(F.lit(1)).alias("n")).withColumn("share", F.col("n") / materials_with)
    weighed = weighed.withColumn("usual", F.col("linked") / F.lit(max(total, 1)))
    rarity = F.log(F.lit(float(max(total, 1))) / F.col("with_feature"))
    kept = weighed.filter(~is_word | ((F.col("share") >= LEAST_SHARE) & (F.col("share") > 2 * F.col("usual"))))
    return kept.select("feature", "id", (F.col("share") * F.when(is_word, rarity).otherwise(F.lit(SUBJECT_WEIGHT))).alias("weight"))


def suggest_standards(materials: DataFrame, k: int = 3) -> DataFrame:
    """row_id, rank, id, score: the k standard IDs most likely for each material that lists none.

    Learned from tagged materials: every word of a material's text, and its subject with each of its
    cycles, adds its weight to the standards it speaks for. The k standards linked by most tagged
    materials are added to every material with next to no weight, so they fill in where nothing else is known.
    """
    tagged = materials.filter(F.size("_standard_ids") > 0)
    untagged = materials.filter(F.size("_standard_ids") == 0).select("row_id", _features().alias("features"))
    is_word = F.col("feature.is_word")
    evidence = written(materials.sparkSession, standard_evidence(tagged), "evidence")
    overall = explode_items(tagged, F.array_distinct("_standard_ids"), "id").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    # A top-k list by design: at most k rows.
    top = overall.orderBy(F.col("n").desc(), F.col("id").asc()).limit(k)
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    fallback = top.select("id", (F.col("n") / total * FALLBACK_WEIGHT).alias("score"))

    # A subject and cycle speak for thousands of standards, so these are added up once for all materials that share them.
    asked = untagged.withColumn("group", F.array_sort(F.filter("features", lambda f: ~f.is_word)))
    groups = asked.select("group").distinct()
    by_subject = groups.select("group", F.explode("group").alias("feature")).join(evidence.filter(~is_word), "feature")
    shared = by_subject.select("group", "id", F.col("weight").alias("score")).unionByName(groups.crossJoin(F.broadcast(fallback)))
    shared = shared.groupBy("group", "id").agg(F.sum("score").alias("shared"))
    best_first = Window.partitionBy("group").orderBy(F.col("shared").desc(), F.col("id").asc())
    leading = shared.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).drop("rank")

    # Words only add to a score: a standard that no word speaks for can be among the best k only if it leads its group.
    by_word = asked.select("row_id", "group", F.explode("features").alias("feature")).join(evidence.filter(is_word), "feature")
    by_word = by_word.groupBy("row_id", "group", "id").agg(F.sum("weight").alias("words")).join(shared, ["group", "id"], "left")
    scored = by_word.select("row_id", "id", (F.col("words") + F.coalesce("shared", F.lit(0.0))).alias("score"))
    scored = scored.unionByName(asked.select("row_id", "group").join(leading, "group").select("row_id", "id", F.col("shared").alias("score")))
    scored = scored.groupBy("row_id", "id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("row_id").orderBy(F.col("score").desc(), F.col("id").asc())
    # row_number with a literal bound: Spark keeps only k rows per material before the shuffle.
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("row_id", F.col("rank").cast("int"), "id", "score")


# ---------------------------------------------------------------- near duplicates

SIGNATURE_SIZE = 64
BANDS = 16
SHINGLE = 5
_rng = np.random.RandomState(20240611)
# Random odd multipliers and offsets: h_i(x) = (a_i * x + b_i) mod 2**64, x a 64-bit shingle hash.
_A = (_rng.randint(0, 1 << 62, size=SIGNATURE_SIZE, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
_B = _rng.randint(0, 1 << 62, size=SIGNATURE_SIZE, dtype=np.int64).astype(np.uint64)


def minhash(text: str) -> list[int]:
    """MinHash signature of the character shingles of ``text`` (deterministic across workers)."""
    import xxhash

    if not text:
        return [0] * SIGNATURE_SIZE
    grams = {text[i : i + SHINGLE] for i in range(max(1, len(text) - SHINGLE + 1))}
    base = np.fromiter((xxhash.xxh64_intdigest(g) for g in grams), dtype=np.uint64, count=len(grams))
    with np.errstate(over="ignore"):
        hashed = np.outer(base, _A) + _B
    return (hashed.min(axis=0) >> np.uint64(1)).astype(np.int64).tolist()


def _signature_series(s: pd.Series) -> pd.Series:
    return pd.Series([minhash(t) for t in s], index=s.index, dtype=object)


_signature_udf = F.pandas_udf(_signature_series, T.ArrayType(T.LongType()))


def near_duplicates(materials: DataFrame, threshold: float = 0.8) -> DataFrame:
    """row_id, group_id (smallest row_id of the cluster), group_size (rows) and texts (distinct raw
    title+description contents) for every material whose text nearly equals a different one.

    Exact copies (byte-equal title and description) form one unit. Units are joined when their
    folded, whitespace-collapsed texts are equal, or when MinHash estimates their shingle
    similarity at ``threshold`` or more.
    """
    raw = F.sha2(F.to_json(F.array(F.col("resource_title"), F.col("description"))), 256)
    text = collapse_whitespace(F.col("_search_text"))
    rows = materials.select("row_id", raw.alias("raw"), text.alias("text")).withColumn("norm", F.sha2("text", 256))
    units = rows.groupBy("raw").agg(F.min("row_id").alias("unit"), F.first("norm").alias("norm"))
    texts = rows.groupBy("norm").agg(F.min("row_id").alias("doc"), F.first("text").alias("text"))
    signed = texts.select("doc", _signature_udf("text").alias("sig")).checkpoint(eager=True)
    per_band = SIGNATURE_SIZE // BANDS
    bands = signed.select(
        "doc",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(F.slice("sig", b * per_band + 1, per_band)))
        ).alias("band", "key"),
    )
    heads = bands.groupBy("band", "key").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = (
        bands.join(heads, ["band", "key"])
        .filter(F.col("doc") != F.col("head"))
        .select(F.col("doc").alias("x"), F.col("head").alias("y"))
        .distinct()
    )
    sig_x = signed.select(F.col("doc").alias("x"), F.col("sig").alias("sig_x"))
    sig_y = signed.select(F.col("doc").alias("y"), F.col("sig").alias("sig_y"))
    agree = F.aggregate(
        F.zip_with("sig_x", "sig_y", lambda u, v: F.when(u == v, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    verified = links.join(sig_x, "x").join(sig_y, "y").filter(agree >= F.lit(threshold * SIGNATURE_SIZE)).select("x", "y")
    # The smallest row of a normalized text is also the smallest row of its unit, so link ends are units.
    by_text = units.select(F.concat(F.lit("n:"), F.col("norm")).alias("row_id"), F.col("unit").cast("string").alias("id"))
    by_link = verified.select(
        F.concat_ws("-", F.lit("l"), F.col("x").cast("string"), F.col("y").cast("string")).alias("row_id"),
        F.explode(F.array(F.col("x").cast("string"), F.col("y").cast("string"))).alias("id"),
    )
    groups = components(by_text.unionByName(by_link)).filter(F.col("group_size") >= 2)
    unit_group = groups.select(F.col("id").cast("long").alias("unit"), F.col("group_id").alias("label"), F.col("group_size").alias("texts"))
    members = rows.join(units.select("raw", "unit"), "raw").join(unit_group, "unit")
    sized = members.groupBy("label").agg(F.min("row_id").alias("group_id"), F.count(F.lit(1)).cast("long").alias("group_size"))
    return members.join(sized, "label").select("row_id", "group_id", "group_size", F.col("texts").cast("long"))
