"""'Did you mean' for searches that find nothing: the closest wording that the catalog contains.

Candidates are as many words in a row as the search has. Comparing each with every search would be a cross
join, so both are looked up by shared pieces: a candidate is cut into about a third as many pieces as it
has characters, which is more than the changes allowed, so at least one piece stays whole and stands in
the search at most that many places away. Candidates give a few pieces each, and the far fewer searches
all substrings that could match one; pairs that meet are compared by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurikat.plans.batch_search import queries_found

WORD = r"[\p{L}\p{N}]+"
CHANGES_PER_CHARACTER = 4  # one change for so many characters


def _pieces(length: Column) -> Column:
    return F.floor(length / 3).cast("int") + 1


def _start(piece: Column, length: Column) -> Column:
    return F.floor(piece * length / _pieces(length)).cast("int")


def _key(length: Column, piece: Column, text: Column) -> Column:
    return F.concat_ws(":", length.cast("string"), piece.cast("string"), text)


def wordings(materials: DataFrame, words: list[int]) -> DataFrame:
    """(n_words, wording, materials): runs of ``words`` words, one blank between them, in search texts."""
    runs = F.transform(F.regexp_extract_all("_search_text", F.lit(f"{WORD}(?: {WORD})*"), F.lit(0)), lambda r: F.split(r, " "))

    def of_size(n: int) -> Column:
        every = F.flatten(F.transform(
            F.filter(runs, lambda r: F.size(r) >= n),
            lambda r: F.transform(F.sequence(F.lit(1), F.size(r) - (n - 1)), lambda i: F.array_join(F.slice(r, i, n), " ")),
        ))
        return F.transform(F.array_distinct(every), lambda w: F.struct(F.lit(n).alias("n_words"), w.alias("wording")))

    found = materials.select(F.explode(F.concat(*map(of_size, words))).alias("w")).select("w.*")
    return found.groupBy("n_words", "wording").agg(F.count(F.lit(1)).alias("materials"))


def _close(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs of searches and candidates that share a piece."""
    size = F.char_length("wording")
    cut = F.transform(
        F.sequence(F.lit(0), _pieces(size) - 1),
        lambda i: _key(size, i, F.substring(F.col("wording"), _start(i, size) + 1, _start(i + 1, size) - _start(i, size))),
    )
    length = F.char_length("query_norm")

    def looked_up(m: Column) -> Column:
        def piece(i: Column) -> Column:
            first, wide = _start(i, m), _start(i + 1, m) - _start(i, m)
            places = F.sequence(F.greatest(F.lit(0), first - F.col("most")), F.greatest(F.lit(0), F.least(length - wide, first + F.col("most"))))
            return F.transform(places, lambda p: _key(m, i, F.substring(F.col("query_norm"), p + 1, wide)))

        return F.flatten(F.transform(F.sequence(F.lit(0), _pieces(m) - 1), piece))

    lengths = F.sequence(F.greatest(F.lit(1), length - F.col("most")), length + F.col("most"))
    wanted = searches.select("query_norm", "n_words", "most", F.explode(F.array_distinct(F.flatten(F.transform(lengths, looked_up)))).alias("piece"))
    offered = candidates.select("*", F.explode(cut).alias("piece"))
    return offered.join(wanted, ["n_words", "piece"]).select("query_norm", "most", "wording", "materials").distinct()


def query_corrections(requests: DataFrame, materials: DataFrame) -> DataFrame:
    """query_norm, requests, suggestion and distance for every searched text that no material contains.

    ``requests`` are normalized ones. The suggestion has the fewest single characters to change, at most
    one in four; of equally close ones it is the wording of most materials. Without one, both are null.
    """
    asked = requests.filter("query_norm != ''").groupBy("query_norm").agg(F.count(F.lit(1)).alias("requests"))
    missing = asked.join(queries_found(materials, asked), "query_norm", "left_anti").select(
        "query_norm", "requests", F.size(F.regexp_extract_all("query_norm", F.lit(WORD), F.lit(0))).alias("n_words"),
        F.floor(F.char_length("query_norm") / CHANGES_PER_CHARACTER).cast("int").alias("most"),
    ).checkpoint(eager=True)
    searches = missing.filter("n_words > 0 AND most > 0")
    sizes = [r.n_words for r in searches.select("n_words").distinct().collect()]
    best = F.min(F.struct("distance", -F.col("materials"), "wording")).alias("best")
    pairs = _close(searches, wordings(materials, sizes or [1])).withColumn("distance", F.levenshtein("query_norm", "wording"))
    suggested = pairs.filter("distance <= most").groupBy("query_norm").agg(best)
    return missing.join(suggested, "query_norm", "left").select(
        "query_norm", "requests", F.col("best.wording").alias("suggestion"), F.col("best.distance").alias("distance")
    )
