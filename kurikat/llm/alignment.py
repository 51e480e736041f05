"""Aligning two tokenizers on the same texts: which tokens end at the same byte.

The spans that both libraries report are coarse cuts: the byte-level tokenizer counts characters, and
gives tokens that share a character the same span; SentencePiece gives the byte pieces of a character no
width except the last. Between two sure cuts the tokens' own bytes, decoded, place the ends exactly.

Neither tokenizer joins a blank to what is before it, nor a comma to letters, so texts are cut there and
each distinct word, with the blanks before it, is aligned once per task.

A link's count is looked up in one list of id pairs. Of two tokens that end together the shorter is the
end of the longer, so there are never more pairs than the bytes of both vocabularies' entries (under a
million for usual ones), whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.llm.batches import Numbering, as_bytes, spell_out
from kurikat.llm.tokens import BYTE_ALPHABET

MARK = "▁"
# White space as Unicode defines it, which is what the byte-level split pattern goes by.
WHITE = r"\t-\r \x85\xa0  -     　"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Latin letters with the blanks before them, up to a blank or common punctuation; else all up to the next
# blank, since other white space may belong to a piece with what is before it.
WORDS = re.compile(f" *[{LATIN}]+(?![^ .,;:!?])|[{WHITE}]*[^{WHITE}]+(?:(?! )[{WHITE}]+[^{WHITE}]*)*|[{WHITE}]+")
ACROSS = re.compile(f"[^{MARK}]{MARK}|[{LATIN}][.,;:!?]")
FIRST = " a"  # stands before words that are encoded together, since a text's start is special
LOT_WORDS = 2000
CHUNK_ROWS = 500
CACHED_WORDS = 150_000


def token_ends(coarse: np.ndarray, sure: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends in bytes: at its ``coarse`` end if that is ``sure``, else as many bytes behind
    the last sure end as the decoded tokens since then take up."""
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(sure, np.arange(len(sure)), -1))
    known = last >= 0
    return np.where(known, coarse[last] - total[last], 0) + total


class Aligner:
    """Encodes words with both tokenizers and keeps how their tokens line up."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {chr(BYTE_ALPHABET.get(b, b)): b for b in range(256)}
        entries = sorted((i, t) for t, i in self.a.get_vocab().items())
        self.a_bytes = dict((i, bytes(byte_of.get(c, 0) for c in t)) for i, t in entries)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.whole = any(map(ACROSS.search, pieces))  # then words can't be told apart
        self.width = len(pieces)
        self.names = np.array([f"{i}," for i in range(max(len(pieces), *self.a_bytes) + 1)], object)
        self.last_a, self.last_b = (np.array([n[:-1] + end for n in self.names], object) for end in "|;")
        self.forget()

    def forget(self) -> None:
        self.number = Numbering()
        self.groups: list[str | None] = []  # null where the tokens don't spell the word
        self.sizes = np.zeros((0, 2), np.int64)
        self.links = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def _a_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Ids, ends in bytes and decoded bytes of a text."""
        found = self.a.encode(text, add_special_tokens=False)
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        at = np.cumsum(np.r_[0, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)])
        ids, spans = found.ids, np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        spelled = [self.a_bytes[i] for i in ids]
        sure = spans[:, 1] <= np.append(spans[1:, 0], len(points))
        return np.array(ids), token_ends(at[spans[:, 1]], sure, np.fromiter(map(len, spelled), np.int64)), b"".join(spelled)

    def _b_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        ids = [p.id for p in pieces]
        ends = np.fromiter((p.end for p in pieces), np.int64, len(ids))
        spelled = [self.b_bytes[i] for i in ids]
        sure = ends > np.append(0, ends[:-1])
        return np.array(ids), token_ends(ends + 1, sure, np.fromiter(map(len, spelled), np.int64)), b"".join(spelled)

    def _align(self, lots: list[list[str]]) -> Iterator[tuple[str | None, int, int, list[int]]]:
        """(groups, number of either's tokens, links) of every word."""
        for words in lots:
            text = FIRST + "".join(words)
            (a, a_ends, a_text), (b, b_ends, b_text), data = self._a_tokens(text), self._b_tokens(text), text.encode()
            if a_text != data or b_text != data:
                if len(words) == 1:
                    yield None, 0, 0, []
                else:
                    yield from self._align([[w] for w in words])
                continue
            cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
            a_cuts, b_cuts = (np.searchsorted(ends, cuts, "right") for ends in (a_ends, b_ends))
            links = (a[a_cuts - 1] * self.width + b[b_cuts - 1]).tolist()
            # In each group A's tokens come first, then B's.
            spelled = np.empty(len(a) + len(b), object)
            spelled[np.arange(len(a)) + np.append(0, b_cuts)[np.searchsorted(cuts, a_ends)]] = self.names[a]
            spelled[np.arange(len(b)) + a_cuts[np.searchsorted(cuts, b_ends)]] = self.names[b]
            spelled[a_cuts + np.append(0, b_cuts[:-1]) - 1] = self.last_a[a[a_cuts - 1]]
            spelled[a_cuts + b_cuts - 1] = self.last_b[b[b_cuts - 1]]
            ends = len(FIRST) + np.cumsum([0, *(len(w.encode()) for w in words)])
            at = np.searchsorted(cuts, ends, "right")
            n_a, n_b = np.append(0, a_cuts)[at].tolist(), np.append(0, b_cuts)[at].tolist()
            names, at = spelled.tolist(), at.tolist()
            for i, j, a0, a1, b0, b1 in zip(at, at[1:], n_a, n_a[1:], n_b, n_b[1:]):
                yield "".join(names[a0 + b0 : a1 + b1]), a1 - a0, b1 - b0, links[i:j]

    def learn(self, words: list[str]) -> None:
        # A word without a blank in front goes behind a plain one, one with a blank at its end by itself.
        row = list(chain.from_iterable([w] if w[0] == " " else [FIRST, w] for w in words if w[-1] != " "))
        apart = [w for w in words if w[-1] == " "]
        lots = [row[i : i + LOT_WORDS] for i in range(0, len(row), LOT_WORDS)] + [[w] for w in apart]
        found = dict(zip([*row, *apart], self._align(lots)))
        rows = [found[w] for w in words]
        self.groups += [r[0] for r in rows]
        self.sizes = np.concatenate([self.sizes, np.array([r[1:3] for r in rows], np.int64).reshape(-1, 2)])
        self.links = np.concatenate([self.links, np.fromiter(chain.from_iterable(r[3] for r in rows), np.int64)])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(r[3]) for r in rows], dtype=np.int64))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """(tokens of either, groups, links) of every text."""
        if len(self.number) > CACHED_WORDS:
            self.forget()
        known = len(self.number)
        cut = [self.number.of(([" " + t] if self.whole else WORDS.findall(" " + t)) if t else []) for t in texts]
        self.learn(list(islice(self.number, known, None)))
        for words in cut:
            groups = [self.groups[w] for w in words.tolist()]
            if None in groups:
                words, groups = words[:0], []
            n_a, n_b = self.sizes[words].sum(axis=0).tolist()
            yield n_a, n_b, "".join(groups)[:-1], spell_out(self.links, self.starts, words)


def align(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_a and n_b (tokens of either tokenizer), groups and links for every row of ``docs``.

    A text, with a blank before it, is encoded by a byte-level tokenizer (A) and a SentencePiece model (B).
    ``groups`` spells the ids between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``; ``links``
    holds the last ids of each group as 64-bit numbers, A's times B's vocabulary size plus B's. Texts
    that are null, empty or not spelled in full by both have no tokens. Repeated rows each get a row;
    other columns are ignored, and an empty table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer, model)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                b = batch.slice(start, CHUNK_ROWS)
                n_a, n_b, groups, links = zip(*aligner.align([t or "" for t in b.column(1).to_pylist()]))
                columns = [b.column(0), pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array([x.astype("<i8").tobytes() for x in links], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, groups string, links binary"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n): how often each pair of ids is linked in the whole corpus."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for b in batches:
            for start in range(0, b.num_rows, CHUNK_ROWS):
                own, n = np.unique(np.frombuffer(b"".join(as_bytes(b.column(0).slice(start, CHUNK_ROWS))), "<i8"), return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
                totals = np.bincount(at, np.concatenate([totals, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals)], ["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, counts: DataFrame, model_file: str) -> DataFrame:
    """``aligned`` with n_links, n_best (links that are their B id's commonest, ties included) and
    count_sum (their counts added up)."""
    import sentencepiece

    width = sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size()
    table = counts.toArrow()  # of bounded size, see above
    order = np.argsort(table.column("link").to_numpy())
    pairs, n = table.column("link").to_numpy()[order], table.column("n").to_numpy()[order]
    most = np.zeros(width, np.int64)
    np.maximum.at(most, pairs % width, n)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == most[pairs % width]))

    def weigh(links: pa.Array) -> pa.Array:
        pairs, n, best = known.value
        rows = []
        for own in as_bytes(links):
            at = np.searchsorted(pairs, np.frombuffer(own, "<i8"))
            rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["n_links", "n_best", "count_sum"])

    weighed = F.arrow_udf(weigh, "n_links long, n_best long, count_sum long")("links")
    return aligned.withColumn("weighed", weighed).select(*aligned.columns, "weighed.*")
