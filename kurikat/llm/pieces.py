"""SentencePiece encoding and decoding with forward states shared between words.

Texts are cut into marked words (letters, or other characters, with the blanks before them); no piece
reaches across them.
The distinct words of a batch are sorted, which puts them in the order of a depth-first walk through
their trie: a word keeps the forward states of the prefix it shares with the one before it, and only
its own remaining characters are worked out. Most words of natural text are variations of others, so
most states are reused, and every occurrence of a word costs one lookup.

For unigram vocabularies the forward state of a prefix is the best sum of piece scores (Viterbi). For
merge (BPE) vocabularies it is the last piece of the prefix's own encoding: an encoding stays valid
when cut at a piece, and a sequence is valid when all neighbours are, so exactly one last piece fits,
and the result equals merging pairs in order of score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kurikat.llm.batches import Numbering, spell_out

MARK = "▁"
NEVER = float("-inf")
# Texts are cut into words so many at a time, and encoded words forgotten beyond this number, which
# bounds a task's memory.
CHUNK_ROWS = 1000
CACHED_WORDS = 500_000
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
WORDS = re.compile(f"{MARK}*[{LATIN}]+|{MARK}*[^{LATIN}{MARK}\n]+|{MARK}+|\n")


class PieceEncoder:
    """Encodes and decodes with a vocabulary of pieces.

    ``scores`` maps each ordinary piece to (id, score), ``byte_ids`` holds the ids of the 256 byte
    pieces, which stand for characters without a piece. ``merges`` tells merge vocabularies from
    unigram ones. No piece may hold a line feed, a mark behind another character, or Latin letters
    beside characters of another kind (vocabularies split by script have none).
    """

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool) -> None:
        self.scores, self.byte_ids, self.merges = scores, byte_ids, merges
        # Beginnings of pieces: a start from which no piece can follow any more is given up.
        self.beginnings = {p[:n] for p in scores for n in range(1, len(p) + 1)}
        self.score = {p: s for p, (_, s) in scores.items()}.get
        self.fits: dict[tuple[str, str], bool] = {}
        worst = min((s for _, s in scores.values()), default=0.0)
        self.unknown = worst - 10.0
        spelled = {i: p.replace(MARK, " ").encode() for p, (i, _) in scores.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        in_order = [spelled.get(i, b"") for i in range(max(spelled, default=-1) + 1)]
        self.spelled = np.frombuffer(b"".join(in_order), np.uint8)
        self.spelled_at = np.cumsum([0, *map(len, in_order)])
        self.forget()

    @classmethod
    def load(cls, model_file: str, merges: bool = True) -> PieceEncoder:
        """Reads a SentencePiece model that marks blanks, adds one in front and leaves texts as they are."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = {i for i in range(model.get_piece_size()) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.get_piece_size()) if i not in special}
        return cls(scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], merges)

    def merged(self, text: str) -> list[str]:
        """Plain pair merging, highest score first; used for two pieces at a time."""
        parts, score = list(text), self.score
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (top := max(pairs)) > NEVER:
            i = pairs.index(top)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _fit(self, before: str, piece: str) -> bool:
        fit = self.fits[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fit

    def segment(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted ``words``."""
        scores, beginnings, fits = self.scores, self.beginnings, self.fits
        last: list[str] = [""]  # forward states: the last piece of every prefix,
        best: list[float] = [0.0]  # its score,
        starts: list[list[int]] = [[]]  # and where pieces that reach beyond it may start
        previous = ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], best[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                char = word[end - 1]
                alive = [s for s in starts[-1] if word[s:end] in beginnings]
                alive.append(end - 1)
                if self.merges:
                    for start in alive:
                        piece = word[start:end]
                        if piece in scores or piece == char:
                            fit = fits.get((last[start], piece))
                            if self._fit(last[start], piece) if fit is None else fit:
                                last.append(piece)
                                break
                else:
                    options = [(best[s] + scores[word[s:end]][1], end - s) for s in alive if word[s:end] in scores]
                    top, length = max(options if char in scores else [*options, (best[end - 1] + self.unknown, 1)])
                    best.append(top)
                    last.append(word[end - length : end])
                starts.append(alive)
            previous = word
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield pieces[::-1]

    def ids(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for piece in pieces:
            if piece in self.scores:
                out.append(self.scores[piece][0])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        if len(self.number) > CACHED_WORDS:
            self.forget()
        known = len(self.number)
        cut = [self.number.of(WORDS.findall(MARK + t.replace(" ", MARK)) if t else []) for t in texts]
        new = list(islice(self.number, known, None))
        in_order = sorted(new)
        encoded = dict(zip(in_order, map(self.ids, self.segment(in_order))))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded[w] for w in new), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(encoded[w]) for w in new], dtype=np.int64)])
        return [spell_out(self.flat, self.starts, words) for words in cut]

    def forget(self) -> None:
        self.number = Numbering()
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of piece ids, with the blank that encoding adds in front."""
        known = ids[(ids >= 0) & (ids < len(self.spelled_at) - 1)]
        return spell_out(self.spelled, self.spelled_at, known).tobytes()


def encode(text: Column | str, encoder: PieceEncoder) -> Column:
    """The piece ids of a text column; null and empty texts have none."""

    def run(texts: pa.Array) -> pa.Array:
        out: list[np.ndarray] = []
        for start in range(0, len(texts), CHUNK_ROWS):
            out += encoder.encode([t or "" for t in texts.slice(start, CHUNK_ROWS).to_pylist()])
        offsets = np.cumsum([0, *map(len, out)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *out])))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, encoder: PieceEncoder) -> Column:
    """The text of a column of piece ids. A mark in the text itself comes back as a blank; ids
    without a piece are passed over; a null list is an empty text."""
    def run(lists: pa.Array) -> pa.Array:
        texts = (encoder.decode(x.values.to_numpy()) if x.is_valid else b"" for x in lists)
        return pa.array([t[1:].decode("utf-8", "replace") for t in texts], pa.string())

    return F.arrow_udf(run, "string")(ids)
