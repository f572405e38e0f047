"""SentencePiece encoding and decoding as shortest paths in a weighted transducer.

The transducer chains three parts: a normaliser that writes each space as a visible mark
and puts one before the text, one arc for each piece of the vocabulary, and arcs that
spell characters outside it as bytes. Composed with a text, its states are the positions in
the text; a path's weights add up and the smallest total wins (the tropical semiring). A
unigram vocabulary weighs pieces by their scores. In a vocabulary made by merging pairs,
two pieces may follow each other only if merging would have left them apart: any other pair
has infinite weight, which leaves exactly the path that merging ends with.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from schoolpulse.llm.rows import flat_map

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words in each of the two tables of encoded words that a worker keeps, judged pairs of pieces
#: (both about 160 bytes each), and the longest word kept.
CACHED_WORDS, CACHED_PAIRS, LONGEST_CACHED = 200_000, 1_000_000, 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, the ids of single bytes, and how pieces were made."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    by_merging: bool


def load(path: str | None = None) -> Vocabulary:
    """Read a model file, by default ``MODEL_FILE`` in the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = tuple((model.id_to_piece(i), i, model.get_score(i)) for i in plain)
    # Merged pieces are scored by the order in which they were made: 0, -1, -2, ...
    scores = [score for piece, _, score in pieces if len(piece) > 1]
    by_merging = all(float(score).is_integer() for score in scores)
    return Vocabulary(pieces, tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)), by_merging)


class RecentWords(dict):
    """What ``encode`` makes of words, kept for the words met last.

    A full table becomes the older one, from which words that come again are taken over; the
    rest go when the next is full.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int = CACHED_WORDS) -> None:
        super().__init__()
        self.encode, self.size = encode, size
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Transducer:
    """Encodes texts to piece ids and decodes them again."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces = {piece: (i, score) for piece, i, score in vocabulary.pieces}
        self.byte_ids = vocabulary.byte_ids
        self.longest = max(map(len, self.pieces), default=1)
        self.by_merging = vocabulary.by_merging
        self.reach: dict[str, int] = {}  # length of the longest piece by its first two characters
        for piece in self.pieces:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        # No piece goes on after a word's end, so the words between marks have paths of their own.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.pieces)
        self.ids = {piece: i for piece, i, _ in vocabulary.pieces}
        self.known: dict[int, bool] = {}  # what ``apart`` says of two pieces, by both ids in one number
        self.recent = RecentWords(lambda word: self.shortest_path(MARK + word))
        self.written = {i: piece.replace(MARK, " ").encode("utf-8", "surrogatepass") for piece, (i, _) in self.pieces.items()}
        self.written |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the letters of two pieces ends with just these two."""
        parts = [*left, *right]
        while len(parts) > 1:
            joined = [self.pieces.get(a + b, (0, -inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def _ids(self, word: str, ends: list[int]) -> bytes:
        """The ids of the arcs between positions; a stretch that is no piece goes by its bytes."""
        ids: list[int] = []
        start, pieces = 0, self.pieces
        for end in ends:
            if own := pieces.get(word[start:end]):
                ids.append(own[0])
            else:
                ids += [self.byte_ids[b] for b in word[start:end].encode("utf-8", "surrogatepass")]
            start = end
        return array("i", ids).tobytes()

    def _lightest(self, word: str) -> list[int]:
        """Ends of the pieces on the lightest path, weighing pieces by their scores."""
        weight, before = [0.0], [0]
        for end in range(1, len(word) + 1):
            # A character outside the vocabulary weighs more than any piece.
            best = (weight[end - 1] + 100.0, end - 1)
            for start in range(max(0, end - self.longest), end):
                if own := self.pieces.get(word[start:end]):
                    best = min(best, (weight[start] - own[1], start))
            weight.append(best[0])
            before.append(best[1])
        ends, end = [], len(word)
        while end:
            ends.append(end)
            end = before[end]
        return ends[::-1]

    def _only(self, word: str) -> bytes:
        """The ids on the only path of finite weight, for pieces made by merging.

        Each position has at most one finite path from the start, so a walk that takes the
        longest piece first and steps back at dead ends reaches no position twice.
        """
        size, known, reach, piece_id = len(word), self.known, self.reach, self.ids.get
        ends: list[int] = []
        ids: list[int] = []  # of the pieces that end there, -1 for a character outside the vocabulary
        at, last, end = 0, -1, min(size, reach.get(word[:2], 1))
        while at < size:
            while end > at:
                own = piece_id(word[at:end])
                if own is not None:
                    if last < 0:
                        break
                    pair = last << 32 | own
                    apart = known.get(pair)
                    if apart is None:
                        if len(known) >= CACHED_PAIRS:
                            known.clear()
                        apart = known[pair] = self.apart(word[ends[-2] if len(ends) > 1 else 0 : at], word[at:end])
                    if apart:
                        break
                elif end == at + 1:
                    own = -1
                    break
                end -= 1
            if end > at:
                ends.append(end)
                ids.append(own)
                at, last = end, own
                end = min(size, at + reach.get(word[at : at + 2], 1))
            else:
                end = ends.pop() - 1
                ids.pop()
                at, last = (ends[-1], ids[-1]) if ends else (0, -1)
        return self._ids(word, ends) if -1 in ids else array("i", ids).tobytes()

    def shortest_path(self, word: str) -> bytes:
        """The ids on the lightest path through ``word``, as 32-bit integers."""
        return self._only(word) if self.by_merging else self._ids(word, self._lightest(word))

    def words(self, text: str) -> list[str]:
        """The parts of a text with paths of their own, each without the mark it begins with."""
        if not self.by_word:
            return [text.replace(" ", MARK)]
        words = text.split(" ")
        if "" in words or MARK in text:  # marks in a row belong to the word after them
            words = [word[1:] for word in re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", MARK + text.replace(" ", MARK))]
        return words

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none if it is null or empty."""
        if not text:
            return np.zeros(0, np.int32)
        return np.frombuffer(b"".join(map(self.recent.__getitem__, self.words(text))), np.int32)

    def decode(self, ids) -> str:
        """The text of piece ids, without the space put before it."""
        return b"".join(map(self.written.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(1)
def transducer_of(vocabulary: Vocabulary) -> Transducer:
    """One transducer for all tasks of a worker, so that they share the words it has encoded."""
    return Transducer(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, restored) for each document.

    ``ids`` are the piece ids of the whole text; ``restored`` tells whether decoding them
    gives the text again (false only if the text itself contains the mark for spaces).
    Null and empty texts have no ids and count as restored; repeated rows are encoded
    alike; other columns are ignored.
    """

    def prepare():
        transducer = transducer_of(vocabulary)

        def encoded(key, value):
            ids = transducer.encode(value)
            return [(key, ids, transducer.decode(ids.tolist()) == (value or ""))]

        return encoded

    return flat_map(docs.select(doc_id, text), prepare, "doc_id long, ids array<int>, restored boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(doc_id, text) for each row of piece ids; null or empty ids give an empty text."""

    def prepare():
        transducer = transducer_of(vocabulary)
        return lambda key, own: [(key, transducer.decode(own or []))]

    return flat_map(encoded.select(doc_id, ids), prepare, "doc_id long, text string")
