"""Word-piece token counts in one pass over the characters, without building the pieces.

The vocabulary is a trie. Where no edge goes on, a failure link leads to the state
that is reached after the longest matching pieces are taken off, and the number of
those pieces is stored with the link (Song et al., "Fast WordPiece Tokenization", 2021).
Every character is read once and every link taken at most once per character.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from transitreach.llm.grouping import limit_batches

#: Counted pieces of text that each Python worker remembers, and the longest such piece.
REMEMBERED, LONGEST = 300_000, 64
#: A run of letters, marks, digits and underscores, or any other single character.
WORDS = regex.compile(r"\w+|[^\w\s]")
CONTINUED = "##"
_START, _INNER = 0, 1


class PieceCounter:
    """Counts the greedy longest-match pieces of words; pieces inside a word start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        final = set()
        for piece in vocabulary:
            inner = piece.startswith(CONTINUED) and len(piece) > len(CONTINUED)
            state = _INNER if inner else _START
            for letter in piece[len(CONTINUED):] if inner else piece:
                if letter not in self.edges[state]:
                    self.edges[state][letter] = len(self.edges)
                    self.edges.append({})
                state = self.edges[state][letter]
            final.add(state)
        self.links: list[int | None] = [None] * len(self.edges)
        self.taken = [0] * len(self.edges)
        waiting = deque([_START, _INNER])
        while waiting:
            above = waiting.popleft()
            for letter, state in self.edges[above].items():
                waiting.append(state)
                if state in final:
                    self.links[state], self.taken[state] = _INNER, 1
                    continue
                link, taken = self.links[above], self.taken[above]
                while link is not None and letter not in self.edges[link]:
                    taken += self.taken[link]
                    link = self.links[link]
                if link is not None:
                    self.links[state], self.taken[state] = self.edges[link][letter], taken
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of one word; 1, for the unknown token, where the vocabulary can't spell it."""
        state, count = _START, 0
        for letter in word:
            while letter not in self.edges[state]:
                if self.links[state] is None:
                    return 1
                count += self.taken[state]
                state = self.links[state]
            state = self.edges[state][letter]
        while state != _INNER:
            if self.links[state] is None:
                return 1
            count += self.taken[state]
            state = self.links[state]
        return count

    def _piece(self, piece: str) -> int:
        count = sum(map(self.word, WORDS.findall(piece)))
        if len(piece) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = count
        return count

    def text(self, text: str) -> int:
        known = self.known
        return sum([known[p] if p in known else self._piece(p) for p in text.split()])


def pieces_of_model(path: str | None = None) -> list[str]:
    """Vocabulary of a sentencepiece file with word starts unmarked and other pieces after ``##``.

    ``path`` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR. Control and byte
    entries are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    entries = [model.id_to_piece(i) for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [e[1:] if e.startswith("▁") else CONTINUED + e for e in entries if e.strip("▁")]


def token_lengths(spark: SparkSession, vocabulary: list[str]):
    """A column function that gives the number of word pieces in a text; null and empty texts have 0."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(PieceCounter(vocabulary))

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([shared.value.text(t.as_py() or "") for t in texts], np.int64))

    return F.arrow_udf(count, "long")


def length_band(tokens: Column, width: int = 512) -> Column:
    """Lower end of the band of ``width`` tokens that a length falls in, for planning batches."""
    return (F.floor(tokens / width) * width).cast("long")
