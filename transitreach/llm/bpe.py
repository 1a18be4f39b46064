"""Byte-pair encoding and decoding with a tokenizer's own vocabulary and merge ranks.

The symbols of all new words of a batch form one doubly linked list. A priority queue
hands out merge ranks, lowest first, each with the places where that pair was seen; places
whose symbols have changed since are stale and skipped. A merge only ever makes pairs of a
higher rank, so words don't disturb each other and one rank is merged everywhere at once.
Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from transitreach.llm.grouping import limit_batches
from transitreach.llm.word_codes import SLICE_BYTES, spaced_slices

#: Control characters at which str.split() cuts too, though they are not white space in Unicode.
_CONTROLS = "".join(map(chr, range(28, 32)))
#: Unicode's white space characters.
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE = regex.compile("[" + "".join(map(chr, _SPACES)) + "]+")
#: Runs of characters whose ids each Python worker remembers, beyond those of the text at hand.
REMEMBERED = 500_000
#: New runs that are merged together.
TOGETHER = 50_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def stretches(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stretches of an array, given by start and length, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of sorted places of equal symbols, those that merge when the leftmost of a run goes first."""
    chosen, taken = [], -1
    for place, following in zip(places.tolist(), after[places].tolist()):
        if place != taken:
            chosen.append(place)
            taken = following
    return np.array(chosen, np.int64)


class WordBpe:
    """Encoder and decoder for a tokenizers JSON file of a lower-casing BPE with word ends."""

    def __init__(self, description: str) -> None:
        parts = json.loads(description)
        model = parts["model"]
        ids, word_end = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right, self.merged = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).T
        pairs = self.left << 32 | self.right
        self.by_pair = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.by_pair]
        self.letters = np.array([ids[letter] for letter in byte_letters()])
        self.last_letters = np.array([ids[letter + word_end] for letter in byte_letters()])
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in (ids | self.added).items()}
        steps = parts["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split") + "|\n")
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.by_pair[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, none of which is empty, one after another, and how many each word has."""
        data = [w.encode() for w in words]
        ends = np.cumsum([len(d) for d in data])
        letters = np.frombuffer(b"".join(data), np.uint8)
        # The last place stands for "no neighbour" on either side; its symbol is in no pair.
        symbols = np.append(self.letters[letters], -1)
        symbols[ends - 1] = self.last_letters[letters[ends - 1]]
        none = len(letters)
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[ends - 1], after[none], before[np.append(0, ends[:-1])], before[none] = none, none, none, none

        seen: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def push(places: np.ndarray) -> None:
            ranks = self._ranks(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()] if len(ranks) else []
            for rank, low, high in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in seen:
                    seen[rank] = []
                    heappush(queue, rank)
                seen[rank].append(places[low:high])

        push(np.arange(none))
        while queue:
            rank = heappop(queue)
            places = np.concatenate(seen.pop(rank))
            left, right = self.left[rank], self.right[rank]
            places = places[(symbols[places] == left) & (symbols[after[places]] == right)]
            if left == right:
                places = _apart(np.unique(places), after)
            gone = after[places]
            symbols[places], symbols[gone] = self.merged[rank], -1
            after[places] = following = after[gone]
            before[following] = places
            before[none] = none
            previous = before[places]
            push(np.concatenate([places, previous[previous != none]]))
        left_over = symbols[:none] >= 0
        return symbols[:none][left_over], np.diff(np.cumsum(left_over)[ends - 1], prepend=0)

    def _pieces(self, text: str) -> list[str]:
        """Runs of characters without white space, and special tokens, as they stand."""
        pieces, low = [], 0
        for found in self.special.finditer(text):
            pieces += [*self._plain(text[low: found.start()]), found.group()]
            low = found.end()
        return pieces + self._plain(text[low:])

    @staticmethod
    def _plain(text: str) -> list[str]:
        """Runs of characters without white space in a text without special tokens."""
        return [p for p in _SPACE.split(text) if p] if any(c in text for c in _CONTROLS) else text.split()

    def _merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, which hold no white space or special token, and how many each piece has."""
        lines = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower()
        words = self.words.findall(lines + "\n") if pieces else []
        new = dict.fromkeys(words)
        new.pop("\n", None)
        ids, counts = self.merge(list(new)) if new else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        places = dict(zip(new, range(len(new)))) | {"\n": len(new)}
        each = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        lengths = np.append(counts, 0)[each]
        return (stretches(ids, np.append(0, np.cumsum(counts))[each], lengths),
                np.diff(np.cumsum(lengths)[each == len(new)], prepend=0))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers."""
        pieces = [self._pieces(t) for t in texts]
        new = list(set().union(*pieces) - self.added.keys())
        flat, counts = self._merged(new)
        packed, ends = flat.astype("<u4").tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        ids = {content: i.to_bytes(4, "little") for content, i in self.added.items()}
        ids |= {piece: packed[a:b] for piece, a, b in zip(new, ends, ends[1:])}
        return [b"".join([ids[p] for p in own]) for own in pieces]

    def _learn(self, codes: np.ndarray, runs: list[str]) -> None:
        """Remember the ids of new runs of characters; codes are sorted."""
        text = "\n".join(runs)
        if self.special.search(text) or len(text.split()) != len(runs) or any(c in text for c in _CONTROLS):
            packed = self.encode(runs)
            ids, lengths = np.frombuffer(b"".join(packed), "<u4"), np.array([len(p) // 4 for p in packed])
        else:
            ids, lengths = self._merged(runs)
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        between = np.searchsorted(self.codes, codes)
        self.codes, self.starts, self.lengths = (np.insert(old, between, more) for old, more in (
            (self.codes, codes), (self.starts, starts), (self.lengths, lengths)))
        self.pool = np.append(self.pool, ids.astype(np.uint32))

    def _remember(self, texts: pa.Array) -> None:
        """Have the ids of every run of characters in a column at hand."""
        if len(self.codes) > REMEMBERED or len(self.pool) > 8 * REMEMBERED:
            self.forget()
        waiting: dict[int, str] = {}
        for _, words in spaced_slices(texts):
            codes = words.codes()
            missing = np.flatnonzero(self.codes[np.searchsorted(self.codes, codes)] != codes)
            new, first = np.unique(codes[missing], return_index=True)
            text, first = words.data.tobytes(), missing[first]
            waiting |= {code: text[a:b].decode() for code, a, b in zip(
                new.tolist(), words.starts[first].tolist(), words.ends[first].tolist())}
            if len(waiting) > TOGETHER or len(text) > 2 * SLICE_BYTES:
                self._learn(*self._sorted(waiting))
                waiting = {}
        if waiting:
            self._learn(*self._sorted(waiting))

    @staticmethod
    def _sorted(waiting: dict[int, str]) -> tuple[np.ndarray, list[str]]:
        codes = np.fromiter(waiting, np.uint64, len(waiting))
        order, runs = np.argsort(codes), list(waiting.values())
        return codes[order], [runs[i] for i in order.tolist()]

    def forget(self) -> None:
        """Start with an empty memory; its one entry, for the highest code, keeps every search inside the arrays."""
        self.codes, self.pool = np.array([~np.uint64(0)]), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """As encode(), for a string column: about 1 MB of text at a time, however long each text is."""
        self._remember(texts)
        counts, ids = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)]
        for first, words in spaced_slices(texts):
            places = np.searchsorted(self.codes, words.codes())
            lengths = self.lengths[places]
            ids.append(stretches(self.pool, self.starts[places], lengths))
            counts[first: first + len(words.bounds) - 1] += np.diff(np.append(0, np.cumsum(lengths))[words.bounds])
        offsets = pa.array(np.append(0, np.cumsum(4 * counts)), pa.int64())
        packed = np.concatenate(ids).astype("<u4", copy=False)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets.buffers()[1], pa.py_buffer(packed)])

    def decode(self, packed: bytes) -> str:
        """The ids' vocabulary strings, one space between them, as for files that name no decoder."""
        return " ".join([self.strings[i] for i in np.frombuffer(packed, "<u4").tolist()])


def shared_bpe(spark: SparkSession, path: str | None = None, kind: type[WordBpe] = WordBpe) -> Broadcast:
    """The tokenizer file at ``path`` for use on executors; by default word_bpe_49k.json in the folder named by TOKENIZER_DIR."""
    limit_batches(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(kind(file.read()))


def word_bpe(spark: SparkSession, path: str | None = None):
    """(encode, decode) as column functions for a tokenizer file, as shared_bpe() finds it.

    encode turns text into packed little-endian unsigned 32-bit ids, as np.frombuffer(ids, "<u4") reads
    them; the strings of special tokens in a text become those tokens, and none are added. decode turns
    such ids into text. Null and empty texts have no ids, and no ids decode to an empty text.
    """
    shared = shared_bpe(spark, path)

    def encode(texts: pa.Array) -> pa.Array:
        return shared.value.encode_column(texts).cast(pa.binary())

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(i.as_py() or b"") for i in ids], pa.string())

    return F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "string")


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
