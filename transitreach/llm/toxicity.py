"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is in one of two states, clean or toxic. Features of a word are its code and the
codes of its first 4 to 6 bytes, so inflected forms share what their stem has taught. Exact
forward and backward messages give each word's marginal chance of being toxic; words above a
floor add up to the score of the document, and runs of likely words are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.grouping import limit_batches
from transitreach.llm.word_codes import ALPHANUMERIC, Words, mix, word_slices

#: Bytes of a word's beginning that make a feature each; None is the whole word.
PREFIXES = (4, 5, 6, None)
_SLOT_BITS = 20
#: Log-odds of a word about which training has taught nothing: clean unless something speaks against it.
UNKNOWN = -6.0
#: Marginals below the floor add nothing to a score, so long clean texts don't drift up.
FLOOR, SPAN = 0.05, 0.5
#: Labelled texts of each kind that training uses.
MOST_TEXTS = 4_000
#: Words that one chain step handles for many stretches of text together.
_STRETCH = 64

RESULT = "score double, spans array<struct<start: int, end: int, chance: double>>"


def features(words: Words) -> np.ndarray:
    """One 64-bit feature code per word and prefix length; different lengths never share a code."""
    return np.stack([(words.codes(p) if p else words.codes()) ^ np.uint64((p or 0) * 0x9E3779B97F4A7C15 % (1 << 64))
                     for p in PREFIXES], 1)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of state 1 at each place of a chain, and expected moves between the two states.

    odds: weight of state 1 against state 0 at each place. first: places where a new text starts,
    which the place before doesn't influence. moves: 2 x 2 weights of a step from one state to another.
    The chain is cut into stretches that are multiplied up side by side, then linked.
    """
    count = len(odds)
    if not count:
        return np.zeros(0), np.zeros((2, 2))
    wide = -(-count // _STRETCH)
    steps = np.empty((wide * _STRETCH, 2, 2))
    steps[:count] = np.where(first[:, None, None], 0.5, moves)
    steps[:count, :, 1] *= odds[:, None]
    steps[:count] /= steps[:count].sum((1, 2), keepdims=True)
    steps[count:] = np.eye(2)
    steps = np.ascontiguousarray(steps.reshape(wide, _STRETCH, 2, 2).transpose(1, 2, 3, 0))
    whole = np.repeat(np.eye(2)[:, :, None], wide, 2)
    for a in steps:
        whole = np.stack([whole[i, 0] * a[0] + whole[i, 1] * a[1] for i in (0, 1)])
        whole /= whole.sum((0, 1))
    ahead, behind = np.full((2, wide), 0.5), np.full((2, wide), 0.5)
    w = whole.transpose(2, 0, 1).tolist()
    x, y = 0.5, 0.5
    for k in range(wide):
        ahead[:, k] = x, y
        x, y = x * w[k][0][0] + y * w[k][1][0], x * w[k][0][1] + y * w[k][1][1]
        x, y = x / (x + y), y / (x + y)
    x, y = 0.5, 0.5
    for k in range(wide - 1, -1, -1):
        behind[:, k] = x, y
        x, y = w[k][0][0] * x + w[k][0][1] * y, w[k][1][0] * x + w[k][1][1] * y
        x, y = x / (x + y), y / (x + y)
    before, after = np.empty((_STRETCH, 2, wide)), np.empty((_STRETCH, 2, wide))
    for t in range(_STRETCH):
        before[t] = ahead
        ahead = ahead[0] * steps[t, 0] + ahead[1] * steps[t, 1]
        ahead /= ahead.sum(0)
    for t in range(_STRETCH - 1, -1, -1):
        after[t] = behind
        behind = steps[t, :, 0] * behind[0] + steps[t, :, 1] * behind[1]
        behind /= behind.sum(0)
    joint = before[:, :, None] * steps * after[:, None]
    joint /= joint.sum((1, 2), keepdims=True)
    joint = joint.transpose(3, 0, 1, 2).reshape(-1, 2, 2)[:count]
    return joint[:, :, 1].sum(1), joint[~first].sum(0)


@dataclass(frozen=True)
class Tagger:
    """Fitted weights: one per feature slot, and those of moves between the states."""

    weights: np.ndarray
    moves: np.ndarray

    def odds(self, codes: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(UNKNOWN + self.weights[_slots(codes)].sum(1), -30, 30))

    def tag(self, texts: pa.Array) -> pa.Array:
        """Score and spans of each text; a span is in characters, its end not included."""
        scores, spans = [], []
        for _, _, words in word_slices(texts, ALPHANUMERIC):
            bounds = words.bounds
            first = np.zeros(len(words.starts), bool)
            first[bounds[:-1][np.diff(bounds) > 0]] = True
            chance = marginals(self.odds(features(words)), first, self.moves)[0]
            clean = np.append(0.0, np.cumsum(np.log1p(-np.clip(np.where(chance >= FLOOR, chance, 0), 0, 1 - 1e-12))))
            scores += (1 - np.exp(clean[bounds[1:]] - clean[bounds[:-1]])).clip(0, 1).tolist()
            own: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
            likely = np.flatnonzero(chance >= SPAN)
            text = np.searchsorted(bounds, likely, "right") - 1
            starts = words.characters(words.texts[text], words.starts[likely]).tolist()
            ends = words.characters(words.texts[text], words.ends[likely]).tolist()
            for i, (word, t, start, end) in enumerate(zip(likely.tolist(), text.tolist(), starts, ends)):
                if i and likely[i - 1] == word - 1 and text[i - 1] == t:
                    own[t][-1] |= {"end": end, "chance": max(own[t][-1]["chance"], float(chance[word]))}
                else:
                    own[t].append({"start": start, "end": end, "chance": float(chance[word])})
            spans += own
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])))], ["score", "spans"])


def fit_tagger(codes: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 60,
               penalty: float = 1e-5) -> Tagger:
    """Maximise the likelihood of labelled words by adaptive gradient steps.

    codes: feature codes of each word; first: where a text starts; labels: 1 for a toxic word.
    """
    slots = _slots(codes)
    weights, moves = np.zeros(1 << _SLOT_BITS), np.zeros((2, 2))
    seen = np.full(len(weights), 1e-8)
    followed = ~first[1:]
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[:-1][followed], labels[1:][followed]), 1)
    for _ in range(rounds):
        tagger = Tagger(weights, np.exp(moves))
        chance, expected = marginals(tagger.odds(codes), first, tagger.moves)
        wrong = labels - chance
        gradient = np.bincount(slots.ravel(), np.repeat(wrong, slots.shape[1]), len(weights)) - penalty * weights
        seen += gradient ** 2
        weights = weights + 0.5 * gradient / np.sqrt(seen)
        moves = (moves + 0.2 * (observed - expected) / (observed.sum(1, keepdims=True) + 1)).clip(-3, 3)
    return Tagger(weights.astype(np.float32), np.exp(moves))


def _training_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct feature of each text, with its label."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for low, _, words in word_slices(batch.column("text"), ALPHANUMERIC):
            codes = features(words)
            for t, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                found = np.unique(codes[a:b]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), labels[low + t], np.int64)),
                     pa.array(np.full(len(found), batch.column("key")[low + t].as_py(), np.int64))],
                    ["code", "label", "key"])


def _holding(words: Words, codes: np.ndarray, cues: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text, and whether it holds a cue in a toxic text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return text, np.isin(codes.view(np.int64), cues).any(1) & (labels[text] == 1)


def _toxic_features(cues: np.ndarray):
    """Every distinct feature of words that hold a cue."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for low, high, words in word_slices(batch.column("text"), ALPHANUMERIC):
                codes = features(words)
                toxic = _holding(words, codes, cues, labels[low:high])[1]
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(codes[toxic]).view(np.int64))], ["code"])
    return run


def _contexts(cues: np.ndarray, alike: np.ndarray, around: int):
    """Words to train on, as rows of feature codes.

    They are the words near a cue, some stretches from anywhere in each text, and every different clean
    word that shares a feature with a toxic one.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for low, high, words in word_slices(batch.column("text"), ALPHANUMERIC):
                codes = features(words)
                text, toxic = _holding(words, codes, cues, labels[low:high])
                if not len(text):
                    continue
                near = np.convolve(toxic, np.ones(2 * around + 1), "same")[: len(toxic)] > 0
                place = np.arange(len(text)) - words.bounds[text]
                stretches = -(-np.diff(words.bounds)[text] // around)
                drawn = mix(codes[np.arange(len(text)) - place % around, -1] + (place // around).astype(np.uint64))
                like = np.flatnonzero(np.isin(codes.view(np.int64), alike).any(1))
                once = np.unique(np.stack([text[like], codes[like, -1].view(np.int64)]), axis=1, return_index=True)[1]
                chosen = near | (drawn % stretches.astype(np.uint64) < 4)
                chosen[like[once]] = True
                kept = np.flatnonzero(chosen)
                new = np.ones(len(kept), bool)
                new[1:] = (np.diff(kept) > 1) | (np.diff(text[kept]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([codes[kept].tobytes()], pa.binary()), pa.array([new.tobytes()], pa.binary()),
                     pa.array([toxic[kept].tobytes()], pa.binary())], ["codes", "first", "toxic"])
    return run


def _explaining(pairs: np.ndarray, least: int) -> list[int]:
    """Fewest cues, greedily, so that each explains ``least`` or more texts that none before it does."""
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    codes, starts = np.unique(pairs[order, 0], return_index=True)
    texts = {int(c): set(t.tolist()) for c, t in zip(codes, np.split(pairs[order, 1], starts[1:]))}
    chosen: list[int] = []
    while texts:
        best = max(texts, key=lambda c: (len(texts[c]), c))
        covered = texts.pop(best)
        if len(covered) < least:
            break
        chosen.append(best)
        texts = {c: left for c, t in texts.items() if len(left := t - covered) >= least}
    return chosen


def learn_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                   most_texts: int = MOST_TEXTS, least_texts: int = 3, around: int = 8) -> Tagger:
    """Fit a tagger on texts that carry one label each (1: holds something toxic, 0: does not).

    Words get their labels first: a feature is a cue if it is at least 50 times as frequent among
    toxic texts and explains ``least_texts`` of them that no stronger cue does. The field is then
    trained on the words around cues, on stretches from all over the texts, and on clean words that begin
    like toxic ones. About ``most_texts`` texts
    of each label are used, chosen by a hash of the text; rows without a label or a text teach
    nothing. Without toxic texts every score is near 0.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")) \
        .filter("text is not null and label in (0, 1)")
    counts = dict(rows.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, most_texts / max(1, counts.get(1, 0))).otherwise(
        most_texts / max(1, counts.get(0, 0)))
    sample = rows.withColumn("key", F.xxhash64("text")).filter(F.pmod("key", F.lit(1_000_003)) < share * 1_000_003)
    found = sample.mapInArrow(_training_words, "code long, label long, key long")
    rates = found.groupBy("code").agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
    cues = rates.filter((F.col("bad") >= least_texts) & (F.col("bad") >= 50 * (F.col("all") - F.col("bad"))))
    pairs = found.filter("label = 1").join(cues, "code").select("code", "key").distinct().toArrow()
    known = np.stack([pairs.column(c).to_numpy() for c in ("code", "key")], 1) if len(pairs) else np.zeros((0, 2), int)
    chosen = np.array(_explaining(known, least_texts), np.int64)
    alike = sample.filter("label = 1").mapInArrow(_toxic_features(chosen), "code long").distinct().toArrow()
    alike = alike.column("code").to_numpy()
    parts = sample.mapInArrow(_contexts(chosen, alike, around), "codes binary, first binary, toxic binary").toArrow()
    codes, first, toxic = (np.frombuffer(b"".join(parts.column(c).to_pylist()), kind)
                           for c, kind in (("codes", np.uint64), ("first", bool), ("toxic", bool)))
    if not len(first):
        return Tagger(np.zeros(1 << _SLOT_BITS, np.float32), np.ones((2, 2)))
    return fit_tagger(codes.reshape(-1, len(PREFIXES)), first, toxic.astype(np.int64))


def with_toxicity(documents: DataFrame, tagger: Tagger, text_column: str = "text",
                  result_column: str = "toxicity") -> DataFrame:
    """Add a struct of score (0 to 1) and spans (start, end, chance) to every row.

    Null and empty texts and texts without words score 0 and have no spans. All rows and columns
    stay; a column that has the name of the result is replaced.
    """
    limit_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    tag = F.arrow_udf(lambda texts: shared.value.tag(texts), RESULT)
    return documents.withColumn(result_column, tag(F.col(text_column)))
