"""Byte-pair ids of whole columns in few array operations, for jobs that need ids only to measure or digest them.

All words take one step together: each merges the places of its own best pair, until none has
one left. Long words would need many steps and go to the queue of ``bpe`` instead.
"""

from __future__ import annotations

import numpy as np

from transitreach.llm.bpe import WordBpe, stretches

#: Bytes of the longest word that takes part.
LONGEST = 48
_NONE = np.int64(1 << 40)


class SteppedBpe(WordBpe):
    """A WordBpe that gives the same ids in less time for many different words."""

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(w.encode()) for w in words])
        short, long = np.flatnonzero(sizes <= LONGEST), np.flatnonzero(sizes > LONGEST)
        parts = [self._stepped([words[i] for i in short])]
        if len(long):
            parts.append(super().merge([words[i] for i in long]))
        ids, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(np.concatenate([short, long]), kind="stable")
        return stretches(ids, (np.cumsum(counts) - counts)[order], counts[order]), counts[order]

    def _stepped(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data], np.int64)
        letters = np.frombuffer(b"".join(data), np.uint8)
        symbols, word = self.letters[letters], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self.last_letters[letters[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NONE)
        changed = np.arange(len(symbols))
        while len(symbols):
            pair = changed[changed + 1 < len(symbols)]
            pair = pair[word[pair] == word[pair + 1]]
            found = self._ranks(symbols[pair], symbols[pair + 1])
            ranks[changed] = _NONE
            ranks[pair] = np.where(found < 0, _NONE, found)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, starts)
            each = np.repeat(best, np.diff(np.append(starts, len(symbols))))
            over = each == _NONE
            done.append((word[over], symbols[over]))
            here = np.flatnonzero((ranks == each) & ~over)
            # Of equal symbols in a row, every other pair merges, from the left.
            run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
            here = here[(np.arange(len(here)) - np.repeat(run, np.diff(np.append(run, len(here))))) % 2 == 0]
            symbols[here] = self.merged[ranks[here]]
            kept = ~over
            kept[here + 1] = False
            place = np.cumsum(kept) - 1
            symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
            near = np.zeros(len(symbols), bool)
            near[place[here]] = near[np.maximum(place[here] - 1, 0)] = True
            changed = np.flatnonzero(near)
        words_, ids = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        return ids[np.argsort(words_, kind="stable")], np.bincount(words_, minlength=len(words))
