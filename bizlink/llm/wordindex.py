"""An FM-index over a list of words that finds words one letter away from many queries at once.

The words stand one after the other, each closed by a delimiter. A search reads
a query from its end: the interval of sorted suffixes that start with what was
read shrinks letter by letter. With the words and queries turned around, the
same index reads from the start, which makes both directions searchable.
"""

from __future__ import annotations

import numpy as np

WIDE = 40


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the given ranges, and the range it belongs to."""
    sizes = high - low
    of = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(of)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes), of


class WordIndex:
    """Suffix intervals over distinct, non-empty words of one byte per letter, none of them zero."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.flatnonzero(text == 0)
        place = np.arange(len(text))
        owner = np.searchsorted(ends, place)
        rows = self._sorted_suffixes(text, ends[owner] - place)
        self.before = text[rows - 1]
        self.steps = np.sort(self.before.astype(np.int64) * (len(text) + 1) + place)
        self.letters = np.flatnonzero(np.bincount(self.before, minlength=256)[1:]) + 1
        self.first_letters = np.flatnonzero(self.before == 0)
        self.words_there = owner[rows[self.first_letters]]
        self.size = len(words)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Places in the order of the word parts that start there; equal parts stay in the order of their words."""
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        key = np.zeros(len(text), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | np.where(k < left, padded[k:k + len(text)], 0).astype(np.uint64)
        span = 8
        while True:
            rank = np.unique(key, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
            if left.max() <= span:
                return np.argsort(rank, kind="stable")
            further = np.zeros_like(rank)
            further[:-span] = rank[span:]
            key = rank << np.uint64(32) | np.where(left > span, further, 0)
            span *= 2

    def step(self, letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where an interval's edges go when the given letters are put in front."""
        return np.searchsorted(self.steps, letters.astype(np.int64) * (len(self.before) + 1) + rows)

    def longer(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each state extended by every letter that occurs there; also the letters."""
        low, high = state[2:]
        wide = high - low > WIDE
        rows, of = _ranges(low[~wide], high[~wide])
        seen = np.unique(np.flatnonzero(~wide)[of] * 256 + self.before[rows])
        every = (np.flatnonzero(wide)[:, None] * 256 + self.letters).ravel()
        which, letters = np.divmod(np.concatenate([seen[seen % 256 > 0], every]), 256)
        out = state[:, which]
        out[2], out[3] = self.step(letters, out[2]), self.step(letters, out[3])
        there = out[3] > out[2]
        return out[:, there], letters[there]

    def one_letter_away(self, queries: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of queries and of words that differ by one letter before the last ``exact`` letters.

        A letter may be inserted, deleted or replaced. Pairs may repeat.
        """
        length = np.array([len(q) for q in queries], np.int64)
        letters = np.frombuffer(b"".join(queries), np.uint8)
        starts = np.cumsum(length) - length

        def next_letter(state: np.ndarray) -> np.ndarray:
            return np.where(state[1] > 0, letters[starts[state[0]] + state[1] - 1], 0)

        def last_letter(state: np.ndarray) -> np.ndarray:
            """The letter read before; none where the errors may start, so one change in a run of a letter counts once."""
            at = starts[state[0]] + np.minimum(state[1], length[state[0]] - 1)
            return np.where(state[1] < (length - exact)[state[0]], letters[at], 0)

        def matched(state: np.ndarray) -> np.ndarray:
            own = next_letter(state)
            out = np.stack([state[0], state[1] - 1, self.step(own, state[2]), self.step(own, state[3])])
            return out[:, out[3] > out[2]]

        shorter = np.array([[0], [1], [0], [0]])
        # Rows of a state: query, letters left, and the interval's edges.
        same = np.stack([np.arange(len(queries)), length, np.zeros_like(length), np.full_like(length, self.size)])
        waiting = []
        for k in range(int(exact.max(initial=0))):
            ready = exact[same[0]] == k
            waiting.append(same[:, ready])
            same = matched(same[:, ~ready])
        same = np.hstack([*waiting, same])
        changed, found = same[:, :0], []
        while same.shape[1] or changed.shape[1]:
            read = changed[1] == 0
            whole = changed[:, read]
            at = np.searchsorted(self.first_letters, whole[2])
            there = at < np.searchsorted(self.first_letters, whole[3])
            found.append((whole[0, there], self.words_there[at[there]]))
            inserted, letter = self.longer(same)
            own = next_letter(inserted)
            replaced = inserted[:, (own > 0) & (own != letter)]
            inserted = inserted[:, last_letter(inserted) != letter]
            same = same[:, same[1] > 0]
            deleted = same[:, last_letter(same) != next_letter(same)]
            changed = np.hstack([matched(changed[:, ~read]), inserted, replaced - shorter, deleted - shorter])
            same = matched(same)
        return np.concatenate([q for q, _ in found]), np.concatenate([w for _, w in found])
