"""Adaptive context-mixing range coder for blocks of token ids.

Each block starts from the same fresh state, so any block can be read without
the others. Three predictions of the next id are mixed for every position:

- order 0: how often ids of each frequency class occurred in the block so far;
- order 1 and 2: the id that last followed the previous one or two ids.

The mixture gives every id an interval, which a 64-bit range coder narrows.
The weight of orders 1 and 2 follows how often they were right so far at the
same confidence. Frequencies and weights are renewed after every stretch of
ids, so a writer can look up a whole stretch at once.

A block is cut into a few strands of equal length, which share one state but
have a range coder each. All strands of many blocks are coded side by side:
every NumPy operation advances each of them by one id.

A coded block holds, in 32-bit little-endian words, the checksum of its ids,
the number of words of each strand, and these words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np

MAX_VOCABULARY = 1 << 16
BLOCKS = 2048
STRANDS = 8
CLASSES = 256
SLOTS = 1024
STRETCH = 512
CELLS = 32
WITHIN_BITS, CLASS_BITS, WEIGHT_BITS = 11, 12, 5
ORDER0_BITS = WITHIN_BITS + CLASS_BITS
TOTAL_BITS = ORDER0_BITS + WEIGHT_BITS
WEIGHTS = 1 << WEIGHT_BITS
LOW_WORD = np.uint64(0xFFFFFFFF)
WORD, TOTAL = np.uint64(32), np.uint64(TOTAL_BITS)


@cache
def _classes() -> tuple[np.ndarray, ...]:
    """Split ids into classes that hold equal mass if frequency falls as 1 / (id + 64).

    Gives the class of each id, its first place and number of places in the class (as one number), and the id
    at each place.
    """
    edges = np.floor(64 * ((MAX_VOCABULARY + 64) / 64) ** (np.arange(CLASSES + 1) / CLASSES) - 64).astype(np.int64)
    edges[-1] = MAX_VOCABULARY
    of = np.repeat(np.arange(CLASSES), np.diff(edges))
    place, size = np.arange(MAX_VOCABULARY) - edges[of], np.diff(edges)[of]
    below = (place << WITHIN_BITS) // size
    width = ((place + 1 << WITHIN_BITS) // size) - below
    at = np.repeat(np.arange(MAX_VOCABULARY), width)
    return of.astype(np.uint8), (width << WITHIN_BITS | below).astype(np.uint32), at.astype(np.uint16)


def _stretches(steps: int) -> Iterator[tuple[int, int]]:
    """Short stretches first, since a fresh state learns most from its first ids."""
    start, end = 0, STRETCH // 8 // STRANDS
    while start < steps:
        yield start, min(end, steps)
        start, end = end, end + min(end, STRETCH // STRANDS)


class Mixture:
    """Predictions for the next ids of many blocks at once; its tables are small, to stay in the processor's cache."""

    def __init__(self, blocks: int):
        self.of, self.places, self.at = _classes()
        lane = np.repeat(np.arange(blocks), STRANDS)
        self.lane_classes, self.lane_shares = lane * CLASSES, lane << CLASS_BITS
        self.lane_cells = lane * CELLS
        self.lane_slots = np.stack([lane, lane + blocks]) * SLOTS
        # An entry is four times the id that followed, plus a confidence of 0 to 3.
        self.seen = np.zeros(2 * blocks * SLOTS, np.uint32)
        self.counts = np.full((blocks, CLASSES), 4, np.int32)
        sure = np.arange(CELLS)
        first, second = sure >> 2 & 3, sure & 3
        self.right = np.tile(np.stack([8 - first - second, first, second], axis=1), (blocks, 1))
        self.renew()

    def renew(self) -> None:
        """Frequencies of classes and weights of predictions from all that was learnt."""
        ends = np.cumsum(self.counts, axis=1, dtype=np.float64)
        ends *= ((1 << CLASS_BITS) - CLASSES) / ends[:, -1:]
        ends = ends.astype(np.uint32) + np.arange(1, CLASSES + 1, dtype=np.uint32)
        ends[:, -1] = 1 << CLASS_BITS
        self.share = np.diff(ends, axis=1, prepend=np.uint32(0))
        self.ranges = (self.share << CLASS_BITS | ends - self.share).reshape(-1)
        mass = (WEIGHTS - 2) * self.right[:, 1:] // self.right.sum(1, keepdims=True)
        second = WEIGHTS - mass[:, 1]
        self.weights = (second << 8 | second - mass[:, 0]).astype(np.uint32)

    def slots(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Where orders 1 and 2 keep what followed the last id ``one`` and ``two`` before it."""
        out = np.empty((*one.shape[:-1], 2, one.shape[-1]), np.int64)
        key = one * np.uint32(40503)
        out[..., 0, :] = key >> 4 & SLOTS - 1
        out[..., 1, :] = key + two * np.uint32(30011) >> 3 & SLOTS - 1
        out += self.lane_slots
        return out

    def cells(self, entries: np.ndarray) -> np.ndarray:
        """The weights that apply, by both confidences and whether both predict the same id."""
        one, two = entries[..., 0, :], entries[..., 1, :]
        same = (one ^ two) < 4
        return self.lane_cells + ((one & 3) * 4 + (two & 3) + same * np.uint32(16))

    def follow(self, slots: np.ndarray, entries: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ids that followed: a right entry gains confidence, a wrong one loses it or is replaced."""
        own = ids << 2
        right = (entries ^ own) < 4
        kept = np.where(right, np.minimum(entries + 1, own + 3), entries - 1)
        self.seen[slots] = np.where(right | (entries & 3 > 0), kept, own)

    def learn(self, ids: np.ndarray, entries: np.ndarray) -> None:
        """Count a stretch of ids and which predictions were right."""
        seen = np.bincount((self.lane_classes + self.of[ids]).ravel(), minlength=self.counts.size)
        self.counts += (24 * seen).astype(np.int32).reshape(self.counts.shape)
        hit = entries >> 2 == ids[:, None]
        which = np.maximum(hit[:, 1] * np.uint8(2), hit[:, 0])
        right = np.bincount((self.cells(entries) * 3 + which).ravel(), minlength=self.right.size)
        self.right += 8 * right.reshape(self.right.shape)
        self.renew()

    def intervals(self, ids: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower end and width of the interval of each id."""
        weights = self.weights.take(self.cells(entries))
        first, second = weights & 255, weights >> 8
        low, size = self.order0(self.ranges.take(self.lane_classes + self.of.take(ids)), ids, first)
        hit = entries >> 2 == ids[:, None]
        two = hit[:, 1] & (second < WEIGHTS)
        one = hit[:, 0] & (first < second) & ~two
        low[one], size[one] = first[one] << ORDER0_BITS, second[one] - first[one] << ORDER0_BITS
        low[two], size[two] = second[two] << ORDER0_BITS, WEIGHTS - second[two] << ORDER0_BITS
        return low, size

    def order0(self, ranges: np.ndarray, ids: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower end and width of the ids' order-0 intervals, given the ranges of their classes."""
        places, share = self.places.take(ids), (ranges >> CLASS_BITS) * weight
        low = (ranges & (1 << CLASS_BITS) - 1) * weight << WITHIN_BITS
        return low + share * (places & (1 << WITHIN_BITS) - 1), share * (places >> WITHIN_BITS)

    def classes_by_share(self) -> np.ndarray:
        """The class at every place of each block's order-0 range."""
        return np.repeat(np.tile(np.arange(CLASSES, dtype=np.uint8), len(self.counts)), self.share.reshape(-1))

    def find(self, target: np.ndarray, entries: np.ndarray, by_share: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids whose intervals hold the targets, with these intervals' lower ends and widths."""
        weights = self.weights.take(self.cells(entries))
        first = weights & 255
        plain = np.minimum(target // first, (1 << ORDER0_BITS) - 1)
        kind = by_share.take(self.lane_shares + (plain >> WITHIN_BITS)).astype(np.uint32)
        ranges = self.ranges.take(self.lane_classes + kind)
        place = (plain - ((ranges & (1 << CLASS_BITS) - 1) << WITHIN_BITS)) // (ranges >> CLASS_BITS)
        ids = self.at.take((kind << WITHIN_BITS) + place).astype(np.uint32)
        low, size = self.order0(ranges, ids, first)
        guessed = np.flatnonzero(target >= first << ORDER0_BITS)
        if len(guessed):
            a, b = first[guessed], weights[guessed] >> 8
            two = target[guessed] >> ORDER0_BITS >= b
            ids[guessed] = entries[two.astype(np.int64), guessed] >> 2
            low[guessed] = np.where(two, b, a) << ORDER0_BITS
            size[guessed] = np.where(two, WEIGHTS - b, b - a) << ORDER0_BITS
        return ids, low, size


def _carry(words: np.ndarray, lanes: np.ndarray, at: np.ndarray) -> None:
    """Add one to the last written word of some blocks, and to those before it where it overflows."""
    while len(lanes):
        words[lanes, at] += np.uint32(1)
        over = words[lanes, at] == 0
        lanes, at = lanes[over], at[over] - 1


def _strands(ids: np.ndarray, block: int) -> np.ndarray:
    """One column per strand of each block, padded with zeros."""
    whole, length = len(ids) // block, -(-min(block, len(ids)) // STRANDS)
    out = np.zeros((-(-len(ids) // block), STRANDS, length), np.uint32)
    if whole:
        out.reshape(len(out), -1)[:whole, :block] = ids[:whole * block].reshape(whole, block)
    rest = ids[whole * block:]
    if len(rest):
        own = -(-len(rest) // STRANDS)
        out[-1, :, :own] = np.pad(rest, (0, own * STRANDS - len(rest))).reshape(STRANDS, own)
    return out.reshape(-1, length).T


def encode_blocks(ids: np.ndarray, block: int) -> list[bytes]:
    """Code ``ids`` in blocks of ``block`` ids (the last may be shorter), each with its checksum."""
    out: list[bytes] = []
    if len(ids) and int(ids.max()) >= MAX_VOCABULARY:
        raise ValueError(f"token ids must be below {MAX_VOCABULARY}")
    for first in range(0, len(ids), BLOCKS * block):
        part = ids[first:first + BLOCKS * block]
        steps = _strands(part, block)
        length, lanes = steps.shape
        # Two rows of zeros stand for the ids before the first.
        steps = np.concatenate([np.zeros((2, lanes), np.uint32), steps])
        words = np.zeros((lanes, length + 1), np.uint32)
        used = np.zeros(lanes, np.int64)
        low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
        model = Mixture(lanes // STRANDS)
        for a, b in _stretches(length):
            now = steps[a + 2:b + 2]
            slots = model.slots(steps[a + 1:b + 1], steps[a:b])
            entries = np.empty((b - a, 2, lanes), np.uint32)
            for k in range(b - a):
                model.seen.take(slots[k], out=entries[k], mode="clip")
                model.follow(slots[k], entries[k], now[k])
            for start, size in zip(*model.intervals(now, entries), strict=True):
                span >>= TOTAL
                start = start * span
                span *= size
                low += start
                over = np.flatnonzero(low < start)
                if len(over):
                    _carry(words, over, used[over] - 1)
                small = np.flatnonzero(span <= LOW_WORD)
                if len(small):
                    words[small, used[small]] = low[small] >> WORD
                    used[small] += 1
                    low[small] <<= WORD
                    span[small] <<= WORD
            model.learn(now, entries)
        # The last word is the only one needed if the words after it count as zeros.
        last = low + LOW_WORD
        over = np.flatnonzero(last < low)
        _carry(words, over, used[over] - 1)
        words[np.arange(lanes), used] = last >> WORD
        used += 1
        for k in range(lanes // STRANDS):
            own = range(k * STRANDS, (k + 1) * STRANDS)
            crc = zlib.crc32(part[k * block:(k + 1) * block].astype("<u4").tobytes())
            body = np.concatenate([[crc], used[own], *(words[i, :used[i]] for i in own)])
            out.append(body.astype("<u4").tobytes())
    return out


def decode_blocks(blocks: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """Ids of each coded block, given how many it holds; a wrong checksum is an error."""
    out: list[np.ndarray] = []
    for first in range(0, len(blocks), BLOCKS):
        part, counts = [np.frombuffer(x, "<u4") for x in blocks[first:first + BLOCKS]], sizes[first:first + BLOCKS]
        lanes, length = len(part) * STRANDS, -(-max(counts) // STRANDS)
        # Every id takes less than a word, and words after a strand's last are zeros.
        words = np.zeros((lanes, length + 3), np.uint64)
        for k, body in enumerate(part):
            at = 1 + STRANDS
            for i, n in enumerate(body[1:at].tolist(), k * STRANDS):
                own = body[at:at + n][:length + 3]
                words[i, :len(own)] = own
                at += n
        last = words.shape[1] - 1
        code = (words[:, 0] << WORD) | words[:, 1]
        used = np.full(lanes, 2)
        span = np.full(lanes, 2**64 - 1, np.uint64)
        model = Mixture(len(part))
        steps = np.zeros((length + 2, lanes), np.uint32)
        for a, b in _stretches(length):
            by_share = model.classes_by_share()
            entries = np.empty((b - a, 2, lanes), np.uint32)
            for k in range(b - a):
                slots = model.slots(steps[a + k + 1], steps[a + k])
                model.seen.take(slots, out=entries[k], mode="clip")
                span >>= TOTAL
                target = np.minimum(code // span, np.uint64((1 << TOTAL_BITS) - 1)).astype(np.uint32)
                ids, start, size = model.find(target, entries[k], by_share)
                steps[a + k + 2] = ids
                code -= span * start
                span *= size
                small = np.flatnonzero(span <= LOW_WORD)
                if len(small):
                    code[small] = (code[small] << WORD) | words[small, np.minimum(used[small], last)]
                    used[small] += 1
                    span[small] <<= WORD
                model.follow(slots, entries[k], ids)
            model.learn(steps[a + 2:b + 2], entries)
        for k, (body, n) in enumerate(zip(part, counts, strict=True)):
            ids = steps[2:2 - (-n // STRANDS), k * STRANDS:(k + 1) * STRANDS].T.reshape(-1)[:n].astype("<u4")
            if zlib.crc32(ids.tobytes()) != int(body[0]):
                raise ValueError("a block of token ids does not match its checksum")
            out.append(ids)
    return out
