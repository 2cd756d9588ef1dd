"""Adaptive context-mixing range coder for token ids, many blocks at a time."""

from __future__ import annotations

import zlib

import numpy as np

HEADER = np.dtype([("ids", "<u4"), ("crc32", "<u4")])
WORD = np.uint64(32)
LOW_WORD = np.uint64((1 << 32) - 1)
#: Ways to name an id: predicted by the last two ids, by the last one, seen lately
#: (in a table of slots), or written out.
ORDER2, ORDER1, SEEN, PLAIN = range(4)
SLOT_BITS = 10
STEP, HALVE_EVERY, SHARES = 16, 64, 8
#: The counts of the four ways are 16-bit fields of one number. Times SUMS, each field
#: holds the sum of the fields up to it.
SUMS = np.uint64(0x0001000100010001)
FIELD = np.uint64(0xFFFF)
HALF = np.uint64(0x7FFF7FFF7FFF7FFF)


def _field(packed: np.ndarray, way: np.ndarray) -> np.ndarray:
    return packed >> (way << np.uint64(4)) & FIELD


class _Predictor:
    """What the ids so far say about the next one, for ``lanes`` blocks at once.

    The chance of each way comes from two adaptive counts: given how the order-1 and
    order-2 predictions relate, and given the last way used. They are mixed
    with a weight that moves to the count that did better.
    """

    def __init__(self, lanes: int, id_bits: int):
        self.raw_bits = np.array([0, 0, SLOT_BITS, id_bits], np.uint64)
        self.one, self.two = np.zeros(lanes << 11, np.int64), np.zeros(lanes << 12, np.int64)
        self.seen = np.zeros(lanes << SLOT_BITS, np.int64)
        self.agreement, self.habit = np.full(lanes << 2, SUMS), np.full(lanes << 2, SUMS)
        self.row = np.arange(lanes)
        self.weight = np.full(lanes, SHARES // 2, np.uint64)
        self.last, self.before, self.way = (np.zeros(lanes, np.int64) for _ in range(3))
        self.steps = 0

    def shrink(self, lanes: int) -> None:
        """Go on with the first ``lanes`` blocks."""
        for name in ("row", "weight", "last", "before", "way"):
            setattr(self, name, getattr(self, name)[:lanes])

    def predict(self) -> np.ndarray:
        """Upper ends of each way's share of the next step, as packed fields."""
        first = self.last * 40503
        self.at1 = (self.row << 11) + (first >> 4 & 0x7FF)
        self.at2 = (self.row << 12) + ((first ^ self.before * 60493) >> 4 & 0xFFF)
        self.guess1, self.guess2 = self.one.take(self.at1), self.two.take(self.at2)
        known, same = self.guess2 > 0, self.guess2 == self.guess1
        self.state = (self.row << 2) + known + (known & same)
        self.choice = (self.row << 2) + self.way
        self.a, self.b = self.agreement.take(self.state), self.habit.take(self.choice)
        return (self.a * self.weight + self.b * (np.uint64(SHARES) - self.weight)) * SUMS

    def choose(self, ids: np.ndarray) -> np.ndarray:
        """The first way that leads to each id; ids count from one here."""
        slot = (self.row << SLOT_BITS) + (ids & (1 << SLOT_BITS) - 1)
        way = np.where(self.guess1 == ids, ORDER1, PLAIN - (self.seen.take(slot) == ids))
        return np.where(self.guess2 == ids, ORDER2, way)

    def resolve(self, way: np.ndarray, raw: np.ndarray) -> np.ndarray:
        """The ids that the ways and the raw bits lead to."""
        ids = np.where(way == ORDER2, self.guess2, np.where(way == ORDER1, self.guess1, raw + 1))
        at = np.flatnonzero(way == SEEN)
        ids[at] = self.seen.take((at << SLOT_BITS) + raw[at])
        return ids

    def learn(self, way: np.ndarray, ids: np.ndarray) -> None:
        self.one[self.at1] = self.two[self.at2] = ids
        self.seen[(self.row << SLOT_BITS) + (ids & (1 << SLOT_BITS) - 1)] = ids
        field = way.astype(np.uint64)
        a = _field(self.a, field) * (self.b * SUMS >> np.uint64(48))
        b = _field(self.b, field) * (self.a * SUMS >> np.uint64(48))
        weight = self.weight + (a > b) - (a < b)
        self.weight = np.minimum(np.maximum(weight, np.uint64(1)), np.uint64(SHARES - 1))
        more = np.uint64(STEP) << (field << np.uint64(4))
        self.agreement[self.state] = self.a + more
        self.habit[self.choice] = self.b + more
        self.steps += 1
        if self.steps % HALVE_EVERY == 0:
            self.agreement -= self.agreement >> np.uint64(1) & HALF
            self.habit -= self.habit >> np.uint64(1) & HALF
        self.before, self.last, self.way = self.last, ids, way


def _bounds(ends: np.ndarray, way: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower end and size of a way's share."""
    field = way.astype(np.uint64)
    lower = _field(ends << np.uint64(16), field)
    return lower, _field(ends, field) - lower


def encode_blocks(ids: np.ndarray, block_ids: int = 4096, id_bits: int = 16) -> list[bytes]:
    """Encode ids in blocks of ``block_ids``, each of which can be decoded alone.

    A block is its number of ids and their CRC-32 (both as 32-bit integers), then the
    range coder's words. Ids must be below 2 ** id_bits, with at most 18 bits.
    """
    if not len(ids):
        return []
    lanes, rest = -(-len(ids) // block_ids), (len(ids) - 1) % block_ids + 1
    padded = np.zeros(lanes * block_ids, np.int64)
    padded[:len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, block_ids).T) + 1
    model, longest = _Predictor(lanes, id_bits), block_ids if lanes > 1 else rest
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    words, used = np.zeros((lanes, longest + 2), "<u4"), np.zeros(lanes, np.int64)
    now = lanes
    for step in range(longest):
        if step == rest and lanes > 1:
            now -= 1
            model.shrink(now)
        own = columns[step, :now]
        ends = model.predict()
        way = model.choose(own)
        lower, size = _bounds(ends, way)
        unit = span[:now] // (ends >> np.uint64(48))
        bits = model.raw_bits[way]
        raw = (own - (way == PLAIN)).astype(np.uint64) & ((np.uint64(1) << bits) - np.uint64(1))
        span[:now] = unit * size >> bits
        low[:now] += unit * lower + span[:now] * raw
        model.learn(way, own)
        full = np.flatnonzero(span[:now] <= LOW_WORD)
        if len(full):
            bottom, width = low[full], span[full]
            # Where the upper word is still open, give up the part beyond its next value.
            crossing = (bottom & LOW_WORD) + width > LOW_WORD
            width = np.where(crossing, (~bottom & LOW_WORD) + np.uint64(1), width)
            words[full, used[full]] = bottom >> WORD
            used[full] += 1
            low[full], span[full] = bottom << WORD, np.minimum(width, LOW_WORD) << WORD
    words[np.arange(lanes), used] = low >> WORD
    words[np.arange(lanes), used + 1] = low & LOW_WORD
    plain = padded.astype("<u4")
    blocks = []
    for lane, n in enumerate(used + 2):
        own = plain[lane * block_ids:min((lane + 1) * block_ids, len(ids))]
        head = np.array([(len(own), zlib.crc32(own))], HEADER)
        blocks.append(head.tobytes() + words[lane, :n].tobytes())
    return blocks


def decode_blocks(blocks: list[bytes], id_bits: int = 16) -> np.ndarray:
    """The ids of blocks from ``encode_blocks``, in order; raises ValueError if one is damaged."""
    if not blocks:
        return np.zeros(0, np.uint32)
    heads = np.array([np.frombuffer(b, HEADER, 1)[0] for b in blocks], HEADER)
    order = np.argsort(-heads["ids"].astype(np.int64), kind="stable")
    counts = heads["ids"][order].astype(np.int64)
    words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 2), np.uint64)
    for lane, block in enumerate(order):
        own = np.frombuffer(blocks[block], "<u4", offset=HEADER.itemsize)
        words[lane, :len(own)] = own
    model, lanes = _Predictor(len(blocks), id_bits), len(blocks)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    code, used = (words[:, 0] << WORD) | words[:, 1], np.full(lanes, 2)
    found = np.zeros((counts[0], lanes), np.uint32)
    for step in range(counts[0]):
        now = int(np.searchsorted(-counts, -step))
        if now < len(model.row):
            model.shrink(now)
        ends = model.predict()
        unit = span[:now] // (ends >> np.uint64(48))
        ahead = code[:now] - low[:now]
        target = ahead // unit
        way = sum((_field(ends, np.uint64(k)) <= target).astype(np.int64) for k in range(PLAIN))
        lower, size = _bounds(ends, way)
        bits = model.raw_bits[way]
        span[:now] = np.maximum(unit * size >> bits, np.uint64(1))
        raw = np.minimum((ahead - unit * lower) // span[:now], (np.uint64(1) << bits) - np.uint64(1))
        low[:now] += unit * lower + span[:now] * raw
        ids = model.resolve(way, raw.astype(np.int64))
        found[step, :now] = ids - 1
        model.learn(way, ids)
        full = np.flatnonzero(span[:now] <= LOW_WORD)
        if len(full):
            bottom, width = low[full], span[full]
            crossing = (bottom & LOW_WORD) + width > LOW_WORD
            width = np.where(crossing, (~bottom & LOW_WORD) + np.uint64(1), width)
            code[full] = (code[full] << WORD) | words[full, np.minimum(used[full], words.shape[1] - 1)]
            used[full] += 1
            low[full], span[full] = bottom << WORD, np.minimum(width, LOW_WORD) << WORD
    parts: list[np.ndarray] = [np.zeros(0, np.uint32)] * lanes
    for lane, block in enumerate(order):
        parts[block] = np.ascontiguousarray(found[:counts[lane], lane])
        if zlib.crc32(parts[block].astype("<u4")) != heads["crc32"][block]:
            raise ValueError(f"block {block} is damaged")
    return np.concatenate(parts)
