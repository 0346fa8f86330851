"""An adaptive range coder for token ids that mixes three predictions.

Ids are coded in blocks that start afresh, so each can be decoded by itself. For every
id, the order-2 model names the id that last followed the two before it, the order-1
model the one that last followed the one before, and the order-0 model spreads the rest
by how often each class of ids has occurred. The unit interval is shared among the three by how
often each was right lately. All blocks move on together, one id at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048          # ids in a block
CONTEXTS = 1024       # remembered contexts of each order
CLASS_BITS = 10       # ids with the same upper bits form a class
CLASSES = 64          # 16-bit ids
SLOTS = 1024          # the order-0 shares of the classes add up to so many
REFRESH = 256         # ids after which the shares follow the counts
PART = np.uint64(20)  # the interval has 64 parts of 2 ** 20
MAGIC = b"TIDS"

U = np.uint64
LOW_WORD = U(0xFFFFFFFF)


class Blocks:
    """The models of ``n`` blocks side by side. Encoder and decoder keep them equal."""

    def __init__(self, n: int):
        self.after_two, self.after_one = np.zeros(n * CONTEXTS, np.uint16), np.zeros(n * CONTEXTS, np.uint16)
        self.base, self.rows = np.arange(n) * CONTEXTS, np.arange(n) * CLASSES
        self.right_two, self.right_one = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.counts = np.zeros((n, CLASSES), np.int64)
        self.one, self.two = self.base, self.base
        self.last = np.zeros(n, np.int64)
        self.refresh(np.zeros((0, n), np.int64))

    def refresh(self, ids: np.ndarray) -> None:
        """Takes in the ``ids`` since the last call."""
        self.counts += np.bincount((self.rows + (ids >> CLASS_BITS)).ravel(), minlength=self.counts.size).reshape(self.counts.shape)
        counts = self.counts + 1
        share = 1 + counts * (SLOTS - CLASSES) // counts.sum(1, keepdims=True)
        share[np.arange(len(share)), share.argmax(1)] += SLOTS - share.sum(1)
        self.share, self.before = share.ravel(), (np.cumsum(share, 1) - share).ravel() << CLASS_BITS
        self.class_at = np.repeat(np.tile(np.arange(CLASSES, dtype=np.uint8), len(share)), self.share)

    def predict(self) -> None:
        self.guess_two, self.guess_one = self.after_two[self.two], self.after_one[self.one]
        part_two, part_one = (self.right_two * 44 >> 10) + 1, (self.right_one >> 6) + 1
        self.rest = 64 - part_two - part_one
        self.part_two, self.part_one = part_two << 20, part_one << 20
        self.parts = self.part_two + self.part_one

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        self.after_two[self.two] = self.after_one[self.one] = ids
        self.right_two += (two * 1024 - self.right_two) >> 4
        self.right_one += (one * 1024 - self.right_one) >> 4
        spread = ids * 40503
        self.one = self.base + (spread >> 6 & CONTEXTS - 1)
        self.two = self.base + (spread + self.last >> 5 & CONTEXTS - 1)
        self.last = ids * 60493


def encode(ids: np.ndarray) -> bytes:
    """Codes ids below 65,536: a header, the length and checksum of every block, and the blocks.

    Raises ValueError for larger ids.
    """
    if len(ids) and ids.max() >= CLASSES << CLASS_BITS:
        raise ValueError(f"id {ids.max()} is too large")
    n = -(-len(ids) // BLOCK)
    table = np.zeros(n * BLOCK, np.int64)
    table[:len(ids)] = ids
    steps = np.ascontiguousarray(table.reshape(n, BLOCK).T)
    words, used = np.zeros((n, BLOCK + 2), np.uint32), np.zeros(n, np.int64)
    low, size, lanes = np.zeros(n, U), np.full(n, ~U(0)), np.arange(n)
    model = Blocks(n)
    for t in range(min(BLOCK, len(ids))):
        x = steps[t]
        model.predict()
        two = x == model.guess_two
        one = (x == model.guess_one) > two
        row = model.rows + (x >> CLASS_BITS)
        share = model.share[row]
        spread = model.parts + model.rest * (model.before[row] + (x & (1 << CLASS_BITS) - 1) * share)
        start = np.where(two, 0, np.where(one, model.part_two, spread)).view(U)
        width = np.where(two, model.part_two, np.where(one, model.part_one, model.rest * share)).view(U)
        unit = size >> U(26)
        low, size = low + unit * start, unit * width
        full = np.flatnonzero(size <= LOW_WORD)
        if len(full):
            low, size, out = _shift(low, size, full)
            words[full, used[full]] = out
            used[full] += 1
        model.learn(x, two, one)
        if t % REFRESH == REFRESH - 1:
            model.refresh(steps[t + 1 - REFRESH:t + 1])
    words[lanes, used], words[lanes, used + 1] = low >> U(32), low & LOW_WORD
    used += 2
    data = np.ascontiguousarray(ids, "<u4").tobytes()
    sums = np.array([zlib.crc32(data[k:k + 4 * BLOCK]) for k in range(0, len(data), 4 * BLOCK)], "<u4")
    head = MAGIC + np.array([len(ids)], "<u8").tobytes() + used.astype("<u4").tobytes() + sums.tobytes()
    return head + words[np.arange(BLOCK + 2) < used[:, None]].astype("<u4").tobytes()


def _shift(low: np.ndarray, size: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Moves 32 settled bits out of the intervals at ``full``; one that straddles a border is cut at it."""
    a, b = low[full], size[full]
    straddles = (a ^ (a + b - U(1))) > LOW_WORD
    b = np.where(straddles, (~a + U(1)) & LOW_WORD, b)
    low[full], size[full] = a << U(32), b << U(32)
    return low, size, a >> U(32)


def decode(data: bytes) -> np.ndarray:
    """The ids of ``encode``. Raises ValueError where a block does not match its checksum."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    total = int(np.frombuffer(data, "<u8", 1, 4)[0])
    n = -(-total // BLOCK)
    used, sums = np.frombuffer(data, "<u4", 2 * n, 12).reshape(2, n)
    words = np.append(np.frombuffer(data, "<u4", offset=12 + 8 * n), [0, 0]).astype(U)
    place = np.cumsum(used, dtype=np.int64) - used
    code = (words[place] << U(32)) | words[place + 1]
    place += 2
    low, size = np.zeros(n, U), np.full(n, ~U(0))
    steps = np.zeros((BLOCK, n), np.uint32)
    model = Blocks(n)
    for t in range(min(BLOCK, total)):
        model.predict()
        unit = size >> U(26)
        at = np.minimum((code - low) // unit, U((1 << 26) - 1)).view(np.int64)
        spread = at - model.parts
        two = at < model.part_two
        one = (spread < 0) > two
        slot = (np.maximum(spread, 0) / model.rest).astype(np.int64)  # exact for numbers this small, and twice as fast as //
        kind = model.class_at[model.base + (slot >> CLASS_BITS)].astype(np.int64)
        row = model.rows + kind
        share = model.share[row]
        before = model.before[row]
        inner = ((slot - before) / share).astype(np.int64)
        x = np.where(two, model.guess_two, np.where(one, model.guess_one, (kind << CLASS_BITS) + inner))
        start = np.where(two, 0, np.where(one, model.part_two, model.parts + model.rest * (before + inner * share))).view(U)
        width = np.where(two, model.part_two, np.where(one, model.part_one, model.rest * share)).view(U)
        low, size = low + unit * start, unit * width
        full = np.flatnonzero(size <= LOW_WORD)
        if len(full):
            low, size, _ = _shift(low, size, full)
            code[full] = (code[full] << U(32)) | words[np.minimum(place[full], len(words) - 1)]
            place[full] += 1
        steps[t] = x
        model.learn(x, two, one)
        if t % REFRESH == REFRESH - 1:
            model.refresh(steps[t + 1 - REFRESH:t + 1].astype(np.int64))
    ids = steps.T.ravel()[:total].astype("<u4")
    raw = ids.tobytes()
    for k, expected in enumerate(sums):
        if zlib.crc32(raw[4 * BLOCK * k:4 * BLOCK * (k + 1)]) != expected:
            raise ValueError(f"block {k} does not match its checksum")
    return ids
