"""Adaptive range coder for token ids.

Three predictors look at the ids before the current one: order 0 knows how often each
id came up, order 1 names the id that last followed the previous id, order 2 the one
that last followed the previous two. Their predictions are mixed into one distribution,
with weights that adapt to how often each predictor was right, and an arithmetic coder
codes the id under it.

A block is cut into lanes of LANE ids that advance side by side: all lanes code their
t-th id under the model as it stands, then the model learns from all of them. So each
step is a few array operations, and every block starts from an empty model.
"""

from __future__ import annotations

import numpy as np

#: Ids per lane. A block has as many lanes as its ids need.
LANE = 128
#: Parts that the weights of the three predictors add up to.
_PARTS = 1 << 10
_PAIR_BITS = 18
#: What one id adds to its count, which begins at 1.
_GAIN = 4
_LOW, _WORD = np.uint64((1 << 32) - 1), np.uint64(32)


class _Model:
    """What a block has shown so far. The encoder and the decoder drive it through the same states."""

    def __init__(self, vocabulary: int) -> None:
        self.counts = np.ones(vocabulary, np.int64)
        self.seen = self.fresh = 0
        #: The id that last followed, times 4, plus how often in a row (up to 3) it was the same before.
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(1 << _PAIR_BITS, np.int32)
        #: For each pair of confidences: how often order 2, order 1 and neither was right.
        self.right = np.tile(np.array([1, 1, 6], np.int64), (16, 1))
        self._refresh()

    def _refresh(self) -> None:
        self.starts = np.concatenate(([0], np.cumsum(self.counts)))
        self.frozen, self.total = self.counts.copy(), int(self.starts[-1])
        self.by_place = None
        self.fresh = 0

    def predict(self, one: np.ndarray, two: np.ndarray) -> None:
        """Set, for each lane, the two named ids and the weights of all three predictors."""
        self.pair = ((two * 40503 + one) * 0x9E3779B1 >> 12) & ((1 << _PAIR_BITS) - 1)
        self.one = one
        after_one, after_two = self.after_one.take(one), self.after_two.take(self.pair)
        self.by_one, self.by_two = after_one >> 2, after_two >> 2
        self.sure_one, self.sure_two = after_one & 3, after_two & 3
        self.state = self.sure_two * 4 + self.sure_one
        weights = self.right * (_PARTS - 3) // self.right.sum(1, keepdims=True) + 1
        self.weight_none = (_PARTS - weights[:, 0] - weights[:, 1]).take(self.state)
        self.extra_two, self.extra_one = ((weights[:, i] * self.total).take(self.state) for i in (0, 1))

    def learn(self, ids: np.ndarray) -> None:
        hit_two, hit_one = ids == self.by_two, ids == self.by_one
        which = self.state * 3 + np.where(hit_two, 0, 2 - hit_one)
        self.right += np.bincount(which, minlength=48).reshape(16, 3)
        if self.right.max() > 1 << 16:
            self.right = (self.right + 1) // 2
        named = (ids * 4).astype(np.int32)
        self.after_two[self.pair] = named + np.minimum(self.sure_two + 1, 3) * hit_two
        self.after_one[self.one] = named + np.minimum(self.sure_one + 1, 3) * hit_one
        np.add.at(self.counts, ids, _GAIN)
        self.seen += len(ids)
        self.fresh += len(ids)
        if self.fresh * 5 >= self.seen:
            self._refresh()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's share of the mixed distribution, out of ``total * _PARTS``."""
        start = self.starts.take(ids) * self.weight_none
        size = self.frozen.take(ids) * self.weight_none
        for named, extra in ((self.by_one, self.extra_one), (self.by_two, self.extra_two)):
            start += extra * (named < ids)
            size += extra * (named == ids)
        return start, size

    def id_at(self, place: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the given places."""
        if self.by_place is None:
            self.by_place = np.repeat(np.arange(len(self.frozen), dtype=np.int32), self.frozen)
        first, second = np.minimum(self.by_one, self.by_two), np.maximum(self.by_one, self.by_two)
        extra = np.where(self.by_one <= self.by_two, self.extra_one, self.extra_two)
        # Without the named ids' extra shares, a place is one in the counts. Within such a share it is the id's own first place.
        for named, more in ((first, extra), (second, self.extra_one + self.extra_two - extra)):
            place = place - np.minimum(np.maximum(place - self.starts.take(named) * self.weight_none, 0), more)
        return self.by_place.take(place // self.weight_none).astype(np.int64)


def _live(step: int, count: int, lanes: int) -> int:
    """How many lanes have an id at this step: the last lane may be shorter."""
    return lanes if step < count - (lanes - 1) * LANE else lanes - 1


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code one block of ids below ``vocabulary``. An empty block gives no bytes."""
    if not len(ids):
        return b""
    if (vocabulary + _GAIN * len(ids)) * _PARTS >= 1 << 32:
        raise ValueError(f"{len(ids)} ids of {vocabulary} are too many for one block")
    lanes = -(-len(ids) // LANE)
    grid = np.zeros(lanes * LANE, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE).T)
    model = _Model(vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    # A lane's words begin in row 1; carries are added to the word before and settled at the end.
    out, used, each = np.zeros((LANE + 3, lanes), np.uint64), np.zeros(lanes, np.int64), np.arange(lanes)
    one = two = np.zeros(lanes, np.int64)
    for step in range(LANE):
        if not (n := _live(step, len(ids), lanes)):
            break
        now = grid[step, :n]
        model.predict(one[:n], two[:n])
        start, size = model.interval(now)
        unit = span[:n] // np.uint64(model.total * _PARTS)
        bottom = low[:n] + unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        carried = np.flatnonzero(bottom < low[:n])
        out[used[carried], carried] += np.uint64(1)
        full = np.flatnonzero(width <= _LOW)
        used[full] += 1
        out[used[full], full] = bottom[full] >> _WORD
        bottom[full] <<= _WORD
        width[full] <<= _WORD
        low[:n], span[:n] = bottom, width
        model.learn(now)
        two, one = one, now
    # The last word rounds up within the final span, so that zeros may follow it.
    last = (low >> _WORD) + (low & _LOW > 0)
    used += 1
    out[used, each] = last
    for row in range(len(out) - 1, 0, -1):
        out[row - 1] += out[row] >> _WORD
        out[row] &= _LOW
    words = out[1:].T[np.arange(1, len(out)) <= used[:, None]]
    return used.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode(data: bytes, count: int, vocabulary: int) -> np.ndarray:
    """The ``count`` ids of one block."""
    if not count:
        return np.zeros(0, np.uint32)
    lanes = -(-count // LANE)
    ends = np.cumsum(np.frombuffer(data, "<u2", lanes).astype(np.int64))
    words = np.append(np.frombuffer(data[2 * lanes:], "<u4"), 0).astype(np.uint64)
    place = np.concatenate(([0], ends[:-1]))

    def following(at: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))

    code = (following(place, ends) << _WORD) | following(place + 1, ends)
    place += 2
    span = np.full(lanes, np.iinfo(np.uint64).max)
    model, grid = _Model(vocabulary), np.zeros((LANE, lanes), np.uint32)
    one = two = np.zeros(lanes, np.int64)
    for step in range(LANE):
        if not (n := _live(step, count, lanes)):
            break
        model.predict(one[:n], two[:n])
        unit = span[:n] // np.uint64(model.total * _PARTS)
        now = model.id_at(np.minimum(code[:n] // unit, np.uint64(model.total * _PARTS - 1)).astype(np.int64))
        start, size = model.interval(now)
        rest, width = code[:n] - unit * start.astype(np.uint64), unit * size.astype(np.uint64)
        full = np.flatnonzero(width <= _LOW)
        rest[full] = (rest[full] << _WORD) | following(place[full], ends[full])
        place[full] += 1
        width[full] <<= _WORD
        code[:n], span[:n] = rest, width
        grid[step, :n] = now
        model.learn(now)
        two, one = one, now
    return grid.T.reshape(-1)[:count]
