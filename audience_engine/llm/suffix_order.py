"""Suffixes in sorted order with their common prefixes, by induced sorting with queues that spill to disk.

A suffix is *small* if it sorts before the one that starts a symbol later, else
*large*. The order of all suffixes follows from that of the small ones right
after a large one: passing over sorted suffixes, each hands on the one before it
to the queue of its first symbol, together with the prefix that it shares with
the last one handed on. Queues are read in the order of their symbols. The
starting suffixes are sorted the same way, as a shorter text in which each symbol
names the stretch up to the next start.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Suffixes whose queues stay in memory.
IN_MEMORY = 1 << 22


class _Queues:
    """Suffix starts with shared prefixes in queues of known length, in a temporary file once they are many."""

    def __init__(self, lengths: np.ndarray):
        shape = (max(1, lengths.sum()), 2)
        self.items = (np.empty(shape, np.int32) if shape[0] <= IN_MEMORY
                      else np.memmap(tempfile.TemporaryFile(), np.int32, "w+", shape=shape))
        self.begin = np.cumsum(lengths) - lengths
        self.end = self.begin.copy()

    def put(self, queue: np.ndarray, starts: np.ndarray, common: np.ndarray) -> None:
        """Add items that are sorted by their queue."""
        first = np.flatnonzero(np.diff(queue, prepend=-1))
        count = np.diff(first, append=len(queue))
        at = np.arange(len(queue)) + np.repeat(self.end[queue[first]] - first, count)
        self.items[at, 0], self.items[at, 1] = starts, common
        self.end[queue[first]] += count

    def take(self, queue: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(self.items[self.begin[queue]:self.end[queue]]).T)


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low..high]`` for each pair, both ends included; 0 where there are none."""
    length = high - low + 1
    out = np.where(length > 0, values[high], 0)
    rest = np.flatnonzero(length > 1)
    level, span = np.frexp(length[rest])[1] - 1, 1
    for step in range(1, level.max(initial=0) + 1):
        values = np.minimum(values[:-span], values[span:])
        span *= 2
        now = rest[level == step]
        out[now] = np.minimum(values[low[now]], values[high[now] - span + 1])
    return out


def _between(common: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The prefix that each picked suffix shares with the one picked before, from those of all neighbours."""
    return np.concatenate([[0], _least(common, picked[:-1] + 1, picked[1:])])[:len(picked)]


def _backwards(starts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return starts[::-1], np.concatenate([[0], common[:0:-1]])[:len(starts)]


def _by(keys: np.ndarray) -> np.ndarray:
    """The stable order of ``keys``, which are sorted in one pass if they are small."""
    return np.argsort(keys.astype(np.uint16) if keys.max(initial=0) < 1 << 16 else keys, kind="stable")


def _induce(text: np.ndarray, run: np.ndarray, wanted: np.ndarray, starts: np.ndarray,
            common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put all ``wanted`` suffixes into the order of the sorted ``starts``, which stay among them.

    ``run`` tells how often a suffix repeats its first symbol before another one
    comes. Wanted suffixes sort before the given ones of the same first symbol.
    """
    own = np.flatnonzero(wanted[:-1])
    first, second = text[own], text[own + 1]
    below, repeats = np.full(text.max() + 1, -1), np.zeros(text.max() + 1, bool)
    repeats[first[first == second]] = True
    if len(below) > len(text) >> 8:
        np.maximum.at(below, first[first != second], second[first != second])
    else:
        below[:] = len(below)  # few symbols with long queues are best handled one by one
    # Neighbouring symbols are handled together if no suffix of one is handed on to another.
    opens, since = np.zeros(len(below), int), 0
    for symbol, (least, alone) in enumerate(zip(below.tolist(), repeats.tolist())):
        if least >= since or alone or symbol == since + 1 and repeats[since]:
            opens[symbol], since = 1, symbol
    group = np.cumsum(opens) - opens[0]
    groups = group[-1] + 1
    single = np.bincount(group) == 1
    queues = _Queues(np.bincount(group[first], minlength=groups))
    cuts = np.searchsorted(group[text[starts]], np.arange(groups + 1))
    # The symbol before each suffix, if that one is wanted.
    before = np.full(len(text), -1, text.dtype)
    before[own + 1] = first
    sorted_starts, sorted_common = [], []
    for number in range(groups):
        found, shared = queues.take(number)
        if single[number]:
            pieces = [(found, _between(shared, np.arange(len(found))) + 1)]
            symbol = np.searchsorted(group, number)
            while repeats[symbol] and len(pieces[-1][0]):
                found, shared = pieces[-1]
                again = np.flatnonzero(before[found] == symbol)
                pieces.append((found[again] - 1, _between(shared, again) + 1))
        else:
            order = _by(text[found])
            pieces = [(found[order], _between(shared, order) + 1)]
        pieces.append((starts[cuts[number]:cuts[number + 1]], common[cuts[number]:cuts[number + 1]]))
        found, shared = (np.concatenate(x) for x in zip(*pieces))
        if not len(found):
            continue
        joint = np.cumsum([len(p) for p, _ in pieces[:-1]])
        if single[number]:
            symbols, joint = np.full(len(found), symbol), joint[joint < len(found)]
            shared[0] = 0
        else:
            order = _by(text[found])
            found, shared, given = found[order], shared[order], order >= joint[0]
            symbols, joint = text[found], np.flatnonzero(given[1:] & ~given[:-1]) + 1
        joint = joint[joint > 0]
        shared[joint] = np.minimum(run[found[joint]], run[found[joint - 1]])
        if not single[number]:
            shared[np.flatnonzero(np.diff(symbols, prepend=-1))] = 0
        sorted_starts.append(found)
        sorted_common.append(shared)
        last = before[found]
        on = np.flatnonzero((last >= 0) & (last != symbols))
        target = group[last[on]]
        order = _by(target)
        on, target = on[order], target[order]
        handed = _between(shared, on)
        handed[np.flatnonzero(np.diff(target, prepend=-1))] = 0
        queues.put(target, found[on] - 1, handed)
    return np.concatenate(sorted_starts), np.concatenate(sorted_common)


def sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes but the last in sorted order, and the prefix each shares with the one before.

    ``text`` holds whole numbers and ends with a 0, which occurs nowhere else.
    """
    size, text = len(text), text.astype(np.int32)
    if size < 3:
        return np.arange(size - 1), np.zeros(size - 1, int)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    lengths = np.diff(ends, prepend=-1)
    run = (np.repeat(ends, lengths) - np.arange(size) + 1).astype(np.int32)
    small = np.repeat(np.append(text[ends[:-1] + 1] > text[ends[:-1]], True), lengths)
    marks = np.flatnonzero(small[1:] & ~small[:-1]) + 1

    def order_all(starts: np.ndarray, common: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, shared = _induce(text, run, ~small, starts, common)
        large = np.flatnonzero(~small[found])
        found, shared = _backwards(found[large], _between(shared, large))
        return _backwards(*_induce(text.max() - text, run, small, found, shared))

    by_symbol = marks[np.argsort(text[marks], kind="stable")]
    found, shared = order_all(by_symbol, (np.diff(text[by_symbol], prepend=-1) == 0).astype(np.int32),
                              np.ones(size, np.int32))
    # Name the stretch from each mark to the next by its place among all stretches.
    place = np.full(size, -1)
    place[marks] = np.arange(len(marks))
    picked = np.flatnonzero(place[found] >= 0)
    stretch, shared = np.append(len(marks) - 1, place[found[picked]]), np.append(0, _between(shared, picked))
    length = np.append(np.diff(marks) + 1, 1)
    differs = (shared < length[stretch]) | (np.diff(length[stretch], prepend=0) != 0)
    differs[0] = False
    name, rank = np.empty(len(marks), int), np.empty(len(marks), int)
    name[stretch], rank[stretch] = np.cumsum(differs), np.arange(len(marks))
    if name.max() + 1 < len(marks):
        stretch, alike = sort_suffixes(name)
        ahead = stretch[1:] + alike[1:], stretch[:-1] + alike[1:]
        shared = np.concatenate([[0, 0], marks[ahead[0]] - marks[stretch[1:]]
                                 + _least(shared, rank[ahead[1]] + 1, rank[ahead[0]])])
        stretch = np.append(len(marks) - 1, stretch)
    # So far, prefixes end with the first symbol that is large in one suffix and small in the other; add its repeats.
    starts, last = marks[stretch], np.maximum(shared - 1, 0)
    more = np.minimum(run[starts + last], run[np.roll(starts, 1) + last]) - 1
    return order_all(starts, shared + np.where(shared > 0, more, 0), run)
