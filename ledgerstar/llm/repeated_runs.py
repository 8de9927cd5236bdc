"""Finding words that repeat over and over: "no no no no no no", a looping menu, a stuck generator.

A run is a stretch of words with some period, long enough and as long as it can
be.  A suffix automaton holds all stretches of a text.  Along its suffix links,
each node remembers where its stretches last ended; a new word recolours the
path from its own node to the root.  That path consists of few segments of equal
colour, which a link-cut structure keeps together.  If a segment's longest
stretch ended d words ago and is at least d words long, then it repeats with
period d, and comparing words to both sides extends it to the whole run.

Any run holds groups of four words that come again within its period.  Most
texts have no such place and are done after one sort; in others, only the parts
around such places pass through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
GROUP = 4  # words
RUNS = "array<struct<start:long,length:long,period:long>>"


class SuffixLinks:
    """The suffix automaton of a sequence: its links, longest lengths and the node of each prefix."""

    def __init__(self, words: list[int]):
        link, longest, following = [0, 0], [-1, 0], [{}, {}]  # node 0 is above the root, node 1
        last, self.prefixes = 1, []
        for word in words:
            node = len(link)
            link.append(1)
            longest.append(longest[last] + 1)
            following.append({})
            at = last
            while at and word not in following[at]:
                following[at][word] = node
                at = link[at]
            if at:
                target = following[at][word]
                if longest[target] > longest[at] + 1:
                    copy = len(link)
                    link.append(link[target])
                    longest.append(longest[at] + 1)
                    following.append(following[target].copy())
                    link[target] = copy
                    while at and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    target = copy
                link[node] = target
            last = node
            self.prefixes.append(node)
        self.link, self.longest = link, longest


class ColouredPaths:
    """Paths of equal colour in a tree, each kept in a splay tree ordered by depth."""

    def __init__(self, parent: list[int]):
        self._above = parent.copy()  # within a splay tree, or from its root to the path above
        self._up, self._down = [0] * len(parent), [0] * len(parent)
        self._colour = [-1] * len(parent)  # valid at the roots of splay trees

    def _rotate(self, node: int, over: int) -> None:
        """Lift ``node`` above its parent ``over``."""
        above, up, down = self._above, self._up, self._down
        top = above[over]
        if up[top] == over:
            up[top] = node
        elif down[top] == over:
            down[top] = node
        if up[over] == node:
            up[over] = inner = down[node]
            down[node] = over
        else:
            down[over] = inner = up[node]
            up[node] = over
        if inner:
            above[inner] = over
        above[over], above[node] = node, top

    def _splay(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        above, up, down, colour = self._above, self._up, self._down, self._colour
        while (over := above[node]) and (up[over] == node or down[over] == node):
            top = above[over]
            if up[top] == over or down[top] == over:
                colour[node] = colour[top]
                if (up[over] == node) == (up[top] == over):
                    self._rotate(over, top)
                    self._rotate(node, over)
                else:
                    self._rotate(node, over)
                    self._rotate(node, top)
            else:
                colour[node] = colour[over]
                self._rotate(node, over)

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root; yields (deepest node, old colour) of each segment."""
        below, start = 0, node
        while node:
            self._splay(node)
            if self._colour[node] >= 0:
                yield node, self._colour[node]
            if deeper := self._down[node]:
                self._colour[deeper] = self._colour[node]
            self._down[node] = below
            below, node = node, self._above[node]
        self._splay(start)
        self._colour[start] = colour


def _near_repeats(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a text, as (start, end), that hold all but the first period of every run.

    In a run of period q each group of words from the second period on was last
    seen at most q words before, and there are at least ``3 * q - 3`` on end.
    """
    if len(words) < LEAST_WORDS:
        return
    groups = words[:1 - GROUP].astype(np.uint64)
    for i in range(1, GROUP):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - GROUP + 1 + i].astype(np.uint64)
    ordered = np.sort(groups)
    if (ordered[1:] != ordered[:-1]).all():
        return
    order = np.argsort(groups, kind="stable")
    same = groups[order[1:]] == groups[order[:-1]]
    distance = np.full(len(groups), len(words))
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    near = distance < len(words)
    for _ in range(3):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]])))
        starts, ends = edges[::2], edges[1::2]
        longest = np.repeat((ends - starts) // (LEAST_PERIODS - 1) + 1, ends - starts)
        near[near] = distance[near] <= longest
    edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]])))
    for start, end in zip(edges[::2], edges[1::2]):
        yield int(start), int(end) + GROUP - 1


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, length, period), in order.

    A run is at least ``LEAST_WORDS`` and ``LEAST_PERIODS`` periods long, and its
    period is the smallest it has.
    """
    found = set()
    for first, end in _near_repeats(words):
        part = words[first:end].tolist()
        automaton = SuffixLinks(part)
        paths = ColouredPaths(automaton.link)
        known: dict[int, int] = {}  # the end of the last stretch seen with each period
        for i, node in enumerate(automaton.prefixes):
            for deepest, before in paths.recolour(node, i):
                period = i - before
                if automaton.longest[deepest] < period or known.get(period, -1) >= i:
                    continue
                start, stop = first + i - 2 * period + 1, first + i + 1
                while start and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                known[period] = stop - first - 1
                if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.add((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with each run cut down to one period, instead of the text.

    Words are parted by spaces and the five ASCII control characters that break
    or tab lines.  Runs are counted in words and ordered by start, then period;
    runs may overlap.  Null and empty texts have no runs and an empty
    ``collapsed``.  Other columns stay; columns named like the new ones give way.
    """
    kept = [name for name in docs.columns if name not in (text, "runs", "collapsed")]

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for value in batch.column("__text"):
                # Bytes are split at just these separators, strings at others too.
                words = (value.as_py() or b"").split()
                numbers = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
                found = find_runs(numbers)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(without_repeats(words, found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept]
                + [pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                   pa.array(collapsed, pa.string())], names=[*kept, "runs", "collapsed"])

    given = docs.select(*kept, F.col(text).cast("binary").alias("__text"))
    schema = given.drop("__text").withColumns({"runs": F.array().cast(RUNS), "collapsed": F.lit("")}).schema
    return given.mapInArrow(process, schema)
