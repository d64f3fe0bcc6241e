"""Exact similarity join of sets under the Jaccard distance, within one task.

The Jaccard distance is a metric.  Pivots split the sets into Voronoi
regions; the triangle inequality tells which sets near a border must also be
looked at from the other side; regions are joined in the same way until they
are small or hang together.  Where pivots do not separate the sets, as when all
are equally far apart, only sets that share one of their rarest elements are
compared.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

SMALL = 48
PIVOTS = 6
ROUNDING = 1e-9


class MetricJoin:
    """Links between sets given as concatenated elements.

    `elements[offsets[i]:offsets[i + 1]]` are those elements of set i that
    may occur in other sets; `sizes` are the full set sizes.  Two sets link
    when 100 * intersection >= percent * union.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int):
        distinct, self.elements = np.unique(elements, return_inverse=True)
        self.offsets, self.sizes, self.percent = offsets, sizes, percent
        self.reach = 1 - percent / 100
        self.marked = np.zeros(len(distinct), bool)
        self.label = np.arange(len(sizes))
        self.links: list[tuple[int, int]] = []
        frequency = np.bincount(self.elements, minlength=len(distinct))
        total = np.concatenate([[0], np.cumsum(frequency[self.elements])])
        self.central = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(sizes, 1)
        owner = np.repeat(np.arange(len(sizes)), np.diff(offsets))
        self.rare_first = self.elements[np.lexsort((self.elements, frequency[self.elements], owner))]
        # Of two similar sets, one of the first `asked` elements of the larger is
        # among the first `told` of the smaller.  Elements of one set only come first.
        unique = sizes - np.diff(offsets)
        self.asked = np.maximum(0, sizes + -percent * sizes // 100 + 1 - unique)
        self.told = np.maximum(0, sizes + -2 * percent * sizes // (100 + percent) + 1 - unique)

    def compare(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Distances from `pivot` to `others`; sets within reach are linked."""
        own = self.elements[self.offsets[pivot]:self.offsets[pivot + 1]]
        self.marked[own] = True
        starts, stops = self.offsets[others], self.offsets[others + 1]
        ends = np.cumsum(stops - starts)
        at = np.arange(ends[-1]) + np.repeat(starts - (ends - (stops - starts)), stops - starts)
        hits = np.concatenate([[0], np.cumsum(self.marked[self.elements[at]])])
        self.marked[own] = False
        common = hits[ends] - hits[ends - (stops - starts)]
        union = self.sizes[others] + self.sizes[pivot] - common
        for other in others[100 * common >= self.percent * union]:
            if self.label[other] != self.label[pivot]:
                self.links.append((pivot, int(other)))
                self.label[self.label == self.label[other]] = self.label[pivot]
        return 1 - common / union

    def first_elements(self, members: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rarest elements of each member and whose they are."""
        n = counts[members]
        at = np.arange(n.sum()) + np.repeat(self.offsets[members] - (np.cumsum(n) - n), n)
        return self.rare_first[at], np.repeat(members, n)

    def sweep(self, members: np.ndarray) -> None:
        """Compare members that share a rare element and are not yet in one component."""
        asked, asking = self.first_elements(members, self.asked)
        told, telling = self.first_elements(members, self.told)
        order = np.argsort(told, kind="stable")
        told, telling = told[order], telling[order]
        low, high = np.searchsorted(told, asked), np.searchsorted(told, asked, "right")
        # Where an element's sets all share a component there is nothing to find.
        change = np.concatenate([[0], np.cumsum(self.label[telling][1:] != self.label[telling][:-1]), [0]])
        mixed = high > low
        mixed[mixed] = ((change[high[mixed] - 1] != change[low[mixed]])
                        | (self.label[telling[low[mixed]]] != self.label[asking[mixed]]))
        low, high, asking = low[mixed], high[mixed], asking[mixed]
        starts = np.flatnonzero(np.diff(asking, prepend=-1))
        for start, stop in pairwise([*starts, len(asking)]):
            pivot = asking[start]
            others = np.unique(np.concatenate([telling[a:b] for a, b in zip(low[start:stop], high[start:stop], strict=True)]))
            others = others[self.label[others] != self.label[pivot]]
            if len(others):
                self.compare(pivot, others)

    def join(self, members: np.ndarray) -> None:
        """Find links until all linked members share a component."""
        waiting = [members]
        while waiting:
            members = waiting.pop()
            if (self.label[members] == self.label[members[:1]]).all():
                continue
            regions = self.regions(members) if len(members) > SMALL else [members]
            if max(map(len, regions)) > len(members) / 2:
                self.sweep(members)
            else:
                waiting += regions

    def regions(self, members: np.ndarray) -> list[np.ndarray]:
        """Link the pivots, and split the other members into Voronoi regions
        with all that may be similar to a set in them."""
        pivot, distances, pivots = members[np.argmax(self.central[members])], [], []
        for _ in range(PIVOTS):
            pivots.append(pivot)
            distances.append(self.compare(pivot, members))
            pivot = members[np.argmax(np.min(distances, axis=0))]
        distance, rest = np.stack(distances, 1), ~np.isin(members, pivots)
        members, distance = members[rest], distance[rest]
        home = distance.argmin(1)
        nearest = distance.min(1)
        found = []
        for j in range(PIVOTS):
            if (home == j).any():
                radius = distance[home == j, j].max()
                window = np.minimum(nearest + 2 * self.reach, radius + self.reach) + ROUNDING
                found.append(members[distance[:, j] <= window])
        return found
