"""Allocate tokens from source membership patterns to per-source quotas using min-cost flow.

The network has one node per membership pattern and per source, so it stays small regardless of
corpus size. A pattern can supply any of its sources, but each token counts toward only one quota.
"""

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# The convex repetition cost is piecewise linear, with this many segments per epoch.
_STEPS_PER_EPOCH = 32


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            total * active_weights[source] / remaining_weight, Fraction(caps[source])
        )
        total -= shares[source]
        remaining_weight -= active_weights[source]
    return shares


def route_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Return the maximum flow into the quotas that has the lowest repetition cost.

    Reading a pattern ``e`` times costs ``size * e**2``, modeled as one supply arc per epoch step,
    with increasing costs. All other arcs have zero cost, so augmenting in step order is equivalent
    to the successive shortest path algorithm for min-cost flow.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * _STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            supply = (
                size * (step + 1) // _STEPS_PER_EPOCH - size * step // _STEPS_PER_EPOCH
            )
            while supply and (sent := network.augment(pattern, supply)):
                supply -= sent
    return network.flow


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.flow: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
        self._unmet = dict(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, pattern: Pattern, supply: int) -> int:
        """Push tokens along one augmenting path, rerouting flow from saturated sources."""
        paths = {
            source: [(pattern, source)]
            for source in pattern
            if source not in self._dead_ends
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._unmet[source]:
                return self._send(paths[source], supply)
            for supplier in self.flow[source]:
                for neighbor in supplier:
                    if neighbor not in paths and neighbor not in self._dead_ends:
                        paths[neighbor] = [*paths[source], (supplier, neighbor)]
                        queue.append(neighbor)
        self._dead_ends.update(paths)
        return 0

    def _send(self, path: list[tuple[Pattern, Source]], supply: int) -> int:
        target = path[-1][1]
        reverse_arcs = [
            (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
        ]
        amount = min(
            supply, self._unmet[target], *(self.flow[s][p] for p, s in reverse_arcs)
        )
        self._unmet[target] -= amount
        for pattern, source in path:
            self.flow[source][pattern] = self.flow[source].get(pattern, 0) + amount
        for pattern, source in reverse_arcs:
            self.flow[source][pattern] -= amount
            if not self.flow[source][pattern]:
                del self.flow[source][pattern]
        return amount
