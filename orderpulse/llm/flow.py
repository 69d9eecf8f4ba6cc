"""Allocate quotas to weighted sources and fill them from shared document pools using min-cost flow."""

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
SourcePattern = tuple[Source, ...]

# Number of steps per epoch in which a pattern's marginal token cost increases.
COST_STEPS = 16


def allocate_capped_shares(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    shares = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        shares[source] = min(
            budget * positive_weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget = budget - shares[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the number of tokens each pattern supplies to each of its sources, solved as a min-cost max-flow.

    A pattern can supply up to ``max_epochs`` times its size. Its marginal token cost increases with the number of
    epochs already consumed, so the total cost is convex and repetition is spread as evenly as the quotas allow.
    Only these supply edges have a cost, so the successive shortest path algorithm reduces to adding their capacity
    step by step, cheapest first, and augmenting until no augmenting path remains.
    """
    network = _FlowNetwork(sizes, quotas)
    active_patterns = list(sizes)
    for step in range(max_epochs * COST_STEPS):
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.send(
                pattern,
                sizes[pattern] * (step + 1) // COST_STEPS
                - sizes[pattern] * step // COST_STEPS,
            )
        ]
    return network.flow


class _FlowNetwork:
    """Tracks the current flow from patterns to sources and the residual capacity (``room``) of each source's quota."""

    def __init__(
        self, patterns: Mapping[SourcePattern, int], quotas: Mapping[Source, int]
    ):
        self.room = dict(quotas)
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self.feeders = {source: [] for source in quotas}
        for pattern in patterns:
            for source in pattern:
                self.feeders[source].append(pattern)
        # Saturated sources with no augmenting path. They can be skipped permanently, as residual capacity never grows.
        self.closed = set()

    def send(self, pattern: SourcePattern, amount: int) -> bool:
        """Push up to ``amount`` more tokens from the pattern, and return whether the full amount was routed."""
        while amount and (path := self._path_to_room(pattern)):
            backward_edges = [
                (supplier, source) for (supplier, _), (_, source) in zip(path, path[1:])
            ]
            end_source = path[0][1]
            bottleneck = min(
                amount,
                self.room[end_source],
                *(self.flow[supplier][source] for supplier, source in backward_edges),
            )
            for supplier, source in path:
                self.flow[supplier][source] += bottleneck
            for supplier, source in backward_edges:
                self.flow[supplier][source] -= bottleneck
            self.room[end_source] -= bottleneck
            amount -= bottleneck
        return not amount

    def _path_to_room(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find a shortest augmenting path by BFS and return its forward edges in reverse order, or an empty list.

        Each pattern after ``start`` reroutes flow away from the preceding source on the path.
        """
        paths = {
            source: [(start, source)] for source in start if source not in self.closed
        }
        queue = deque(paths)
        if unsaturated_sources := [source for source in queue if self.room[source]]:
            return paths[unsaturated_sources[0]]
        while queue:
            saturated_source = queue.popleft()
            for supplier in (
                supplier
                for supplier in self.feeders[saturated_source]
                if self.flow[supplier][saturated_source]
            ):
                for source in supplier:
                    if source not in paths and source not in self.closed:
                        paths[source] = [(supplier, source), *paths[saturated_source]]
                        if self.room[source]:
                            return paths[source]
                        queue.append(source)
        self.closed.update(paths)
        return []
