"""Composition and table-driven execution of deterministic weighted finite-state transducers."""

from collections.abc import Callable, Hashable
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Transducer(NamedTuple):
    """A start state and a transition function, ``arc``, mapping ``(state, symbol)`` to ``(next_state, output, weight)``."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]


class CompiledTransducer(NamedTuple):
    """A transducer stored as lookup tables indexed by state and input symbol. State 0 is the start state."""

    following: list[list[int]]
    written: np.ndarray
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight at each input position."""
        visited = accumulate(
            symbols.tolist(),
            lambda state, symbol: self.following[state][symbol],
            initial=0,
        )
        states = np.fromiter(visited, np.int64, len(symbols))
        return self.written[states, symbols], self.weights[states, symbols]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each consumes the previous one's output. Weights are multiplied."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def arc(states: tuple, symbol: int) -> tuple[tuple, int, float]:
            first_state, first_output, first_weight = first.arc(states[0], symbol)
            second_state, second_output, second_weight = second.arc(
                states[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight * second_weight,
            )

        return Transducer((first.start, second.start), arc)

    return reduce(compose_pair, transducers)


def compile_transducer(transducer: Transducer, n_symbols: int) -> CompiledTransducer:
    """Build lookup tables for all states reachable with input symbols in ``range(n_symbols)``."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    while len(arcs) < len(states):
        arcs.append(
            [transducer.arc(states[len(arcs)], symbol) for symbol in range(n_symbols)]
        )
        for state, _, _ in arcs[-1]:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
    return CompiledTransducer(
        [[state_ids[state] for state, _, _ in row] for row in arcs],
        np.array([[output for _, output, _ in row] for row in arcs]),
        np.array([[weight for _, _, weight in row] for row in arcs]),
    )
