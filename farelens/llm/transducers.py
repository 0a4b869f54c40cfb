"""Weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


class Transducer:
    """A transducer defined by a `start` state, `transitions(state, symbol)` and final weights.

    Weights are multiplied along a path and summed across paths. State ids are assigned (0 is the
    start state) and arcs are cached lazily, when an input first reaches them. A composition of
    several transducers therefore stores only the few state combinations that are visited.
    """

    def __init__(
        self,
        start: Hashable,
        transitions: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ):
        self._moves = transitions
        self._final_weight = final_weight
        self._states, self._numbers = [start], {start: 0}
        self._arcs: list[dict[str, list[Arc]]] = [{}]

    def arcs(self, state: int, symbol: str) -> list[Arc]:
        """Return the outgoing arcs for a state id and input symbol."""
        cache = self._arcs[state]
        if symbol not in cache:
            transitions = self._moves(self._states[state], symbol)
            cache[symbol] = [
                (self._number(target), *rest) for target, *rest in transitions
            ]
        return cache[symbol]

    def final_weight(self, state: int) -> float:
        """Return the final weight for a state id."""
        return self._final_weight(self._states[state])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer that feeds this one's output into `other`."""

        def transitions(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for target, intermediate, weight in self.arcs(pair[0], symbol):
                for other_target, output, other_weight in other.arcs(
                    pair[1], intermediate
                ):
                    yield (target, other_target), output, weight * other_weight

        def final_weight(pair: tuple[int, int]) -> float:
            return self.final_weight(pair[0]) * other.final_weight(pair[1])

        return type(self)((0, 0), transitions, final_weight)

    def total_weight(self, lattice: Iterable[Sequence[tuple[str, float]]]) -> float:
        """Sum the weights of all paths, given weighted candidate symbols at each input position."""
        state_weights = {0: 1.0}
        for candidates in lattice:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, symbol_weight in candidates:
                    for target, _, weight in self.arcs(state, symbol):
                        next_weights[target] += state_weight * symbol_weight * weight
            state_weights = next_weights
        return sum(
            weight * self.final_weight(state) for state, weight in state_weights.items()
        )

    def _number(self, state: Hashable) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._arcs.append({})
        return self._numbers[state]
