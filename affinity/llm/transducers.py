"""Composable weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Step = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: list[dict[str, tuple[int, str, float]]]

    @classmethod
    def of(
        cls, symbols: Sequence[str], start: Hashable, transition: Step
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in symbols:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weight
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output to ``other`` and multiplying the weights."""

        def transition(
            states: tuple[int, int], symbol: str
        ) -> tuple[Hashable, str, float]:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of(list(self.arcs[0]), (0, 0), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight of each arc traversed."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
