"""Infer a probabilistic automaton from example strings using ALERGIA (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

END_SYMBOL = ""
# Additive smoothing: the total pseudocount per state, which reserves probability mass for unseen characters.
_SMOOTHING = 2.0
_ALPHABET_SIZE = 96


@dataclass(eq=False)
class _State:
    """A state with its next-symbol counts (including the end symbol) and outgoing transitions."""

    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with start state 0. A character unseen at a state leaves the state unchanged."""

    counts: list[Counter]
    targets: list[dict[str, int]]

    def log_likelihood(self, text: str) -> float:
        """Return the base-2 log-likelihood of ``text``, including the end symbol."""
        transitions, state, total = self._steps, 0, 0.0
        for symbol in (*text, END_SYMBOL):
            log_prob, state = transitions[state].get(symbol) or transitions[state][None]
            total += log_prob
        return total

    @cached_property
    def _steps(self) -> list[dict[str | None, tuple[float, int]]]:
        """Per-state transition table of symbol -> (log probability, next state). The None key covers unseen symbols."""
        return [
            {
                symbol: (_log_probability(counts, symbol), targets.get(symbol, state))
                for symbol in (*counts, None)
            }
            for state, (counts, targets) in enumerate(zip(self.counts, self.targets))
        ]


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge states whose suffix distributions do not differ significantly.

    Uses red-blue state merging: blue (candidate) states are visited in descending order of frequency. Each is merged
    into the compatible red (finalized) state with the highest likelihood, or promoted to red if there is none.
    """
    root = _build_prefix_tree(examples)
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    red_states = {root: 0}
    while frontier := [
        (red, symbol)
        for red in red_states
        for symbol, child in red.children.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[symbol]
        if compatible_states := [
            red for red in red_states if _are_compatible(red, state, tolerance)
        ]:
            parent.children[symbol] = max(
                compatible_states, key=lambda red: _log_likelihood(red, state)
            )
            _merge_states(state, parent.children[symbol])
        else:
            red_states[state] = len(red_states)
    targets = [
        {symbol: red_states[child] for symbol, child in state.children.items()}
        for state in red_states
    ]
    return Automaton([state.counts for state in red_states], targets)


def _log_probability(counts: Counter, symbol: str) -> float:
    return math.log2(
        (counts[symbol] + _SMOOTHING / _ALPHABET_SIZE) / (counts.total() + _SMOOTHING)
    )


def _log_likelihood(model: _State, observed: _State) -> float:
    return sum(
        count * _log_probability(model.counts, symbol)
        for symbol, count in observed.counts.items()
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _are_compatible(red_state: _State, blue_state: _State, tolerance: float) -> bool:
    """Check that next-symbol frequencies agree within the Hoeffding bound for both states and matching descendants."""
    stack = [(red_state, blue_state)]
    while stack:
        a, b = stack.pop()
        n_a, n_b = a.counts.total(), b.counts.total()
        bound = tolerance * (n_a**-0.5 + n_b**-0.5)
        if any(
            abs(a.counts[symbol] / n_a - b.counts[symbol] / n_b) > bound
            for symbol in a.counts | b.counts
        ):
            return False
        stack += [
            (a.children[symbol], child)
            for symbol, child in b.children.items()
            if symbol in a.children
        ]
    return True


def _merge_states(blue_state: _State, red_state: _State) -> None:
    stack = [(blue_state, red_state)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((child, target.children[symbol]))
