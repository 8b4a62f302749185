"""Deterministic weighted finite-state transducers.

Arcs store weight names rather than values. The names accumulate along a path, so a transducer can be
compiled once and its weights fitted afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: Hashable
    weights: tuple[str, ...] = ()


class Transducer(NamedTuple):
    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that the output of each is the input to the next."""

    def step(states: tuple, symbol: Hashable) -> Arc:
        next_states, weight_names = [], ()
        for transducer, state in zip(transducers, states, strict=True):
            arc = transducer.step(state, symbol)
            next_states.append(arc.state)
            symbol = arc.output
            weight_names = weight_names + arc.weights
        return Arc(tuple(next_states), symbol, weight_names)

    return Transducer(tuple(transducer.start for transducer in transducers), step)


def build_transition_table(
    transducer: Transducer, alphabet: Iterable[Hashable]
) -> list[dict[Hashable, Arc]]:
    """Return the outgoing arcs of every reachable state, indexed by state ID. The start state has ID 0."""
    alphabet, states, state_ids, table = (
        list(alphabet),
        [transducer.start],
        {transducer.start: 0},
        [],
    )
    while len(table) < len(states):
        arcs = {
            symbol: transducer.step(states[len(table)], symbol) for symbol in alphabet
        }
        for arc in arcs.values():
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append(
            {
                symbol: arc._replace(state=state_ids[arc.state])
                for symbol, arc in arcs.items()
            }
        )
    return table
