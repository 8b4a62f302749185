"""Multi-pattern glob matching with a multiword Shift-And automaton (Baeza-Yates and Gonnet, 1992).

All patterns are concatenated into one bit vector, with one bit per start state and per byte to match. Each input
byte shifts and masks the whole vector; wildcards are implemented as states with self-loops.

    *      any characters except /       ?       one character except /
    **     any characters                [a-z]   one of these ASCII characters
    \\*     the literal character         {a,b}   alternation; cannot be nested
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import flatten_bytes

NO_MATCH = -1
STATE_WORDS = 1 << 18

_ANY = frozenset(range(256))
_CONTINUATION = frozenset(range(0x80, 0xC0))
_SLASH = frozenset(b"/")
_ELEMENT = re.compile(r"\*\*+|\[[^\]]+\]|\\.|.", re.DOTALL)
_CHOICE_OR_ELEMENT = re.compile(rf"\{{([^{{}}\\]*)\}}|({_ELEMENT.pattern})", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", text)


def _expand_braces(pattern: str) -> Iterator[list[str]]:
    parts = (
        element and [element] or choice.split(",")
        for choice, element in _CHOICE_OR_ELEMENT.findall(pattern)
    )
    return (
        [element for part in combination for element in _ELEMENT.findall(part)]
        for combination in product(*parts)
    )


def _parse_char_class(char_class: str) -> set[int]:
    if not char_class.isascii():
        raise ValueError(f"A character class takes ASCII only, unlike [{char_class}]")
    ranges = re.findall(r"(.)(?:-(.))?", char_class, re.DOTALL)
    return {
        byte
        for first, last in ranges
        for byte in range(ord(first), ord(last or first) + 1)
    }


def _build_states(elements: Iterable[str]) -> list[tuple[set[int], set[int]]]:
    """Return the incoming-transition bytes and self-loop bytes for each state of one pattern."""
    states = [(set(), set())]
    for element in elements:
        if element[0] == "*":
            states[-1][1].update(_ANY - _SLASH if element == "*" else _ANY)
        elif element == "?":
            states.append((set(_ANY - _SLASH - _CONTINUATION), set(_CONTINUATION)))
        elif element[0] == "[" and len(element) > 1:
            states.append((_parse_char_class(element[1:-1]), set()))
        else:
            states += (({byte}, set()) for byte in element[-1].encode())
    return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


@dataclass(frozen=True)
class GlobAutomaton:
    enter: np.ndarray
    stay: np.ndarray
    initial: np.ndarray
    final: np.ndarray
    pattern_of_bit: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> GlobAutomaton:
        chains = [
            (pattern_idx, _build_states(elements))
            for pattern_idx, pattern in enumerate(patterns)
            for elements in _expand_braces(pattern)
        ]
        n_bits = 64 * (sum(len(states) for _, states in chains) // 64 + 1)
        enter, stay = np.zeros((2, 256, n_bits), bool)
        initial, final = np.zeros((2, n_bits), bool)
        pattern_of_bit = np.zeros(n_bits, np.int32)
        start_bit = 0
        for pattern_idx, states in chains:
            for bit, (enter_bytes, loop_bytes) in enumerate(states, start_bit):
                enter[list(enter_bytes), bit] = stay[list(loop_bytes), bit] = True
                pattern_of_bit[bit] = pattern_idx
            initial[start_bit] = final[start_bit + len(states) - 1] = True
            start_bit += len(states)
        return cls(
            _pack_bits(enter),
            _pack_bits(stay),
            _pack_bits(initial),
            _pack_bits(final),
            pattern_of_bit,
        )

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each string, or ``NO_MATCH``."""
        data, offsets = flatten_bytes(strings)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        matches = np.empty(len(strings), np.int32)
        batch_size = max(1, STATE_WORDS // len(self.initial))
        for start in range(0, len(strings), batch_size):
            indices = longest_first[start : start + batch_size]
            accepted = (
                self._run(
                    data, offsets[indices], offsets[indices + 1] - offsets[indices]
                )
                & self.final
            )
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            matches[indices] = np.where(
                accepted.any(axis=1), self.pattern_of_bit[bits.argmax(axis=1)], NO_MATCH
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton on a batch. Inputs must be sorted longest first, so the active ones form a prefix."""
        states = np.tile(self.initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            active = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:n_active] = shifted & self.enter[byte] | active & self.stay[byte]
        return states
