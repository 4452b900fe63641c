r"""Match many globs at once with a bit-parallel Shift-And automaton.

A glob must match the entire text:

    *       any characters except ``/`` and ``?``, so it stays within a host or a path segment
    **      any characters
    ?       one character except ``/`` and ``?``
    [a-z_]  one character in the set; ``[!a-z_]`` negates the set
    \x      the literal character x

Each glob has one start bit, plus one bit for every character it requires. The bits of all globs
are packed contiguously into as many 64-bit words as needed. A character ``c`` advances every glob
in one step, ``state = (state << 1) & enter[c] | state & stay[c]``, where ``stay`` marks the bits
followed by a star. There is no backtracking, so no glob or text can cause pathological run times.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from geneweft.llm.batches import to_code_points

_GLOB_TOKEN_RE = re.compile(r"\*+|\[!?(?:\\.|[^\]\\])+\]|\\.|.", re.DOTALL)
_CLASS_MEMBER_RE = re.compile(r"(\\.|.)(?:-(\\.|.))?", re.DOTALL)
# A character class: a negation flag and its inclusive code point ranges.
CharClass = tuple[bool, tuple[tuple[int, int], ...]]
_ANY_CHAR: CharClass = (True, ())
_SEGMENT_CHAR: CharClass = (True, ((ord("/"),) * 2, (ord("?"),) * 2))
# Sized so that the states of one batch of texts fit in the CPU cache.
_WORDS_PER_STEP = 1 << 15
# Below this many words, a NumPy call per character is not worth the overhead.
_FEW_WORDS = 32
_ONE, _TOP = np.uint64(1), np.uint64(63)


def escape(text: str) -> str:
    """Return a glob that matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


@dataclass(frozen=True)
class GlobAutomaton:
    # The first code point of each equivalence class (characters that all globs treat alike).
    classes: np.ndarray
    # One transition mask per class.
    enter: np.ndarray
    stay: np.ndarray
    # Masks of every glob's start bit and accept bit.
    start: np.ndarray
    accept: np.ndarray
    # The index of each glob's last bit.
    last_bits: np.ndarray

    @classmethod
    def compile(cls, globs: Sequence[str]) -> GlobAutomaton:
        """Compile the globs. Raises ``ValueError`` on an unclosed bracket or trailing backslash."""
        enter_bits = defaultdict(list)
        stay_bits = defaultdict(list)
        first_bits, last_bits, bit = [], [], -1
        for glob in globs:
            first_bits.append(bit := bit + 1)
            for token in _GLOB_TOKEN_RE.findall(glob):
                if token in ("[", "\\"):
                    raise ValueError(f"unfinished {token} in the glob {glob}")
                if token[0] == "*":
                    stay_bits[_SEGMENT_CHAR if token == "*" else _ANY_CHAR].append(bit)
                else:
                    enter_bits[_parse_char_class(token)].append(bit := bit + 1)
            last_bits.append(bit)

        spans = [span for _, spans in (*enter_bits, *stay_bits) for span in spans]
        classes = np.unique(
            [0, *(low for low, _ in spans), *(high + 1 for _, high in spans)]
        )
        n_words = max(bit, 0) // 64 + 1

        def build_mask(bits: list[int]) -> np.ndarray:
            flags = np.zeros(64 * n_words, bool)
            flags[bits] = True
            return np.packbits(flags, bitorder="little").view("<u8")

        def build_class_masks(bits_by_class: dict[CharClass, list[int]]) -> np.ndarray:
            masks = np.zeros((len(classes), n_words), np.uint64)
            for (negated, spans), bits in bits_by_class.items():
                in_range = np.zeros(len(classes), bool)
                for low, high in spans:
                    in_range |= (classes >= low) & (classes <= high)
                masks[in_range != negated] |= build_mask(bits)
            return masks

        endpoint_fields = (
            build_mask(first_bits),
            build_mask(last_bits),
            np.array(last_bits, np.int64),
        )
        return cls(
            classes,
            build_class_masks(enter_bits),
            build_class_masks(stay_bits),
            *endpoint_fields,
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob per text, or -1. Texts must be non-null."""
        points, offsets = to_code_points(texts)
        class_lookup = (
            np.searchsorted(self.classes, np.arange(points.max(initial=0) + 1), "right")
            - 1
        )
        symbols = class_lookup.astype(np.int32)[points]
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.full(len(texts), -1, np.int32)
        batch_size = max(1, _WORDS_PER_STEP // len(self.start))
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            accepted = self._run(symbols, offsets[rows], lengths[rows]) & self.accept
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - _ONE))
            matches[rows] = np.where(
                bits != 0, np.searchsorted(self.last_bits, lowest_set_bit), -1
            )
        return matches

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state of each text. Texts must be sorted by descending length."""
        states = np.tile(self.start, (len(starts), 1))
        position = 0
        while (n_active := np.count_nonzero(lengths > position)) * len(
            self.start
        ) >= _FEW_WORDS:
            state = states[:n_active]
            symbol = symbols[starts[:n_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP
            shifted &= self.enter.take(symbol, axis=0)
            state &= self.stay.take(symbol, axis=0)
            state |= shifted
            position += 1
        for row in range(n_active):
            remaining = symbols[starts[row] + position : starts[row] + lengths[row]]
            states[row] = self._run_alone(states[row], remaining)
        return states

    def _run_alone(self, state_words: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run the automaton on one long text, using Python integers as multiword masks."""

        def to_int(mask: np.ndarray) -> int:
            return int.from_bytes(mask.tobytes(), sys.byteorder)

        state = to_int(state_words)
        masks = {
            s: (to_int(self.enter[s]), to_int(self.stay[s])) for s in np.unique(symbols)
        }
        for enter, stay in map(masks.__getitem__, memoryview(symbols)):
            state = state << 1 & enter | state & stay
        return np.frombuffer(
            state.to_bytes(state_words.nbytes, sys.byteorder), np.uint64
        )


def _parse_char_class(token: str) -> CharClass:
    if token == "?":
        return _SEGMENT_CHAR
    if token[0] != "[":
        return False, ((ord(token[-1]),) * 2,)
    negated = token[1] == "!" and token != "[!]"
    members = _CLASS_MEMBER_RE.findall(token[1 + negated : -1])
    return negated, tuple(
        (ord(low[-1]), ord((high or low)[-1])) for low, high in members
    )
