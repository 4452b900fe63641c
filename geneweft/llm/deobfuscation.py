"""Normalize leetspeak, inserted spacing and repeated letters with a noisy-channel model.

Each input character has a few candidate decodings: itself, a letter it resembles, or epsilon
(deletion) if it is padding or a repeat. The candidates form a lattice. Viterbi decoding selects
the path that minimizes the channel cost plus the cost under a character language model.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from geneweft.llm.batches import (
    rebatch_by_size,
    from_bytes,
    from_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    to_bytes,
    append_trailing_space,
)
from geneweft.llm.character_model import (
    BOUNDARY,
    TEXT_BYTES_PER_BATCH,
    WORD_START,
    CharacterModel,
    Pieces,
    advance_history,
    compute_histories,
    to_symbols,
)

# Maps each digit or symbol to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Characters inserted between the letters of a word to obfuscate it.
PADDING = " \t.-_*~"

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 2.5
_PADDING_COST = 1.0
_DOUBLED_CHAR_COST = 4.0
_ELONGATION_COST = 0.3
# Clean text rarely has a digit next to a letter, or a symbol directly before one.
_INSERTION_COST = 4.0
# A gap between pieces is nearly always a word boundary, so it costs more to drop than other padding.
_SPLIT_COST = 5.0
# The language model assigns no cost to symbols, so a symbol-only word would beat any decoding.
# Each symbol not decoded as a letter is therefore scored as a random choice, once a word has too
# many of them to be ordinary punctuation or a small number.
_SIGN_COST = _LOOKALIKE_COST + np.log(len(LOOKALIKES))
_UNUSUAL_SIGNS = 3

# Approximate number of characters to build lattices for at a time.
_POINTS_PER_DECODE = 100_000
# Longer lattices are too rare to benefit from vectorization and are decoded individually.
_LONGEST_IN_STEP = 256
# Output label for a deleted character.
EPSILON = 0xFFFFFFFF

_LOOKALIKE_TABLE = np.zeros((129, 2), np.uint32)
for _sign, _letters in LOOKALIKES.items():
    _LOOKALIKE_TABLE[ord(_sign), : len(_letters)] = list(map(ord, _letters))
_IS_PADDING = np.isin(np.arange(129), list(PADDING.encode()))


def deobfuscate(df: DataFrame, model: CharacterModel) -> DataFrame:
    """Replace ``text`` with its most likely decoding, lowercased. Nulls become empty strings."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
            texts = deobfuscate_texts(batch["text"], model).cast(batch["text"].type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return df.mapInArrow(decode_batches, df.schema)


def deobfuscate_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely decoding of each text.

    Each distinct piece is decoded once, in isolation. Adjacent pieces that may be fragments of one
    word are then decoded again in a shared lattice.
    """
    pieces = Pieces(texts)
    isolated_points, offsets = _deobfuscate_pieces(pieces, model)
    is_continuation = _find_word_continuations(pieces, isolated_points, offsets, model)
    fragments = np.flatnonzero(is_continuation | np.roll(is_continuation, -1))
    merged_points, ends = _decode_pieces(
        pieces, pieces.indices[fragments], is_continuation[fragments], model
    )
    indices = pieces.indices.copy()
    indices[fragments] = len(offsets) - 1 + np.arange(len(fragments))
    is_emitted = merged_points != EPSILON
    decoded_pieces = from_code_points(
        np.append(isolated_points, merged_points[is_emitted]),
        np.append(offsets, len(isolated_points) + lengths_to_offsets(is_emitted)[ends]),
    )
    data, starts = to_bytes(decoded_pieces.take(indices))
    return from_bytes(data, starts[pieces.text_offsets])


def _deobfuscate_pieces(
    pieces: Pieces, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded code points of all pieces, without trailing spaces, and their offsets."""
    points = pieces.points.copy()
    suspect_positions = _detect_obfuscation(pieces, model)
    suspect_ids = sorted_distinct(
        np.searchsorted(pieces.offsets, suspect_positions, "right") - 1
    )
    positions = concat_ranges(
        pieces.offsets[suspect_ids], np.diff(pieces.offsets)[suspect_ids]
    )
    points[positions] = _decode_pieces(
        pieces, suspect_ids, np.zeros(len(suspect_ids), bool), model
    )[0]
    points[pieces.offsets[1:] - 1] = EPSILON
    is_emitted = points != EPSILON
    return points[is_emitted], lengths_to_offsets(is_emitted)[pieces.offsets]


def _find_word_continuations(
    pieces: Pieces, alone: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Flag pieces that may continue the previous word, given their isolated decodings (``alone``).

    A piece qualifies if removing the gap makes its first letters, the only ones affected, more
    likely. A gain of half the removal cost is enough, since the next gap may add to it. A gap next
    to an obfuscated piece is always a candidate, as that decoding may depend on its neighbour.
    """
    # Padding-only pieces count as part of a gap.
    non_padding = np.flatnonzero(~_IS_PADDING.take(alone, mode="clip"))
    bounds = np.searchsorted(non_padding, offsets)
    positions = np.flatnonzero((np.diff(bounds) > 0)[pieces.indices])
    left = pieces.indices[positions[:-1]]
    right = pieces.indices[positions[1:]]

    piece_ids = np.arange(len(offsets) - 1)
    symbols = np.insert(to_symbols(alone), offsets[1:], BOUNDARY)
    history = compute_histories(symbols)
    starts = offsets[:-1] + piece_ids
    end_histories = history[
        np.maximum(np.append(0, non_padding + 1)[bounds[1:]] + piece_ids, starts)
    ]
    first, second, third = (symbols.take(starts + i, mode="clip") for i in range(3))
    prefixes = first.astype(np.int64) << 16 | second.astype(np.int64) << 8 | third
    gaps = pa.array(
        end_histories[left].astype(np.int64) << 24 | prefixes[right]
    ).dictionary_encode()
    has_enough_gain = (
        _gap_removal_gain(gaps.dictionary.to_numpy(), model) > _SPLIT_COST / 2
    )

    original_pieces = from_code_points(pieces.points, pieces.offsets)
    is_obfuscated = pc.not_equal(
        append_trailing_space(from_code_points(alone, offsets)), original_pieces
    )
    is_obfuscated = is_obfuscated.to_numpy(zero_copy_only=False)
    is_candidate = (
        has_enough_gain[gaps.indices.to_numpy()]
        | is_obfuscated[left]
        | is_obfuscated[right]
    )
    is_candidate &= np.diff(offsets_to_segment_ids(pieces.text_offsets)[positions]) == 0
    is_continuation = np.zeros(len(pieces.indices), bool)
    is_continuation[
        concat_ranges(
            positions[:-1][is_candidate] + 1, np.diff(positions)[is_candidate]
        )
    ] = True
    return is_continuation


def _gap_removal_gain(gaps: np.ndarray, model: CharacterModel) -> np.ndarray:
    """Return the model cost saved by removing each gap, encoded as three symbols on either side."""
    merged_history = (gaps >> 24).astype(np.uint32)
    split_history = np.full_like(merged_history, WORD_START)
    in_word = merged_history != WORD_START
    gain = model.cost(merged_history, np.full(len(gaps), BOUNDARY, np.uint8))
    in_word &= gaps >> 16 & 0xFF != BOUNDARY
    gain *= in_word
    for shift in (16, 8, 0):
        symbol = (gaps >> shift).astype(np.uint8)
        symbol_gain = model.cost(split_history, symbol) - model.cost(
            merged_history, symbol
        )
        # Do not penalize an unlikely word ending, since another fragment may follow.
        gain += in_word * np.where(
            symbol == BOUNDARY, np.maximum(symbol_gain, 0), symbol_gain
        )
        in_word &= symbol != BOUNDARY
        split_history = advance_history(split_history, symbol)
        merged_history = advance_history(merged_history, symbol)
    return gain


def _decode_pieces(
    pieces: Pieces,
    piece_ids: np.ndarray,
    is_continuation: np.ndarray,
    model: CharacterModel,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an output label for each character of the given pieces, and each piece's end offset.

    A continuation shares a lattice with the previous piece, whose trailing space is dropped.
    """
    ends_lattice = ~np.roll(is_continuation, -1)
    lengths = np.diff(pieces.offsets)[piece_ids] - 1 + ends_lattice
    points = pieces.points[concat_ranges(pieces.offsets[piece_ids], lengths)]
    offsets = lengths_to_offsets(lengths)
    starts, ends = offsets[:-1], offsets[1:]
    opens = np.zeros(len(points), bool)
    opens[starts[~is_continuation]] = True
    # Apply the split cost once per gap, even if the gap contains padding-only pieces.
    has_content = (
        np.diff(lengths_to_offsets(~_IS_PADDING.take(points, mode="clip"))[offsets]) > 0
    )
    is_gap = np.zeros(len(points), bool)
    is_gap[starts[is_continuation & has_content] - 1] = True

    # Never split a lattice, so its decoding is independent of its position in the text and its batch.
    lattice_starts = np.flatnonzero(opens)
    chunk_bounds = lattice_starts[
        np.flatnonzero(np.diff(lattice_starts // _POINTS_PER_DECODE)) + 1
    ]
    for chunk in (slice(*span) for span in pairwise([0, *chunk_bounds, len(points)])):
        points[chunk] = decode_best_paths(
            points[chunk], opens[chunk], is_gap[chunk], model
        )
    points[ends[ends_lattice] - 1] = EPSILON
    return points, ends


def decode_best_paths(
    points: np.ndarray, opens: np.ndarray, is_gap: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return each character's label on the minimum-cost path, for lattices of any length."""

    @lru_cache(maxsize=1 << 14)
    def get_transition_costs(history: int) -> memoryview:
        return memoryview(
            model.cost(np.full(256, history), np.arange(256, dtype=np.uint8))
        )

    symbol_word_ids = list(_label_symbol_only_words(points, opens, is_gap))
    offsets = np.flatnonzero(np.append(opens, True))
    flags = _compute_context_flags(points, opens, is_gap, symbol_word_ids)
    lengths = np.diff(offsets)
    decoded = np.empty_like(points)
    is_short = np.repeat(lengths <= _LONGEST_IN_STEP, lengths)
    decoded[is_short] = viterbi(
        *_build_arcs(points[is_short], flags[:, is_short]), opens[is_short], model
    )
    for i in np.flatnonzero(lengths > _LONGEST_IN_STEP):
        span = slice(offsets[i], offsets[i + 1])
        decoded[span] = _viterbi_single_lattice(
            _iter_arc_windows(points[span], flags[:, span]), get_transition_costs
        )
    # A number is either fully decoded as a word or left unchanged.
    for word_ids in symbol_word_ids:
        decoded = np.where(
            (word_ids > 0) & np.isin(word_ids, word_ids[_is_digit(decoded)]),
            points,
            decoded,
        )
    return decoded


def _is_digit(points: np.ndarray) -> np.ndarray:
    return (points >= ord("0")) & (points <= ord("9"))


def _is_lookalike(points: np.ndarray) -> np.ndarray:
    return _LOOKALIKE_TABLE[:, 0].take(points, mode="clip") > 0


def _find_droppable_padding(points: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Flag runs of padding that precede a letter or lookalike. Runs never cross ``closes``."""
    is_padding = _IS_PADDING.take(points, mode="clip") & ~closes
    non_padding = points[~is_padding]
    is_word_char = (to_symbols(non_padding) != BOUNDARY) | _is_lookalike(non_padding)
    return is_padding & is_word_char[lengths_to_offsets(~is_padding)[:-1]]


def _label_symbol_only_words(
    points: np.ndarray, opens: np.ndarray, is_gap: np.ndarray
) -> Iterator[np.ndarray]:
    """Label the lookalikes in symbol-only words with a word id, and all other characters with 0.

    Yields two arrays: one treating padding as a word boundary, and one as part of the word.
    """
    is_letter = to_symbols(points) != BOUNDARY
    is_lookalike = _is_lookalike(points)
    for in_word in (
        is_letter | is_lookalike,
        is_letter | is_lookalike | _IS_PADDING.take(points, mode="clip"),
    ):
        word_ids = np.cumsum(opens | is_gap | ~in_word)
        n_letters, n_lookalikes = (
            np.bincount(word_ids, mask)[word_ids] for mask in (is_letter, is_lookalike)
        )
        yield word_ids * (
            is_lookalike & (n_letters == 0) & (n_lookalikes >= _UNUSUAL_SIGNS)
        )


def _detect_obfuscation(pieces: Pieces, model: CharacterModel) -> np.ndarray:
    """Return the character positions that suggest obfuscation. Pieces with none skip decoding."""
    points = pieces.points
    symbols = to_symbols(pieces.points)
    is_letter = symbols != BOUNDARY
    is_lookalike = _is_lookalike(points)
    closes = np.zeros(len(points), bool)
    closes[pieces.offsets[1:] - 1] = True
    is_inner_padding = _find_droppable_padding(points, closes) & np.roll(is_letter, 1)

    # Deleting a repeat only helps if it, or the next letter, costs more than the deletion.
    repeats = np.flatnonzero(is_letter[1:] & (points[1:] == points[:-1])) + 1
    history = compute_histories(symbols)
    surprisal = np.maximum(
        *(model.cost(history[idx], symbols[idx]) for idx in (repeats, repeats + 1))
    )
    is_suspect_repeat = (surprisal > _DOUBLED_CHAR_COST) | (
        points[repeats + 1] == points[repeats]
    )
    return np.concatenate(
        [np.flatnonzero(is_lookalike | is_inner_padding), repeats[is_suspect_repeat]]
    )


def build_lattice(
    points: np.ndarray, opens: np.ndarray, is_gap: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidate labels per character and their costs; invalid arcs cost infinity.

    ``opens`` marks the start of each lattice, whose last character is never deleted.
    ``is_gap`` marks the gaps between pieces.
    """
    return _build_arcs(
        points,
        _compute_context_flags(
            points, opens, is_gap, list(_label_symbol_only_words(points, opens, is_gap))
        ),
    )


def _compute_context_flags(
    points: np.ndarray,
    opens: np.ndarray,
    is_gap: np.ndarray | bool,
    symbol_word_ids: list[np.ndarray],
) -> np.ndarray:
    """Compute the context that a character's arcs need beyond its two neighbours on each side."""
    closes = np.roll(opens, -1)
    is_droppable = _find_droppable_padding(points, closes)
    in_symbol_word = np.logical_or(*symbol_word_ids)
    return np.stack(np.broadcast_arrays(closes, is_gap, is_droppable, in_symbol_word))


def _iter_arc_windows(
    points: np.ndarray, flags: np.ndarray
) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(points), _POINTS_PER_DECODE):
        overlap = min(start, 2)
        padded_window = slice(start - overlap, start + _POINTS_PER_DECODE + 2)
        arcs = _build_arcs(points[padded_window], flags[:, padded_window])
        yield [values[overlap : overlap + _POINTS_PER_DECODE] for values in arcs]


def _build_arcs(points: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    closes, is_gap, is_droppable, in_symbol_word = flags
    prev_points = np.pad(points, (1, 0))[:-1]
    next_points = np.pad(points, (0, 1))[1:]
    is_letter, prev_is_letter, next_is_letter = (
        to_symbols(values) != BOUNDARY for values in (points, prev_points, next_points)
    )
    letters = _LOOKALIKE_TABLE.take(points, axis=0, mode="clip")
    labels = np.column_stack([points, letters, np.full_like(points, EPSILON)])

    costs = np.full(labels.shape, np.inf)
    is_digit = _is_digit(points)
    costs[:, 0] = _INSERTION_COST * (
        (letters[:, 0] > 0) & next_is_letter | is_digit & prev_is_letter
    )
    costs[:, 1:3][letters > 0] = _LOOKALIKE_COST
    costs[is_droppable, 3] = _PADDING_COST
    costs[:, 3] += is_gap * (_SPLIT_COST - _PADDING_COST)
    is_repeat = (is_letter | (letters[:, 0] > 0)) & (points == prev_points)
    is_elongated = (points == next_points) | np.pad(is_repeat, (1, 0))[:-1]
    costs[is_repeat, 3] = np.where(
        is_elongated[is_repeat], _ELONGATION_COST, _DOUBLED_CHAR_COST
    )
    costs[closes, 3] = np.inf
    costs[:, [0, 3]] += _SIGN_COST * in_symbol_word[:, None]
    return labels, costs


def viterbi(
    labels: np.ndarray, costs: np.ndarray, opens: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return each character's label on the minimum-cost path; ``opens`` marks lattice starts.

    All lattices advance in lockstep. Of the paths through a lattice that reach the same history,
    only the lowest-cost one is kept, so the search is exact.
    """
    closes = np.roll(opens, -1)
    is_allowed = np.isfinite(costs)
    position = np.flatnonzero(opens)
    history = np.full(len(position), WORD_START, np.uint32)
    total_cost = np.zeros(len(position))
    active = np.arange(len(position))
    backpointers = []
    while len(active):
        path, arc = np.nonzero(is_allowed[position[active]])
        parent = active[path]
        position = position[parent]
        history = history[parent]
        total_cost = total_cost[parent]
        label = labels[position, arc]
        total_cost += costs[position, arc]
        emitting = np.flatnonzero(label != EPSILON)
        symbol = to_symbols(label[emitting])
        total_cost[emitting] += model.cost(history[emitting], symbol)
        history[emitting] = advance_history(history[emitting], symbol)

        state = position << 24 | np.where(closes[position], 0, history)
        order = np.lexsort((total_cost, state))
        best = order[np.diff(state[order], prepend=-1) != 0]
        backpointers.append((position[best], label[best], parent[best]))
        active = np.flatnonzero(~closes[position[best]])
        position = position[best] + 1
        history = history[best]
        total_cost = total_cost[best]

    decoded = np.zeros(len(labels), np.uint32)
    on_path = np.zeros(0, np.int64)
    for position, label, parent in reversed(backpointers):
        on_path = np.append(on_path, np.flatnonzero(closes[position]))
        decoded[position[on_path]] = label[on_path]
        on_path = parent[on_path]
    return decoded


def _viterbi_single_lattice(
    windows: Iterable[list], get_transition_costs: Callable[[int], memoryview]
) -> array:
    """Run Viterbi decoding on one lattice of any length, carrying states across windows."""

    def commit_path(path: tuple) -> None:
        reversed_labels = []
        while path:
            label, path = path
            reversed_labels.append(label)
        decoded.extend(reversed(reversed_labels))

    # Map each history to the cost of its best path and that path's uncommitted labels.
    decoded = array("I")
    states = {WORD_START: (0.0, ())}
    for labels, costs in windows:
        is_allowed = np.isfinite(costs)
        labels = labels[is_allowed]
        arcs = zip(
            labels.tolist(), to_symbols(labels).tolist(), costs[is_allowed].tolist()
        )
        for n_arcs in is_allowed.sum(axis=1).tolist():
            char_arcs = list(islice(arcs, n_arcs))
            next_states = {}
            for history, (path_cost, path) in sorted(states.items()):
                for label, symbol, cost in char_arcs:
                    total_cost = path_cost + cost
                    next_history = history
                    if label != EPSILON:
                        total_cost += get_transition_costs(history)[symbol]
                        extended_history = history << 8 & 0xFFFFFF | symbol
                        next_history = (
                            WORD_START if symbol == BOUNDARY else extended_history
                        )
                    if (
                        next_history not in next_states
                        or total_cost < next_states[next_history][0]
                    ):
                        next_states[next_history] = total_cost, (label, path)
            states = next_states
            if len(states) == 1:
                ((history, (total_cost, path)),) = states.items()
                commit_path(path)
                states[history] = total_cost, ()
    commit_path(min(states.values(), key=lambda state: state[0])[1])
    return decoded
