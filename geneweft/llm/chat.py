"""Convert a chat service's event log into formatted conversations with a loss mask.

An event is ``(conv_id, turn, message_id, seq, kind, role, text)``. Messages are ordered by ``turn``
and then ``message_id``, and the events of a message by ``seq``. The event kinds are:

    create, edit, regenerate   overwrite the message content with ``text``
    delta                      append ``text``, as in a streamed response
    delete                     remove the message until a create, edit or regenerate restores it
"""

from __future__ import annotations

import hashlib
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geneweft.llm.batches import MEGABYTE, rebatch_by_size
from geneweft.llm.chat_template import BOS_TOKEN, parse_turns, render_turn, unescape
from geneweft.operators.joins import join_lookup
from geneweft.operators.partitioning import get_shuffle_partitions
from geneweft.sources.scratch import materialize

_NUMBERS = ("conv_id", "turn", "message_id", "seq")
_STRINGS = ("kind", "role", "text")
_PARTS_SCHEMA = """
    conv_id bigint, first_turn bigint, first_message_id bigint, n_turns bigint, text string,
    n_chars bigint, loss_spans array<struct<start: bigint, end: bigint>>
"""
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""
_ROWS_PER_BATCH = 2000


def format_conversations(
    events: DataFrame, turns_per_part: int = 256, chars_per_part: int = 4 * MEGABYTE
) -> DataFrame:
    """Replay the event log and render the final state of each message (see ``chat_template``).

    Returns ``(conv_id, first_turn, first_message_id, n_turns, start, text, loss_spans)``. Most
    conversations fit in one row. Longer ones are split into parts at turn boundaries, every
    ``turns_per_part`` turn numbers and after ``chars_per_part`` characters, to distribute them
    across tasks and limit row size. Concatenating the parts in ``start`` order gives the same text
    for any part size. ``start`` and ``loss_spans`` are zero-based code point offsets into that
    full text. The loss spans cover only assistant text.

    Duplicate events are applied once, and ties in ``seq`` are broken by kind, role and text.
    Events with an unknown or null kind are skipped. Null text is treated as empty, and long text
    is not truncated. A message takes its latest non-null role, defaulting to the empty string.
    Null numeric keys sort last: messages with a null ``turn`` form a final part, and events with a
    null ``conv_id`` form one conversation. Conversations with no remaining messages are omitted,
    so an empty log gives an empty result. Other columns are ignored.
    """
    normalized = events.select(
        *(F.col(name).cast("bigint") for name in _NUMBERS),
        *(
            F.make_valid_utf8(F.col(name).cast("string")).alias(name)
            for name in _STRINGS
        ),
    ).withColumn("section", F.expr(f"turn DIV {turns_per_part}"))
    partitioned = normalized.repartition(
        get_shuffle_partitions(events.sparkSession), "conv_id", "section"
    )

    def replay_events(rows: Iterator[tuple]) -> Iterator[dict]:
        for _, section_events in groupby(
            rows, lambda event: (event.conv_id, event.section)
        ):
            yield from _render_parts(section_events, chars_per_part)

    sort_keys = map(F.asc_nulls_last, _NUMBERS + _STRINGS)
    return _assign_part_offsets(
        materialize(
            _map_partitions_batched(
                partitioned.sortWithinPartitions(*sort_keys),
                replay_events,
                _PARTS_SCHEMA,
            )
        )
    )


def _assign_part_offsets(parts: DataFrame) -> DataFrame:
    """Prepend BOS to each conversation's first part and compute offsets from part lengths only."""
    keyed_parts = parts.withColumn(
        "place", F.struct("conv_id", "first_turn", "first_message_id")
    )
    sort_keys = map(F.asc_nulls_last, ("first_turn", "first_message_id"))
    conversation_window = Window.partitionBy("conv_id").orderBy(*sort_keys)
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed_parts.select(
        "place", F.sum("n_chars").over(preceding_window).alias("before")
    ).dropna()
    offset_sql = f"(coalesce(before, 0) + {len(BOS_TOKEN)})"
    return join_lookup(keyed_parts, materialize(offsets), "place", "left").selectExpr(
        *("conv_id", "first_turn", "first_message_id", "n_turns"),
        f"if(before IS NULL, 0, {offset_sql}) AS start",
        f"if(before IS NULL, '{BOS_TOKEN}' || text, text) AS text",
        f"transform(loss_spans, s -> struct(s.start + {offset_sql} AS start, s.end + {offset_sql} AS end))"
        " AS loss_spans",
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for round-trip validation.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.
    ``turns_sha256`` covers each role and text, both followed by a newline. ``loss_sha256`` covers
    the unescaped text in the loss spans. Hashing is sequential, so all parts of a conversation
    are streamed through a single task, one at a time.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, conversation in groupby(rows, lambda part: part.conv_id):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conversation:
                formatted_chars += len(part.text)
                for role, text in parse_turns(part.text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in part.loss_spans:
                    start = span["start"] - part.start
                    end = span["end"] - part.start
                    text = unescape(part.text[start:end])
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_hash.hexdigest(),
                "formatted_chars": formatted_chars,
            }

    partitioned = parts.repartition(
        get_shuffle_partitions(parts.sparkSession), "conv_id"
    )
    return _map_partitions_batched(
        partitioned.sortWithinPartitions("conv_id", "start"),
        compute_digests,
        _DIGESTS_SCHEMA,
    )


def _resolve_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Return a message's final role and text, or None if it is deleted or was never written."""
    role, chunks, deleted = "", [], False
    for event, _ in groupby(events):
        if event.kind in ("create", "edit", "regenerate"):
            chunks, deleted = [event.text or ""], False
        elif event.kind == "delta":
            chunks.append(event.text or "")
        elif event.kind == "delete":
            deleted = True
        else:
            continue
        role = role if event.role is None else event.role
    return (role, "".join(chunks)) if chunks and not deleted else None


@dataclass
class _ConversationPart:
    # The (conv_id, turn, message_id) key of the part's first message.
    first: tuple
    pieces: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    length: int = 0

    def add(self, role: str, text: str) -> None:
        prefix, body, suffix = render_turn(role, text)
        start = self.length + len(prefix)
        if role == "assistant":
            self.loss_spans.append({"start": start, "end": start + len(body)})
        self.pieces.append(prefix + body + suffix)
        self.length += len(self.pieces[-1])

    def row(self) -> dict:
        return dict(zip(("conv_id", "first_turn", "first_message_id"), self.first)) | {
            "n_turns": len(self.pieces),
            "text": "".join(self.pieces),
            "n_chars": self.length,
            "loss_spans": self.loss_spans,
        }


def _render_parts(
    section_events: Iterable[tuple], chars_per_part: int
) -> Iterator[dict]:
    part = None
    for message_key, events in groupby(section_events, lambda event: event[:3]):
        if message := _resolve_message_events(events):
            part = part or _ConversationPart(message_key)
            part.add(*message)
            if part.length >= chars_per_part:
                yield part.row()
                part = None
    if part:
        yield part.row()


def _map_partitions_batched(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows, buffering a few megabytes of text at a time."""
    schema = StructType.fromDDL(schema_ddl)
    input_columns = df.columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record = namedtuple("record", input_columns)
        records = (
            record(*values)
            for batch in rebatch_by_size(batches, 4 * MEGABYTE)
            for values in zip(*batch.to_pydict().values())
        )
        buffer, buffered_chars = [], 0
        for row in transform(records):
            buffer.append(row)
            buffered_chars += len(row.get("text", ""))
            if len(buffer) >= _ROWS_PER_BATCH or buffered_chars >= 4 * MEGABYTE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
