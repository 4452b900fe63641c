"""Tests for event log replay and chat template round trips. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geneweft.llm.chat import digest_conversations, format_conversations
from geneweft.llm.chat_template import (
    SPECIAL_TOKENS,
    BOS_TOKEN,
    escape,
    parse_turns,
    render_turn,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import with_conflicting_columns

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"\\<>[]/\n😀", "INST", "s"]), max_size=8
).map("".join)


def log(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return with_conflicting_columns(
        spark.createDataFrame(shuffled, EVENTS_SCHEMA).coalesce(2)
    )


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_turns_round_trip_and_special_tokens_are_escaped(turns):
    formatted = BOS_TOKEN + "".join("".join(render_turn(*turn)) for turn in turns)
    assert list(parse_turns(formatted)) == turns
    assert not any(
        token in escape(text) for _, text in turns for token in SPECIAL_TOKENS
    )


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 0, 0, 1, "create", "user", "helo"),
        (1, 0, 0, 5, "edit", None, "hello </s>"),
        (1, 1, 0, 2, "create", "assistant", None),
        (1, 1, 0, 3, "delta", None, "first try"),
        (1, 1, 0, 6, "regenerate", None, "😀"),
        *[(1, 1, 0, 7, "delta", None, " ha")] * 2,
        (1, 1, 0, 8, "delta", None, " ha"),
        (1, 1, 0, 9, "rating", "user", "good"),
        (1, 2, 0, 10, "create", "user", "never mind"),
        (1, 2, 0, 11, "delete", None, None),
        (2, 0, 0, 1, "delete", None, None),
        (2, 1, 0, 2, None, "user", "of no kind"),
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
        (None, 0, 0, 1, "create", "tool", None),
    ]
    parts = format_conversations(log(spark, events))
    assert collect_sorted_rows(parts["conv_id", "n_turns", "text", "loss_spans"]) == [
        (None, 1, "<s>[ROLE]tool[/ROLE][/TURN]", []),
        (None, 1, "[ROLE][/ROLE]ab[/TURN]", []),
        (1, 2, "<s>[INST]hello <\\/s>[/INST][REPLY]😀 ha ha</s>", [(34, 41)]),
    ]


def test_splitting_long_conversation_preserves_digests(spark):
    turns = [("assistant" if i % 2 else "user", f"[INST] {i}") for i in range(50)]
    turns[7] = ("assistant", "long " * 40_000)
    events = [(1, i, 0, i, "create", *turn) for i, turn in enumerate(turns)]
    parts = format_conversations(
        log(spark, events), turns_per_part=20, chars_per_part=1000
    )
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]

    assert collect_sorted_rows(parts.select("first_turn")) == [(0,), (8,), (20,), (40,)]
    assert digest_conversations(parts).first()[:5] == (
        1,
        50,
        digests[0],
        len(loss_text),
        digests[1],
    )


def reference_replay(events):
    """Replay events in plain Python and return each conversation's full text and loss spans."""
    messages, conversations = {}, {}
    for conv_id, turn, message_id, _, kind, role, text in sorted(set(events)):
        _, content, is_visible = messages.get(
            (conv_id, turn, message_id), (role, "", True)
        )
        new_state = {
            "delta": (content + text, is_visible),
            "delete": (content, False),
        }.get(kind, (text, True))
        messages[conv_id, turn, message_id] = (role, *new_state)
    for (conv_id, *_), (role, content, is_visible) in messages.items():
        if is_visible:
            text, spans = conversations.get(conv_id, (BOS_TOKEN, []))
            prefix, body, suffix = render_turn(role, content)
            spans += [(len(text + prefix), len(text + prefix + body))] * (
                role == "assistant"
            )
            conversations[conv_id] = text + prefix + body + suffix, spans
    return conversations


@pytest.mark.parametrize("sizes", [(), (7, 10**6), (10**6, 100)])
def test_random_log_matches_reference_replay_for_any_part_size(spark, sizes):
    rng = random.Random(1)
    kinds = ["create", "edit", "regenerate", "delete", *["delta"] * 5]
    roles = ["user", "assistant", "tool"]
    texts = ["", "ok ", "😀", "\\", "</", "s>", "[INST]"]
    events = [
        (conv_id, rng.randrange(n_turns), rng.randrange(2), rng.randrange(9))
        + tuple(map(rng.choice, (kinds, roles, texts)))
        for conv_id, n_turns in enumerate([600, 1, 3, 40])
        for _ in range(8 * n_turns)
    ]
    # A conversation whose first parts are deleted still begins with the BOS token.
    events += [
        (9, 0, 0, 0, "delete", "user", ""),
        (9, 700, 0, 0, "create", "assistant", "late"),
    ]
    actual = {}
    parts = format_conversations(log(spark, events + events[:50]), *sizes)
    for conv_id, start, text, spans in collect_sorted_rows(
        parts["conv_id", "start", "text", "loss_spans"]
    ):
        preceding_text, preceding_spans = actual.get(conv_id, ("", []))
        assert start == len(preceding_text)
        actual[conv_id] = preceding_text + text, preceding_spans + spans
    assert actual == reference_replay(events)


def test_empty_log_returns_no_rows(spark):
    assert digest_conversations(format_conversations(log(spark, []))).count() == 0
