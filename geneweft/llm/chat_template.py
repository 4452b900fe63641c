"""The chat template: turn delimiters, and escaping to prevent special token injection.

    <s>[SYS]rules[/SYS][INST]question[/INST][REPLY]answer</s>[ROLE]tool[/ROLE]output[/TURN]

In message text and role names, backslashes are doubled and a backslash is inserted after the first
character of each special token. The result contains no special tokens and unescapes losslessly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
# Opening and closing delimiters for each built-in role.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Custom roles are rendered with an explicit role name.
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *sum(TURN_DELIMITERS.values(), ()),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)

_SPECIAL_TOKEN_RE = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_SEQUENCE_RE = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in TURN_DELIMITERS.items()}


def escape(text: str) -> str:
    return _SPECIAL_TOKEN_RE.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_RE.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the prefix, escaped text and suffix of a turn."""
    prefix, suffix = TURN_DELIMITERS.get(role) or (
        ROLE_OPEN + escape(role) + ROLE_CLOSE,
        TURN_CLOSE,
    )
    return prefix, escape(text), suffix


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a formatted conversation or conversation part."""
    segments = _SPECIAL_TOKEN_RE.split(formatted)
    custom_role = ""
    for opening, content, closing in zip(
        segments[1::2], segments[2::2], segments[3::2]
    ):
        if (opening, closing) == (ROLE_OPEN, ROLE_CLOSE):
            custom_role = unescape(content)
        elif (opening, closing) == (ROLE_CLOSE, TURN_CLOSE):
            yield custom_role, unescape(content)
        elif (opening, closing) in _ROLE_BY_DELIMITERS:
            yield _ROLE_BY_DELIMITERS[opening, closing], unescape(content)
        elif content:
            raise ValueError(f"text between {opening} and {closing} belongs to no turn")
