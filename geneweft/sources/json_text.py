"""Incremental JSON parsing within a task, preserving the raw text of each value."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

_NON_WHITESPACE = re.compile(r"\S")
_NUMBER_TAIL = re.compile(r"[\d.eE+-]*\Z")
# The decoder reports a truncated token at its start, at most this far from the end of the buffer.
_MAX_TOKEN_LENGTH = 12


class JsonCursor:
    """A forward-only cursor over chunked JSON text that discards consumed input."""

    def __init__(self, chunks: Iterable[str], strict: bool = True):
        self._chunks = iter(chunks)
        self._text = ""
        self._at = 0
        self._forgotten = 0
        self._decoder = json.JSONDecoder(strict=strict)

    def _read_more(self) -> bool:
        """At least double the unread buffer to avoid repeatedly decoding a long value."""
        parts, chars_read = [self._text[self._at :]], 0
        while (
            chars_read <= len(parts[0])
            and (chunk := next(self._chunks, None)) is not None
        ):
            parts.append(chunk)
            chars_read += len(chunk)
        if chars_read:
            self._text, self._at, self._forgotten = (
                "".join(parts),
                0,
                self._forgotten + self._at,
            )
        return chars_read > 0

    def _malformed(self, message: str, offset: int) -> ValueError:
        return ValueError(
            f"malformed JSON at character {self._forgotten + offset}: {message}"
        )

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of input."""
        while not (match := _NON_WHITESPACE.search(self._text, self._at)):
            self._at = len(self._text)
            if not self._read_more():
                return ""
        self._at = match.start()
        return match[0]

    def expect(self, expected: str) -> None:
        if (actual := self.peek()) != expected:
            raise self._malformed(f"expected {expected!r}, found {actual!r}", self._at)
        self._at += 1

    def members(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each object or array member. The caller must consume the member."""
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self._at += 1
                yield
        self.expect(closing)

    def names(self) -> Iterator[str]:
        """Yield each key of an object. The caller must consume the corresponding value."""
        for _ in self.members("{", "}"):
            if self.peek() != '"':
                raise self._malformed("expected a name", self._at)
            name = json.loads(self.value())
            self.expect(":")
            yield name

    def value(self) -> str:
        """Return the next value's raw text. Fail fast unless more input could fix the error."""
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                near_buffer_end = error.pos + _MAX_TOKEN_LENGTH >= len(self._text)
                if (
                    near_buffer_end or error.msg.startswith("Unterminated")
                ) and self._read_more():
                    continue
                raise self._malformed(error.msg, error.pos) from None
            # A number may continue in the next chunk.
            if not (_NUMBER_TAIL.match(self._text, end) and self._read_more()):
                start, self._at = self._at, end
                return self._text[start:end]

    def skip(self) -> None:
        """Skip the next value without buffering whole objects or arrays."""
        if self.peek() not in ("{", "["):
            self.value()
            return
        for _ in self.names() if self.peek() == "{" else self.members("[", "]"):
            self.skip()


def parse_members(record: str) -> list[tuple[str, str]]:
    """Return the key and raw value text of each member of a JSON object."""
    cursor = JsonCursor([record], strict=False)
    return [(name, cursor.value()) for name in cursor.names()]
