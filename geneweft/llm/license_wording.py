"""Word-level verification of text blocks against license templates.

A license *name* must match exactly after both sides are normalized: introductory phrases become
"under", and stop words such as "the" or "version" are dropped. Longer templates use sequence
alignment and tolerate differences in words that do not identify the license.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

from geneweft.llm.license_templates import Template

# Every notice contains or is adjacent to one of these terms, so text far from them can be skipped.
LEGAL_TERMS = (
    r"licen[cs]|copyright|permission|redistribut|rights\W+reserved|public\W+domain|gpl"
    r"|creative\W+commons|cc\W+by|cc0|(?:released|distributed|available)\W+under"
)
LEGAL_TERM_RE = re.compile(f"(?i){LEGAL_TERMS}")
# Adding or removing a negation invalidates a match. Adding or removing a variant in the opening
# words indicates a different license.
NEGATIONS = {"no", "non", "not"}
VARIANTS = {"affero", "lesser", "library"}
# Stop words ignored when matching license names.
FILLER_WORDS = {
    *"a an conditions gnu license licensed licenses of terms the v ver version".split()
}

# Maximum word counts for a name, the opening of a longer template, and a passage.
_NAME_WORDS = 12
_OPENING_WORDS = 40
_PASSAGE_WORDS = 300
# Maximum gap between matched words in a passage. Full texts allow 1/50 of their length if larger.
_MAX_GAP = 8
# Split common compounds, such as ShareAlike or GPLv3, into separate tokens.
_WORD_RE = re.compile(
    r"(?i)share(?=alike)|non(?=commercial)|no(?=deriv)|[al]?gpl(?=v)|\d+(?:\.\d+)*|[^\W\d_]+"
)
# Patterns for a field label, an SPDX expression, and what may follow an identifier in one.
_LICENSE_FIELD_RE = re.compile(
    r"""(?i)licen[cs]e(?:-identifier)?["']?[ \t]*[:=][ \t"'(]*"""
)
_SPDX_EXPRESSION_RE = re.compile(r"[\w.+-]+(?:[ )]+(?i:or|and|with)[ (]+[\w.+-]+)*")
_OPERAND_END_RE = re.compile(
    r"(?i)(?:-only|-or-later)?[ \t]*(?:$|[^\w \t]|(?:or|and|with)\b|licen)"
)
_NAME_CONTINUATION_RE = re.compile(r"(?i)-(?!only|or-later|licen)\w| no attribution")
_OPENING_TERM_RE = re.compile(
    r"(?i)(?:licen[cs]ed|released|distributed|available)\W{1,8}under\Z"
)
_NEW_LINE_RE = re.compile(r"\n\W*[A-Z]")
_CLOSING_TERM_RE = re.compile(r"(?i)\W{1,8}licen[cs]")
_NEGATION_RE = re.compile(
    r"(?i)(?:\b(?:not|never|neither|nor|cannot|no longer)|n['’]t)"
    r"(?:[\s*#/]+(?!except|but|unless|only|other)[\w-]+(?:\.\d+)?){0,6}[\s*#/]+\Z"
)


class Word(NamedTuple):
    plain: str
    start: int
    end: int
    in_field: bool = False


def read_words(text: str, start: int, end: int) -> list[Word]:
    """Tokenize the text between ``start`` and ``end`` into complete, normalized words."""
    # Look ahead to detect whether the last word or version number is truncated.
    matches = _WORD_RE.finditer(text, start, end + 2)
    return [Word(_normalize_word(m[0]), *m.span()) for m in matches if m.end() <= end]


def read_citations(text: str, start: int, end: int) -> list[Word]:
    """Tokenize for name matching, dropping stop words and normalizing introductions to "under".

    A name is introduced by a literal "under", a field such as ``License:``, or an "or"/"and"
    continuing either. Field expressions are read in full, and only their words set ``in_field``.
    """
    labels = {
        label.start(): label.end()
        for label in _LICENSE_FIELD_RE.finditer(text, start, end)
    }
    expressions = {
        pos: _SPDX_EXPRESSION_RE.match(text, stop) for pos, stop in labels.items()
    }
    field_spans = [(pos, match.end()) for pos, match in expressions.items() if match]
    words = read_words(text, start, max([end, *(stop for _, stop in field_spans)]))
    tokens, since_under = [], math.inf
    for word in words:
        word = word._replace(
            in_field=any(pos <= word.start < stop for pos, stop in field_spans)
        )
        starts_field = word.start in labels
        extends_list = word.plain in ("or", "and") and (
            word.in_field or since_under < _NAME_WORDS
        )
        if starts_field or extends_list:
            word = word._replace(plain="under")
        # Emit a single "under" for phrases such as "under the terms and conditions of".
        if (
            word.plain in FILLER_WORDS
            or not since_under
            and word.plain in ("under", "identifier")
        ):
            continue
        since_under = 0 if word.plain == "under" else since_under + 1
        tokens.append(word)
    return tokens


def is_negated(text: str, start: int) -> bool:
    """Return whether the notice at ``start`` is negated earlier in its clause."""
    negation = _NEGATION_RE.search(text, max(start - 120, 0), start)
    return bool(negation) and not _NEW_LINE_RE.search(text, negation.start(), start + 1)


class CompiledTemplate:
    """A template tokenized for matching. Its ``form`` is "name", "passage" or "text"."""

    def __init__(self, template: Template, index: int, min_coverage: float):
        self.template = template
        self.number = index
        full_span = (0, len(template.wording))
        n_words = len(_WORD_RE.findall(template.wording))
        self.form = ("name", "passage", "text")[
            (n_words > _NAME_WORDS) + (n_words > _PASSAGE_WORDS)
        ]
        self.read = read_citations if self.form == "name" else read_words
        self.words = [word.plain for word in self.read(template.wording, *full_span)]
        self.fewest_words = math.ceil(
            len(self.words) * (self.form == "name" or min_coverage)
        )
        required_words = read_words(template.naming, 0, len(template.naming))
        self._naming = {self.words.index(word.plain) for word in required_words}

    def notices(
        self, text: str, block: list[Word]
    ) -> Iterator[tuple[int, int, list, list]]:
        """Yield ``(start, end, missing_words, added_words)`` for each notice in a block."""
        words = [word.plain for word in block]
        size = len(self.words)
        if self.form == "name":
            for i in range(len(words)):
                if words[i : i + size] == self.words and _is_license_reference(
                    text, block[i : i + size]
                ):
                    yield block[i].start, block[i + size - 1].end, [], []
            return
        while matched := self._aligned(words):
            start, end, used = (
                min(matched.values()),
                max(matched.values()) + 1,
                {*matched.values()},
            )
            missing = {i: word for i, word in enumerate(self.words) if i not in matched}
            added = {i - start: words[i] for i in range(start, end) if i not in used}
            words[start:end] = [""] * (end - start)
            changes_meaning = (
                word in NEGATIONS
                and i < max(matched)
                or word in VARIANTS
                and i < _OPENING_WORDS
                for i, word in [*missing.items(), *added.items()]
            )
            if not any(changes_meaning) and self._naming <= matched.keys():
                yield block[start].start, block[end - 1].end, [*missing.values()], [
                    *added.values()
                ]

    def _aligned(self, words: list[str]) -> dict[int, int]:
        """Map template word indices to indices in ``words``, or return ``{}`` if too few match."""
        template_words = self.words
        ngrams = {*words, *pairwise(words)}
        n_unigrams = sum(word in ngrams for word in template_words)
        n_bigrams = sum(bigram in ngrams for bigram in pairwise(template_words))
        # Licenses share most of their words, but far fewer bigrams.
        if n_unigrams < self.fewest_words or n_bigrams < self.fewest_words // 2:
            return {}
        anchor = SequenceMatcher(
            None, words, template_words, autojunk=False
        ).find_longest_match()
        max_gap = max(_MAX_GAP, len(template_words) // 50)
        margin = max_gap + len(template_words) // 4
        offset = max(anchor.a - anchor.b - margin, 0)
        window = words[offset : anchor.a - anchor.b + len(template_words) + margin]

        passages: list[list] = []
        matcher = SequenceMatcher(None, window, template_words, autojunk=False)
        for run in matcher.get_matching_blocks()[:-1]:
            if (
                not passages
                or run.a - passages[-1][-1].a - passages[-1][-1].size > max_gap
            ):
                passages.append([])
            passages[-1].append(run)
        best_runs = max(passages, key=lambda passage: sum(run.size for run in passage))
        matched = {
            run.b + i: offset + run.a + i for run in best_runs for i in range(run.size)
        }
        return matched if len(matched) >= self.fewest_words else {}


def _normalize_word(word: str) -> str:
    word = word.lower().replace("licenc", "licens").removesuffix(".0")
    return "derivatives" if word == "derivs" else word


def _is_license_reference(text: str, name: list[Word]) -> bool:
    """Return whether the words form a complete name that refers to a license, not a place."""
    start, end = name[0].start, name[-1].end
    if _NAME_CONTINUATION_RE.match(text, end):
        return False
    if name[0].in_field:
        return bool(
            _OPERAND_END_RE.match(text, end)
            or LEGAL_TERM_RE.search(text, name[0].end, end)
        )
    prefix = _OPENING_TERM_RE.search(text, max(start - 20, 0), name[0].end)
    return bool(
        prefix
        or LEGAL_TERM_RE.search(text, start, end)
        or _CLOSING_TERM_RE.match(text, end)
    )
