"""License notice detection using conditional compression.

A block containing a license's text compresses much better when Zstandard uses that text as a raw
dictionary. Blocks around legal terms are compressed with every template that could fit in them.
Templates are ranked by bytes saved, and the resulting candidates are verified word by word (see
``license_wording``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geneweft.llm.batches import MEGABYTE, rebatch_by_size
from geneweft.llm.corpus import select_texts
from geneweft.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from geneweft.llm.license_wording import (
    LEGAL_TERM_RE,
    Word,
    CompiledTemplate,
    is_negated,
)

# A template is a candidate if it saves at least this fraction of the bytes it saves on its own
# text. Names must match in full, so they can use a higher threshold.
_WINNING_SHARE, _WINNING_SHARE_OF_NAMES = 0.2, 0.6
# Number of characters on either side of a legal term to search for a license name.
_NAME_WINDOW = 100
# A license grant within this many characters overrides an "all rights reserved" notice.
_GRANT_WINDOW = 1000
_FINDINGS_SCHEMA = """findings array<struct<
    license: string, category: string, start: bigint, end: bigint, bytes_saved: bigint,
    coverage: double, missing_words: array<string>, added_words: array<string>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, licenses, category, findings)`` for every row, without a shuffle.

    A finding is either an exact match on a license name or SPDX identifier, or a fuzzy match on a
    passage or full text. A fuzzy match must contain at least ``min_coverage`` of the template's
    words in order, include all its required keywords, and have no meaning-changing differences.
    Negated notices are ignored, as is "all rights reserved" near a grant. Each finding reports its
    zero-based code point offsets, the bytes saved by the template, and the exact words missing and
    added. When notices overlap, the one with the most matching words is kept, with ties broken by
    most bytes saved and then by template order. ``licenses`` lists the distinct licenses, and
    ``category`` is the most restrictive, even if the text offers a choice of licenses.

    Texts that are null, empty or have no notice get empty lists and a null category. Texts are
    never truncated. Null and duplicate IDs are passed through. Other columns are ignored regardless
    of name. Empty input produces an empty result.
    """
    templates = standard_templates() if templates is None else list(templates)
    for template in templates:
        if template.category not in CATEGORIES or not LEGAL_TERM_RE.search(
            template.wording
        ):
            raise ValueError(
                f"{template.license} needs a known category and one of LEGAL_TERMS"
            )
    schema = StructType.fromDDL(f"doc_id bigint, {_FINDINGS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, min_coverage)
        for batch in rebatch_by_size(batches, MEGABYTE):
            texts = batch["text"].to_pylist()
            findings = [scanner.findings(text) if text else [] for text in texts]
            yield pa.record_batch([batch["doc_id"], findings], schema=arrow_schema)

    prefiltered_text = F.when(F.col("text").rlike(LEGAL_TERM_RE.pattern), F.col("text"))
    matched_categories = F.array_intersect(F.lit(list(CATEGORIES)), "findings.category")
    return (
        select_texts(docs)
        .withColumn("text", prefiltered_text)
        .mapInArrow(scan_partition, schema)
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
            F.try_element_at(matched_categories, F.lit(-1)).alias("category"),
            "findings",
        )
    )


class LicenseScanner:
    """Scanner for license notices that reuses its compressors across the texts in a task."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        compiled = [
            CompiledTemplate(template, i, min_coverage)
            for i, template in enumerate(templates)
        ]
        by_form = groupby(sorted(compiled, key=lambda t: t.form), lambda t: t.form)
        self._shelves = [_TemplateGroup(list(group)) for _, group in by_form]

    def findings(self, text: str) -> list[dict]:
        term_offsets = [match.start() for match in LEGAL_TERM_RE.finditer(text)]
        candidates = (
            (compiled, block, bytes_saved)
            for group in self._shelves
            for block in group.blocks(text, term_offsets)
            for bytes_saved, compiled in group.winners(block)
        )
        return confirm_findings(text, candidates)


def confirm_findings(
    text: str, candidates: Iterator[tuple[CompiledTemplate, list[Word], int]]
) -> list[dict]:
    """Verify ``(template, block, bytes_saved)`` candidates and return the accepted findings."""
    scored_findings = []
    for compiled, block, bytes_saved in candidates:
        for start, end, missing, added in compiled.notices(text, block):
            match_score = len(compiled.words) - 2 * len(missing) - len(added)
            finding = {
                "license": compiled.template.license,
                "category": compiled.template.category,
                "start": start,
                "end": end,
                "bytes_saved": bytes_saved,
                "coverage": 1 - len(missing) / len(compiled.words),
                "missing_words": missing,
                "added_words": added,
            }
            scored_findings.append(
                ((match_score, bytes_saved, -compiled.number), finding)
            )

    match_mask = bytearray(len(text))
    grant_mask = bytearray(len(text))
    accepted = []
    for _, finding in sorted(scored_findings, key=lambda pair: pair[0], reverse=True):
        start, end = finding["start"], finding["end"]
        if match_mask.find(1, start, end) < 0:
            match_mask[start:end] = b"\1" * (end - start)
            if not is_negated(text, start):
                grant_mask[start:end] = bytes(
                    [finding["license"] != ALL_RIGHTS_RESERVED]
                ) * (end - start)
                accepted.append(finding)

    def is_overridden(finding: dict) -> bool:
        window = (
            max(finding["start"] - _GRANT_WINDOW, 0),
            finding["end"] + _GRANT_WINDOW,
        )
        return (
            finding["license"] == ALL_RIGHTS_RESERVED
            and grant_mask.find(1, *window) >= 0
        )

    return sorted(
        (f for f in accepted if not is_overridden(f)), key=lambda f: f["start"]
    )


class _TemplateGroup:
    """Templates of one form (name, passage or full text), scored against the same blocks."""

    def __init__(self, templates: list[CompiledTemplate]):
        self._wordings = templates
        self._read = templates[0].read
        is_name_group = templates[0].form == "name"
        self._spelled = _encode_with_checksums if is_name_group else _spelled
        dictionaries = [self._spelled(template.words) for template in templates]
        self._reach = _NAME_WINDOW if is_name_group else 2 * max(map(len, dictionaries))
        self._fewest_words = min(template.fewest_words for template in templates)
        self._unprimed = _build_compressor(None, self._reach)
        self._primed = [
            _build_compressor(dictionary, self._reach) for dictionary in dictionaries
        ]
        min_ratio = _WINNING_SHARE_OF_NAMES if is_name_group else _WINNING_SHARE
        self._winning = [
            min_ratio
            * (
                len(self._unprimed.compress(encoded))
                - len(compressor.compress(encoded))
            )
            for encoded, compressor in zip(dictionaries, self._primed)
        ]

    def blocks(self, text: str, term_offsets: list[int]) -> Iterator[list[Word]]:
        """Yield tokenized blocks around legal terms, overlapping so each term has a full window."""
        covered_until = -1
        for offset in term_offsets if len(text) >= 2 * self._fewest_words else ():
            if offset > covered_until:
                covered_until = offset + self._reach
                block = self._read(
                    text, max(offset - self._reach, 0), covered_until + self._reach
                )
                if len(block) >= self._fewest_words:
                    yield block

    def winners(self, block: list[Word]) -> list[tuple[int, CompiledTemplate]]:
        """Return ``(bytes_saved, template)`` pairs that meet their threshold, highest first."""
        encoded = self._spelled([word.plain for word in block])
        baseline_size = len(self._unprimed.compress(encoded))
        savings = (
            baseline_size - len(compressor.compress(encoded))
            for compressor in self._primed
        )
        scored = zip(savings, self._winning, self._wordings)
        candidates = (
            (saved, template) for saved, cutoff, template in scored if saved >= cutoff
        )
        return sorted(candidates, key=lambda pair: -pair[0])


def _spelled(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _encode_with_checksums(words: list[str]) -> bytes:
    """Encode words, padding each with a checksum.

    Without padding, the savings for a short name like MIT are smaller than entropy coding noise.
    The trailing zeros give every block a match, so a template's first match adds no fixed overhead.
    """
    return b"".join(
        word + sha256(word).digest()[:8] for word in map(str.encode, words)
    ) + bytes(64)


def _build_compressor(
    dictionary: bytes | None, context_size: int
) -> zstandard.ZstdCompressor:
    """Build a compressor that finds short matches, padding the dictionary so its ends can match."""
    table_log = max(context_size.bit_length(), 12)
    params = zstandard.ZstdCompressionParameters(
        window_log=table_log + 3,
        hash_log=table_log,
        chain_log=table_log,
        search_log=3,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        bytes(8) + dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(compression_params=params, dict_data=raw_dict)
