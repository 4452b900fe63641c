"""Allow or block pages by matching their URLs against glob rules.

Rules are matched against the *canonical URL*: a dot, the lowercased host, the path and the query,
as in ``.www.example.com/a/b?c=d``. The leading dot lets ``*.example.com`` match both a domain and
its subdomains. All rules compile into one automaton (see ``glob_automaton``), whose size depends
only on the rules. Pages are classified without a shuffle, so a hot host does not cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.llm.corpus import lower_ascii
from geneweft.llm.glob_automaton import GlobAutomaton, escape
from geneweft.operators.reshape import quoted
from geneweft.session import broadcast_object

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# Percent-encodings of unreserved characters (letters, digits and -._~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i:2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"

# Indicators of pages that are rarely useful for training: host keywords, non-content paths,
# and non-text file extensions.
_BLOCKED_HOST_KEYWORDS = (
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
_NON_CONTENT_PATHS = (
    "cart",
    "checkout",
    "login",
    "logout",
    "signin",
    "signup",
    "wp-admin",
)
_BLOCKED_EXTENSIONS = (
    "apk",
    "exe",
    "gif",
    "iso",
    "jpeg",
    "jpg",
    "mp[34]",
    "png",
    "rar",
    "zip",
)


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``verdict`` to canonical URLs matching any of ``globs``."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {self.name} is neither {ALLOW} nor {BLOCK}"
            )


DEFAULT_BLOCK_RULES = (
    *(
        Rule(f"host word {word}", BLOCK, (f"*[.-]{word}[.0-9-]**",))
        for word in _BLOCKED_HOST_KEYWORDS
    ),
    *(
        Rule(f"page {page}", BLOCK, (f"**/{page}", f"**/{page}[/?.]**"))
        for page in _NON_CONTENT_PATHS
    ),
    *(
        Rule(f"file {ext}", BLOCK, (f"*/**.{ext}", rf"*/**.{ext}\?**"))
        for ext in _BLOCKED_EXTENSIONS
    ),
)


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from ``(verdict, host, path)`` tuples, naming each by its host and path.

    A rule matches URLs on its host or any subdomain that have its path as a prefix. Rules are
    sorted so that the longest match wins; ties go to the longer host, then to the block rule.
    """
    ranked = []
    for verdict, host, path in sites:
        if re.search("[/?#]", host) or not re.fullmatch("(/[^?#]*)?", path):
            raise ValueError(f"{host} and {path} are not a host and a path")
        host = host.encode().lower().decode()
        suffixes = (f"{escape(path)}**",) if path else ("", "[/?]**")
        rule = Rule(
            host + path,
            verdict,
            tuple(f"*.{escape(host)}{suffix}" for suffix in suffixes),
        )
        ranked.append(((-len(rule.name), -len(host), verdict != BLOCK), rule))
    return [rule for _, rule in sorted(ranked, key=lambda entry: entry[0])]


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from lines like ``block *.example.com/ads/**``; ``#`` starts a comment line."""
    lines = (
        line for line in map(str.strip, text.splitlines()) if line and line[0] != "#"
    )
    return [Rule(glob, verdict, (glob,)) for verdict, glob in map(str.split, lines)]


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each row, using the first matching rule.

    The host follows the first ``://`` of ``url``, up to ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows it, up to ``?`` or ``#``. With ``normalize``, user info, the port,
    trailing host dots and empty or dot path segments are removed, and percent-encoded unreserved
    characters are decoded.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. URLs are never truncated. Duplicate rows and rows with a
    null id are classified like any other. Other columns are ignored, and an empty input produces
    an empty result.
    """
    classified = _apply_rules(pages, F.col("page_id"), rules, default, normalize)
    return classified.selectExpr("row AS page_id", "host", "path", "ruling.*")


def drop_blocked(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with all their columns."""
    classified = _apply_rules(
        pages, F.struct(*map(quoted, pages.columns)), rules, default, normalize
    )
    return classified.filter(F.col("ruling.verdict") == ALLOW).select("row.*")


def _apply_rules(
    pages: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    default: str,
    normalize: bool,
) -> DataFrame:
    rules_by_glob = [
        *(rule for rule in rules for _ in rule.globs),
        Rule(None, default, ()),
    ]
    verdicts = pa.array(
        [(rule.name, rule.verdict) for rule in rules_by_glob],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    automaton = GlobAutomaton.compile([glob for rule in rules for glob in rule.globs])
    broadcast_rules = broadcast_object(pages.sparkSession, (automaton, verdicts))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_rule(urls: pa.Array) -> pa.Array:
        automaton, verdicts = broadcast_rules.value
        return verdicts.take(automaton.first_match(urls) % len(verdicts))

    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    if normalize:
        host = _normalize_host(host)
        path = F.when(url.contains("://"), _normalize_path(path)).otherwise("")
    url_parts = pages.select(passthrough_col, host, path, query).toDF(
        "row", "host", "path", "query"
    )
    canonical_url = F.concat(F.lit("."), "host", "path", "query")
    lowercased = url_parts.withColumn("host", lower_ascii(F.col("host")))
    return lowercased.withColumn("ruling", match_rule(canonical_url))


def _decode_unreserved(text: Column) -> Column:
    """Percent-decode only unreserved characters by escaping all else ``url_decode`` would alter."""
    escaped = F.regexp_replace(text, f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _normalize_host(host: Column) -> Column:
    host_and_port = _decode_unreserved(F.substring_index(host, "@", -1))
    return F.regexp_replace(host_and_port, r"(?<!\.)\.*+(:\d*+)?\z", "")


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    padded = F.regexp_replace(
        F.concat(F.lit("/"), _decode_unreserved(path)), r"(/\.\.?)\z", "$1/"
    )
    collapsed = F.regexp_replace(padded, r"/\.?(?=/)", "")
    resolved = F.aggregate(
        F.split(F.substr(collapsed, F.lit(2)), "/"), F.lit(""), resolve_segment
    )
    return F.when(collapsed.contains("/../"), resolved).otherwise(collapsed)
