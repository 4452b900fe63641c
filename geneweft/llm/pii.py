"""Replace personal data (PII) with realistic surrogates, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geneweft.llm.corpus import select_texts
from geneweft.llm.pii_entities import (
    ENTITY_PATTERN,
    ENTITY_KINDS,
    classify_mention,
    whole_word,
)
from geneweft.llm.pii_names import INITIAL, NAME, find_names, extract_phrases
from geneweft.llm.pii_surrogates import assign_surrogates, surrogate_initial
from geneweft.llm.prefilter import bloom_semi_join, bloom_anti_join
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_sorted_list
from geneweft.sources.scratch import materialize, materialize_with_row_ids, release

_NUMERIC_KINDS = [kind.name for kind in ENTITY_KINDS if kind.numeric]
_CASE_INSENSITIVE_KINDS = ["email", "ipv6"]
_NAME_KINDS = ["given_name", "family_name"]
# The suffix that marks the feminine form of a Russian family name.
_FEMININE_SUFFIX = "(?<=ов|ев|ин)а$"
_MAX_INITIALS = 3
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``(doc_id, text, n_replaced, spans)`` per row, with entities replaced by surrogates.

    Entities are e-mail and IP addresses, phone, card, account and social security numbers, access
    keys and labelled passwords of any length, and person names (see ``pii_names``) with their
    initials. A surrogate preserves the type, script, case and punctuation of its mention, and cards
    and accounts get a valid checksum. A Latin, Cyrillic or Greek given name keeps its gender, if
    that is listed or implied by a title. ``spans`` hold each surrogate's ``kind`` and its offsets
    in the output text, in zero-based code points.

    An entity maps to one surrogate across the corpus, regardless of case or punctuation. Distinct
    entities get distinct surrogates, and none maps to itself; collisions are resolved in favour of
    the earlier proposal, then the entity that sorts first. Only a given name may map to a real
    entity in the corpus. The result depends only on the corpus and on ``secret``. Keys derived from
    ``secret`` are visible in query plans and event logs.

    Null or empty texts, and texts without entities, are returned unchanged. Texts are never
    truncated, and are processed in linear time. Null and duplicate ids are passed through, and
    duplicate rows get identical results. Other columns are ignored, regardless of name. Empty input
    gives an empty result.
    """
    if not secret:
        raise ValueError("secret must not be empty")
    texts = select_texts(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    text = F.col("text")
    match_cols = {
        "has_entity": text.rlike(whole_word(ENTITY_PATTERN)),
        **extract_phrases(text),
    }
    matches = materialize(texts.withColumns(match_cols).select("row_key", *match_cols))
    names, mentions = find_names(matches, texts)
    flagged = (
        matches.filter("has_entity").select("row_key").union(mentions.select("row_key"))
    )

    # The few Bloom filter false positives pass through unchanged.
    candidates = materialize_with_row_ids(
        bloom_semi_join(texts, flagged, "row_key"), "row"
    )
    parts = materialize(_split_into_parts(candidates))
    release(candidates)
    unflagged = bloom_anti_join(texts, flagged, "row_key")
    return (
        _reassemble_documents(_with_surrogates(parts, names, mentions, secret), secret)
        .unionByName(
            unflagged.select(
                "doc_id", "text", F.array().cast(_SPANS_TYPE).alias("spans")
            )
        )
        .selectExpr("doc_id", "text", "bigint(size(spans)) AS n_replaced", "spans")
    )


def derive_corpus_secret(docs: DataFrame) -> str:
    """Derive a secret that can only be reproduced with access to all the original texts."""
    sums = (
        F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(38, 0)"))
        for salt in range(2)
    )
    return repr(tuple(docs.agg(*sums).first()))


def _split_into_parts(texts: DataFrame) -> DataFrame:
    """Split each text into rows of a ``gap`` and the ``value`` after it; the last has no value.

    A value is either a mention of an ``entity`` of some ``kind`` or, if ``kind`` is null, a
    capitalised word that may be a name.
    """
    pattern = whole_word(f"{ENTITY_PATTERN}|{NAME}|{INITIAL}")
    kind, mention, value = map(F.col, ("kind", "mention", "value"))
    pieces = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("mention"),
    )
    prefixes = (
        F.when(
            kind == entity_kind.name,
            F.regexp_extract(mention, f"^(?:{entity_kind.lead})", 0),
        )
        for entity_kind in ENTITY_KINDS
        if entity_kind.lead
    )
    entity = (
        F.when(kind.isin(_NUMERIC_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind == "iban", F.replace(value, F.lit(" ")))
        .when(kind.isNull() | kind.isin(_CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )
    id_cols = "row", "row_key", "doc_id", "position"
    return (
        texts.select("*", F.posexplode_outer(pieces).alias("position", "piece"))
        .select(*id_cols, "piece.*")
        .withColumn(
            "kind", F.when(~mention.rlike(rf"^{NAME}\z"), classify_mention(mention))
        )
        .withColumn("lead", F.coalesce(*prefixes, F.lit("")))
        .selectExpr(
            *id_cols,
            "kind",
            "gap || lead AS gap",
            "substr(mention, len(lead) + 1) AS value",
        )
        .withColumn("entity", entity)
    )


def _with_surrogates(
    parts: DataFrame, names: DataFrame, mentions: DataFrame, secret: str
) -> DataFrame:
    """Add each part's ``surrogate``, if it has one, and set ``kind`` for person names."""
    suffix = F.when(
        F.col("kind") == "family_name", F.regexp_extract("name", _FEMININE_SUFFIX, 0)
    )
    names = names.withColumn("ending", suffix.otherwise("")).selectExpr(
        "*", "left(name, len(name) - len(ending)) AS entity"
    )
    classified = parts.filter("kind IS NOT NULL")
    words = parts.filter("kind IS NULL").drop("kind")
    entities = classified.unionByName(names, allowMissingColumns=True)
    surrogates = assign_surrogates(entities, secret)
    name_surrogates = join_lookup(names, surrogates, ["kind", "entity"])
    mention_surrogates = join_lookup(mentions, name_surrogates, "name").selectExpr(
        "row_key", "name AS entity", "kind", "surrogate || ending AS surrogate"
    )
    return join_lookup(classified, surrogates, ["kind", "entity"]).unionByName(
        join_lookup(words, mention_surrogates, ["row_key", "entity"], "left")
    )


def _written(secret: str) -> Column:
    """Format the surrogate to match the case and punctuation of the original mention."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")
    chars = F.split(surrogate, "")
    punctuated = F.zip_with(
        F.split(value, r"[\dA-Z]"), chars, lambda a, b: F.concat_ws("", a, b)
    )
    cased = F.zip_with(
        F.split(value, ""),
        chars,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isNull(), value)
        .when(kind == "initial", surrogate_initial(value, secret))
        .when(kind.isin(_NAME_KINDS) & (value == F.upper(value)), F.upper(surrogate))
        .when(kind == "given_name", F.initcap(surrogate))
        .when(kind.isin(*_NUMERIC_KINDS, "iban"), F.array_join(punctuated, ""))
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS, "family_name"), F.array_join(cased, "")
        )
        .otherwise(surrogate)
    )


def _reassemble_documents(parts: DataFrame, secret: str) -> DataFrame:
    """Concatenate the parts of each document; a group never holds more than one document."""
    doc_window = Window.partitionBy("row").orderBy("position")
    kind = F.col("kind")
    is_initial = kind.isNull() & (F.length("value") == 1)
    precedes_name = F.lit(False)
    for offset in range(_MAX_INITIALS, 0, -1):
        conditions = F.col("gap").isin(".", ". "), kind.isin(_NAME_KINDS), is_initial
        is_adjacent, next_is_name, next_is_initial = (
            F.lead(cond, offset).over(doc_window) for cond in conditions
        )
        precedes_name = is_adjacent & (next_is_name | next_is_initial & precedes_name)

    start = F.col("end") - F.length("written")
    span = F.when(kind.isNotNull(), F.struct(start.alias("start"), "end", "kind"))
    pieces = collect_sorted_list(F.struct("position", "piece"))["piece"]
    text = F.when(F.count("position") > 0, F.array_join(pieces, ""))
    return (
        parts.withColumn(
            "kind", F.when(is_initial & precedes_name, "initial").otherwise(kind)
        )
        .withColumn("written", _written(secret))
        .withColumn("piece", F.concat_ws("", "gap", "written"))
        .withColumn("end", F.sum(F.length("piece")).over(doc_window))
        .groupBy("row", "doc_id")
        .agg(text.alias("text"), collect_sorted_list(span).alias("spans"))
        .drop("row")
    )
