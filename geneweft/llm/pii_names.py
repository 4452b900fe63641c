"""Infer from a corpus which capitalised words are person names, using only SQL functions.

A *phrase* is a sequence of capitalised words, including any initials, titles and particles. Words
in a phrase are person names if they follow a title or a given name, or if the phrase is next to a
cue word such as "said". Given names found this way are then used to detect further names.

A word is *ordinary* if it occurs in the corpus more often in lower case than in phrases. Such a
word counts as a name only directly after a title or a given name, and only in that document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geneweft.llm.pii_entities import GIVEN_NAMES, SHORT_TITLE, TITLES, WORD_START
from geneweft.llm.prefilter import bloom_semi_join
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import unnest
from geneweft.sources.scratch import materialize, release

# Particles that appear between the parts of a name. They are not replaced.
_PARTICLES = "al|bin|da|de|del|della|den|der|di|dos|du|el|la|le|van|von|zu"
# Cue words that usually appear directly before or after a person name.
_CUES_BEFORE_NAME = (
    "asked|contact|interviewed|married|met|named|said|says|thanked|told|written by"
)
_CUES_AFTER_NAME = (
    "added|asked|died|married|met|replied|said|says|signed|told|was born|wrote"
)
# Words that may be capitalised next to a name but are not part of it.
_NAME_STOPWORDS = """
    after also an and are as at before but by dear for from has he hello her hi his if in is it of
    on or our she so thanks that the then they this to was we when while with yesterday you
""".split()

_CASED_CHAR = r"[\p{Lu}\p{Ll}\p{M}]"
NAME = rf"\p{{Lu}}(?:['’](?=\p{{Lu}}))?{_CASED_CHAR}++(?:-\p{{Lu}}{_CASED_CHAR}++)*+"
INITIAL = r"\p{Lu}(?=\.)"
_NAME_TOKEN = rf"(?=\p{{Lu}})(?:{SHORT_TITLE}|\p{{Lu}}\.|{NAME})"
_NEXT_NAME_TOKEN = rf"(?:(?: (?:(?:{_PARTICLES})[ -]){{0,2}}|(?<=\.)){_NAME_TOKEN})"
_PHRASE = rf"(?=\p{{Lu}}){WORD_START}{_NAME_TOKEN}{_NEXT_NAME_TOKEN}*+)"
_PERSON_BY_CONTEXT = (
    rf"(?=\p{{Lu}}){WORD_START}(?={NAME}{_NEXT_NAME_TOKEN})"
    rf"(?:(?<=\b(?:{_CUES_BEFORE_NAME}) )|(?=Dear )"
    rf"|(?={NAME}{_NEXT_NAME_TOKEN}{{1,3}}+ (?:{_CUES_AFTER_NAME})\b))"
    rf"{NAME}{_NEXT_NAME_TOKEN}{{1,3}}+)"
)
# A standalone lower-case word, as opposed to part of an address.
_LOWER_CASE_WORD = r"(?<!\S)\p{Ll}++(?=[.,;:!?]?(?!\S))"


def extract_phrases(text: Column) -> dict[str, Column]:
    """Return the columns ``find_names`` requires: a text's ``phrases`` and its ``cued`` phrases."""
    patterns = {"phrases": _PHRASE, "cued": _PERSON_BY_CONTEXT}
    return {
        name: F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
        for name, pattern in patterns.items()
    }


def find_names(doc_phrases: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized names ``(name, kind, gender)`` and their mentions ``(row_key, name)``.

    ``doc_phrases`` has a ``row_key`` and the ``extract_phrases`` columns for each text. Names are
    lowercased. Kind and gender are decided by majority vote over a name's phrases; ties resolve to
    a family name and a null gender. A name in ``GIVEN_NAMES`` is always a given name.
    """
    words = _build_phrase_word_table(doc_phrases, texts)
    learned = (
        _classify_name_words(words, F.lit(False))
        .filter("is_given AND NOT ordinary")
        .select("name")
    )
    flagged = join_lookup(
        words, learned.distinct().withColumn("known", F.lit(True)), "name", "left"
    )
    name_words = materialize(_classify_name_words(flagged, F.col("known").isNotNull()))
    release(words)

    margin = F.col("female_lead")
    is_given = _lookup_gender().isNotNull() | (F.col("given_lead") > 0)
    gender = F.coalesce(
        _lookup_gender(), F.when(margin > 0, "female").when(margin < 0, "male")
    )
    names = materialize(
        name_words.groupBy("name", "ordinary")
        .agg(
            F.expr("sum(if(is_given, 1, -1)) AS given_lead"),
            F.expr(
                "count_if(titled = 'female') - count_if(titled = 'male') AS female_lead"
            ),
        )
        .select(
            "name",
            "ordinary",
            F.when(is_given, "given_name").otherwise("family_name").alias("kind"),
            F.when(is_given, gender).alias("gender"),
        )
    )

    doc_words = _explode_phrase_words(
        doc_phrases.select("row_key", F.explode("phrases").alias("phrase"))
    )
    candidates = join_lookup(bloom_semi_join(doc_words, names, "name"), names, "name")
    confirmed = name_words.filter("ordinary").select(
        "phrase", "position", F.lit(True).alias("vouched")
    )
    mentions = materialize(
        join_lookup(candidates, confirmed, ["phrase", "position"], "left")
        .filter("vouched OR NOT ordinary")
        .select("row_key", "name")
        .distinct()
    )
    release(name_words)
    return names.drop("ordinary"), mentions


def _explode_phrase_words(phrases: DataFrame) -> DataFrame:
    """Explode phrases into a ``(position, name)`` row per word, and hash the ``phrase`` column."""
    words = F.regexp_extract_all("phrase", F.lit(NAME), 0)
    return (
        phrases.withColumns({"phrase": F.xxhash64("phrase"), "words": words})
        .selectExpr("* EXCEPT (words)", "posexplode_outer(words) AS (position, name)")
        .filter("name IS NOT NULL")
        .withColumn("name", F.lower("name"))
    )


def _build_phrase_word_table(doc_phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the words of all distinct multi-word phrases, with an ``ordinary`` flag."""
    phrases = (
        doc_phrases.selectExpr(
            "stack(2, phrases, false, cued, true) AS (phrases, cued)"
        )
        .selectExpr("explode(phrases) AS phrase", "cued")
        .filter("contains(phrase, ' ') OR contains(phrase, '.')")
        .groupBy("phrase")
        .agg(F.expr("count_if(NOT cued) AS uses"), F.bool_or("cued").alias("cued"))
    )
    words = materialize(_explode_phrase_words(phrases))
    lowercase = texts.select(
        F.regexp_extract_all("text", F.lit(_LOWER_CASE_WORD), 0).alias("name")
    )
    ordinary_flags = (
        bloom_semi_join(unnest(lowercase, "name", "name"), words, "name")
        .selectExpr("name", "1L AS lead")
        .unionByName(words.selectExpr("name", "-uses AS lead"))
        .groupBy("name")
        .agg((F.sum("lead") > 0).alias("ordinary"))
    )
    flagged = materialize(join_lookup(words, ordinary_flags, "name"))
    release(words)
    return flagged


def _lookup_gender() -> Column:
    gender_cases = (
        F.when(F.col("name").isin([name.lower() for name in names]), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    )
    return F.coalesce(*gender_cases)


def _classify_name_words(words: DataFrame, is_learned_name: Column) -> DataFrame:
    """Keep the words that are names, adding ``is_given`` and the title's gender (``titled``)."""
    phrase_window = Window.partitionBy("phrase").orderBy("position")
    name = F.col("name")

    def lag(column: str, offset: int) -> Column:
        return F.lag(column, offset, False).over(phrase_window)

    title = F.coalesce(
        *(F.when(name.isin(titles), gender) for gender, titles in TITLES.items())
    )
    is_candidate = title.isNull() & ~name.isin(_NAME_STOPWORDS)
    features = words.withColumns(
        {
            "title": title,
            "is_title": title.isNotNull(),
            "possible": is_candidate,
            "unusual": is_candidate & ~F.col("ordinary"),
            "opens": is_candidate & (_lookup_gender().isNotNull() | is_learned_name),
        }
    )
    after_trigger = [
        lag("is_title", offset) | lag("opens", offset) for offset in (1, 2, 3)
    ]
    continues_name = lag("possible", 1) & (
        after_trigger[1] | lag("unusual", 1) & after_trigger[2]
    )
    has_context_cue = F.col("cued") & (lag("unusual", 1) | lag("unusual", -1))
    is_name = (
        F.col("possible") & after_trigger[0]
        | F.col("opens") & lag("possible", -1)
        | F.col("unusual") & (continues_name | has_context_cue)
    )
    title_genders = (
        F.nullif(F.lag("title", offset).over(phrase_window), F.lit(""))
        for offset in (1, 2)
    )
    return (
        features.withColumn("is_name", is_name)
        .withColumn("titled", F.when(lag("is_title", 1), F.coalesce(*title_genders)))
        .withColumn("is_given", lag("is_name", -1))
        .filter("is_name")
        .select("phrase", "position", "name", "ordinary", "is_given", "titled")
    )
