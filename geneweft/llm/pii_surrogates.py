"""Drawing a keyed stand-in for every entity, such that no two collide. SQL functions only."""

from __future__ import annotations

import hmac
import unicodedata
from functools import cache, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.llm.pii_entities import GIVEN_NAMES, iban_remainder, luhn_remainder
from geneweft.operators.lists import with_column_no_pushdown
from geneweft.sources.scratch import materialize, release

# A character is replaced by one from the first class that it matches, so that a surrogate keeps the
# script of the original and can still be pronounced. Any other letter gets one of its own script.
_CHAR_CLASSES = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδκλμνπρστ"),
)
# Endings that mark the gender of a Slavic or Greek family name, and so are kept.
_SURNAME_SUFFIXES = "(?:ов|ев|ин|ский|ская|ος|ου|ης|ας|ski|ska)$"
# How many proposals an entity makes at a time, and after how many its format is taken to be full.
_PROPOSALS, _PROPOSALS_PER_FORMAT = 4, 16
# The last letters of a given name, which show its gender.
_NAME_SUFFIX_LENGTH = 3
_LETTERS_PER_SCRIPT = 32


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``(kind, entity, surrogate)`` for the distinct ``(kind, entity)`` rows, and any ``gender``.

    No surrogate equals another of its kind, or a real entity that is not a given name; given and
    family names count as one kind. Entities make numbered proposals. A proposal stands if nothing
    holds its value and no earlier proposal names it, and entities left without one go on to the
    next numbers. Where a format is too full, later proposals are longer.
    """
    gender = "gender" if "gender" in entities.columns else "string(NULL) AS gender"
    entities = materialize(entities.selectExpr("kind", "entity", gender).distinct())
    # A real given name is kept only from the family names; all else is kept from everybody.
    real = entities.selectExpr("kind", "entity AS surrogate", "-1 AS attempt")
    binding = "attempt != -1 OR kind != 'given_name'"
    is_given = "claim.kind = 'given_name'"
    proposal = _candidate_surrogate(secret)
    waiting = entities
    settled = []
    while not settled or not waiting.isEmpty():
        first = len(settled) * _PROPOSALS
        attempts = f"explode(sequence({first}, {first + _PROPOSALS - 1})) AS attempt"
        seeded = waiting.selectExpr("*", attempts).withColumn(
            "seed", _keyed_hash(secret, F.concat_ws(":", "kind", "attempt", "entity"))
        )
        claims = reduce(
            lambda some, more: some.unionByName(more, allowMissingColumns=True),
            [real, *(values.withColumn("attempt", F.lit(-2)) for values in settled)],
            with_column_no_pushdown(seeded, "surrogate", proposal).filter(
                "surrogate != entity"
            ),
        )
        standing = (
            claims.groupBy(F.substring_index("kind", "_", -1), "surrogate")
            .agg(
                F.expr(
                    f"min(struct(attempt, entity, kind)) FILTER (WHERE {binding}) AS claim"
                ),
                F.min("attempt").alias("earliest"),
            )
            .filter(f"claim.attempt >= 0 AND (earliest >= 0 OR {is_given})")
            .groupBy("claim.kind", "claim.entity")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        settled.append(materialize(standing))
        assigned = reduce(DataFrame.unionByName, settled)
        waiting = entities.join(assigned, ["kind", "entity"], "left_anti")
    release(entities)
    return assigned


def surrogate_initial(initial: Column, secret: str) -> Column:
    """A different capital of the same script; the same one for every use of ``initial``."""
    lower = F.lower(initial)
    return F.upper(
        _sample_char(
            F.replace(_replacement_pool(lower, _CHAR_CLASSES), lower),
            _keyed_hash(secret, lower),
        )
    )


def _keyed_hash(secret: str, message: Column) -> Column:
    """A nested keyed SHA-256, which nobody can compute or extend without the secret."""
    inner, outer = (
        hmac.digest(secret.encode(), use, "sha256").hex() for use in (b"in", b"out")
    )
    return F.sha2(
        F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), message), 256)), 256
    )


def _candidate_surrogate(secret: str) -> Column:
    kind = F.col("kind")
    entity = F.col("entity")
    seed = F.col("seed")
    surplus = F.expr(f"int(attempt DIV {_PROPOSALS_PER_FORMAT})")
    shape = F.concat(F.repeat(F.substring(entity, 1, 1), surplus), entity)

    # Addresses at one host stay at one host, under the same top-level domain.
    host = F.regexp_extract(entity, r"@(.*)\.", 1)
    email = F.concat(
        _scramble(F.substring_index(shape, "@", 1), seed),
        F.lit("@"),
        F.transform(
            F.array(_keyed_hash(secret, host)), lambda own: _scramble(host, own)
        )[0],
        F.regexp_extract(entity, r"\.[^.]*$", 0),
    )
    # The first digit of a card names its network, and that of a phone or social number its range.
    number = F.concat(
        F.substring(shape, 1, 1), _scramble(F.substr(shape, F.lit(2)), seed)
    )
    unchecked = F.left(number, F.length(shape) - 1)
    check_digit = (10 - luhn_remainder(F.concat(unchecked, F.lit("0")))) % 10
    family_name = F.concat(
        _scramble(F.regexp_replace(shape, f"(?<=..){_SURNAME_SUFFIXES}", ""), seed),
        F.regexp_extract(shape, f"(?<=..){_SURNAME_SUFFIXES}", 0),
    )
    hexadecimal = _scramble(shape, seed, [("[0-9]", "0123456789"), ("[a-f]", "abcdef")])
    return (
        F.when(kind == "email", email)
        .when(
            kind == "given_name",
            F.coalesce(_surrogate_given_name(seed, surplus), _scramble(shape, seed)),
        )
        .when(kind == "iban", _surrogate_iban(entity, seed))
        .when(kind == "card", F.concat(unchecked, check_digit.cast("string")))
        .when(kind.isin("phone", "ssn"), number)
        .when(kind == "ipv4", _surrogate_ipv4(entity, seed, surplus > 0))
        .when(kind == "family_name", family_name)
        .when(entity.rlike(r"^[\p{XDigit}:]++$"), hexadecimal)
        .otherwise(_scramble(shape, seed))
    )


def _surrogate_given_name(seed: Column, surplus: Column) -> Column:
    """A listed name of the same script and gender, or null if there are none.

    The lists are short, so later proposals keep just the ending of such a name.
    """
    lists = (
        F.when(
            (F.col("gender") == gender) & F.col("entity").rlike(rf"^\p{{Is{script}}}"),
            " ".join(names).lower(),
        )
        for (script, gender), names in GIVEN_NAMES.items()
    )

    def varied(name: Column) -> Column:
        stem = F.concat(F.repeat(F.left(name, F.lit(2)), surplus), name)
        start = _scramble(
            F.left(stem, F.greatest(F.length(stem) - _NAME_SUFFIX_LENGTH, F.lit(2))),
            seed,
        )
        blend = F.concat(start, F.right(name, F.lit(_NAME_SUFFIX_LENGTH)))
        return F.when(F.col("attempt") < _PROPOSALS, name).otherwise(blend)

    def chosen(names: Column) -> Column:
        return names[F.pmod(F.xxhash64(seed), F.size(names)).cast("int")]

    return F.transform(
        F.transform(F.array(F.split(F.coalesce(*lists), " ")), chosen), varied
    )[0]


def _surrogate_iban(account: Column, seed: Column) -> Column:
    """A valid account number of the same country and layout."""
    country = F.left(account, F.lit(2))

    def checked(own: Column) -> Column:
        check = 98 - iban_remainder(F.concat(country, F.lit("00"), own))
        return F.concat(country, F.format_string("%02d", check), own)

    return F.transform(F.array(_scramble(F.substr(account, F.lit(5)), seed)), checked)[
        0
    ]


def _scramble(text: Column, seed: Column, classes=_CHAR_CLASSES) -> Column:
    """Draw each letter and digit anew from its class, keeping its case; signs stay."""

    def redraw(char: Column, at: Column) -> Column:
        drawn = F.transform(
            F.array(_replacement_pool(F.lower(char), classes)),
            lambda p: _sample_char(p, seed, at),
        )
        return F.transform(
            drawn, lambda c: F.when(char == F.lower(char), c).otherwise(F.upper(c))
        )

    return F.array_join(F.flatten(F.transform(F.split(text, ""), redraw)), "")


def _sample_char(pool: Column, *seeds: Column) -> Column:
    return F.substring(
        pool, F.pmod(F.xxhash64(*seeds), F.length(pool)).cast("int") + 1, 1
    )


def _replacement_pool(char: Column, classes: tuple) -> Column:
    """The characters that may replace one in lower case. No letter is left to stand for itself."""
    numbers, pools = _build_script_pools()
    entry = F.substring(F.lit(numbers), F.shiftright(F.ascii(char), 4) + 1, 1)
    number = F.ascii(F.decode(entry, "ISO-8859-1"))
    own_script = F.when(
        char.rlike(r"\p{L}"), F.split(F.lit(" ".join(pools)), " ")[number]
    )
    return F.coalesce(
        *(F.when(char.rlike(kind), pool) for kind, pool in classes), own_script, char
    )


@cache
def _build_script_pools() -> tuple[bytes, list[str]]:
    """The number of a pool for every 16 code points, and the pools: the first letters of a script.

    A script is told by the first word of a letter's name in Unicode. Pool 0 serves all the rest.
    """
    letters = (
        chr(p) for p in range(1 << 16) if unicodedata.category(chr(p)) in ("Ll", "Lo")
    )
    numbers = bytearray(1 << 12)
    pools = ["bdfgklmnprst"]
    for _, run in groupby(
        letters, lambda letter: unicodedata.name(letter, "?").split()[0]
    ):
        if len(run := "".join(run)) >= 16 and len(pools) < 256:
            for letter in run:
                numbers[ord(letter) // 16] = len(pools)
            pools.append(run[:_LETTERS_PER_SCRIPT])
    return bytes(numbers), pools


def _surrogate_ipv4(address: Column, seed: Column, any_width: Column) -> Column:
    """A valid address whose parts have as many digits as before, unless ``any_width``."""

    def redraw(part: Column, at: Column) -> Column:
        width = F.when(any_width, 0).otherwise(F.length(part))
        least = F.lit([1, 1, 10, 100])[width]
        choices = F.lit([223, 9, 90, 124])[width]
        return (least + F.pmod(F.xxhash64(seed, at), choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), redraw), ".")
