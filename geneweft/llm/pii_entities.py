"""PII definitions: regex patterns for each entity kind, and lists of known given names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Used both to detect person names and as surrogates.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María
        Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques
        James Javier John Jorge José Joseph Juan Jürgen Klaus Luis Manuel Mark Matthew Michael
        Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas
        William
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics by the gender they imply. A capitalised word that follows one is treated as a name.
TITLES = {
    "female": "frau madame miss mlle mme mrs ms señora sra srta".split(),
    "male": "herr herrn monsieur mr señor sr".split(),
    "": "dr prof professor".split(),
}
SHORT_TITLE = r"(?i:mrs?|ms|dr|prof|sr|sra|srta)\."

# Digits and Latin, Greek and Cyrillic letters. Scripts written without spaces are excluded, because
# an address may be directly adjacent to their letters.
_WORD_CHARS = "0-9A-Za-zÀ-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_KEY_PREFIX = "AKIA|ASIA|gh[pousr]_|sk_live_"
_SECRET_CHARS = r"A-Za-z_+/=!@#$%^&*.\-"
_PHONE_LABEL = r"(?i:t[eé]l(?:[eé]phone|efon|[eé]fono)?|phone|mobile|fax)\.?:? ?"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_HEXTET = r"\p{XDigit}{1,4}+"
_CASELESS_WORD = r"\p{Lo}[\p{Lo}\p{M}]*+"


@dataclass(frozen=True)
class EntityKind:
    name: str
    pattern: str
    # Pattern for a non-identifying prefix that is preserved, such as a country code.
    lead: str = ""
    # Whether to normalize mentions to their digits, so that punctuation variants are one entity.
    numeric: bool = False


# In priority order: if several kinds match at the same position, the first is used.
ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,63}}+@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}?",
    ),
    EntityKind("access_key", f"(?:{_KEY_PREFIX})[A-Za-z0-9]{{16,}}+", lead=_KEY_PREFIX),
    EntityKind(
        "secret",
        # To avoid matching plain words, a secret must contain a digit or be very long.
        rf"{_SECRET_LABEL}(?=[{_SECRET_CHARS}]{{0,64}}+[\d{_SECRET_CHARS}])"
        rf"[\d{_SECRET_CHARS}]{{5,}}[A-Za-z0-9=]",
        lead=_SECRET_LABEL,
    ),
    EntityKind("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityKind(
        "ipv6",
        rf"(?={_HEXTET}:)(?:(?:{_HEXTET}:){{7}}"
        rf"|\p{{XDigit}}{{4}}:(?:{_HEXTET}:){{0,5}}:(?:{_HEXTET}:){{0,5}}){_HEXTET}",
    ),
    EntityKind(
        "iban", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}+){2,7}"
    ),
    EntityKind(
        "card",
        r"\d{16}|[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        numeric=True,
    ),
    EntityKind("ssn", r"\d{3}-\d\d-\d{4}", numeric=True),
    EntityKind(
        "phone",
        rf"{_NORTH_AMERICAN_PHONE}|\+[1-9](?:[ .()-]{{0,2}}\d){{7,14}}"
        rf"|{_PHONE_LABEL}(?!{_NORTH_AMERICAN_PHONE})\(?\d(?:[ .()/-]{{0,2}}\d){{5,14}}",
        lead=rf"{_PHONE_LABEL}|\+1|1-|\+\d{{2,3}}(?=\D)|\+7|\+\d\d",
        numeric=True,
    ),
    # In caseless scripts, a name can only be detected by a preceding title.
    EntityKind(
        "caseless_name",
        rf"(?=[A-Z]){SHORT_TITLE} {_CASELESS_WORD}(?: {_CASELESS_WORD})?",
        lead=f"{SHORT_TITLE} ",
    ),
)

ENTITY_PATTERN = "|".join(kind.pattern for kind in ENTITY_KINDS)
WORD_START = f"(?<![{_WORD_CHARS}])(?:"
WORD_END = f")(?![{_WORD_CHARS}])"


def whole_word(pattern: str) -> str:
    return WORD_START + pattern + WORD_END


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string; 0 for a valid card number."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(i % 2 == 0, digit.try_cast("int")).otherwise(
            doubled[digit.try_cast("int")]
        ),
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces; 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).try_cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity kind, or null for a card number or IBAN that fails its checksum.

    Sixteen consecutive digits always count as a card, because a mistyped number is still sensitive.
    """
    kind = F.when(mention.isNull(), None)
    for candidate in ENTITY_KINDS:
        name = F.lit(candidate.name)
        if candidate.name == "card":
            passes_luhn = luhn_remainder(F.regexp_replace(mention, r"\D", "")) == 0
            name = F.when(mention.rlike(r"^\d{16}$") | passes_luhn, name)
        if candidate.name == "iban":
            name = F.when(iban_remainder(F.replace(mention, F.lit(" "))) == 1, name)
        kind = kind.when(mention.rlike(f"^(?:{candidate.pattern})$"), name)
    return kind
