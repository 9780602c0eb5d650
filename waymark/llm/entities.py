"""Detect PII and credentials with regular expressions that run in the JVM."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, excluding those that are also everyday words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Angela Anna Barbara Camille Carmen Carol Catherine Charlotte Claire Claudia Elena Elizabeth Emily
        Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
        Marie Mary Monika Nancy Olivia Patricia Priya Rachel Sabine Sandra Sarah Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alexander Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward François George
        Hans Henry Jacques James Javier John José Joseph Juan Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed
        Nicolas Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"


class EntityPattern(NamedTuple):
    """Regexes for an entity mention: a context prefix to preserve (``lead``), followed by the ``value`` to replace."""

    lead: str
    value: str


_ALPHANUMERIC = r"A-Za-z0-9À-ɏΆ-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_UNQUOTED_CHAR = r"""[^\s"',;]"""
_SECRET_NAME_PATTERN = (
    "(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)

# If two entity types match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        "",
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,127}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}"
        r"[A-Za-zΆ-ӿ]{2,24}",
    ),
    # The check digit and network prefix are not validated, since an invalid number may be a mistyped card.
    "card": EntityPattern(
        "",
        r"(?<!\d\.)(?!(?:[12][089]\d\d ){3})(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5})",
    ),
    "ssn": EntityPattern("", r"\d{3}-\d\d-\d{4}"),
    "ipv4": EntityPattern("", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "phone": EntityPattern(
        r"(?:\+(?:[17]|\d\d)[ .-]?)?+",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|(?=[\d(])(?<=\+\d{1,2}[ .-]?)(?:\(?\d\)?[ .-]?){6,11}\d",
    ),
    "ipv6": EntityPattern(
        "",
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    ),
    "iban": EntityPattern(
        "", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    "api_key": EntityPattern(
        "(?:AKIA|ASIA(?=[A-Z]*+\\d)|AIza|gh[opsu]_|sk_live_|sk-(?=[\\w-]*\\d)|xox[abp]-)",
        r"[\w-]{15,}[A-Za-z0-9]",
    ),
    "secret": EntityPattern(
        rf"""{_SECRET_NAME_PATTERN}["']? *+(?:=|:(?= *+{_UNQUOTED_CHAR}*\d| *+["'])) *+["']?""",
        rf"{_UNQUOTED_CHAR}{{5,}}[\p{{L}}\d]",
    ),
    "private_key": EntityPattern(
        "BEGIN [A-Z ]{0,16}PRIVATE KEY-----", r"[A-Za-z0-9+/\s]{16,}[A-Za-z0-9]"
    ),
}

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_FAMILY_NAME_PATTERN = r"(?:Mc|Mac|O['’])?\p{Lu}\p{Ll}{1,31}+(?:-\p{Lu}\p{Ll}{1,31}+)?"
_PERSON_PATTERN = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLE}|{_GIVEN}) ){{1,4}}(?:\p{{Lu}}\. )?{_FAMILY_NAME_PATTERN}"

MENTION_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(f'{k.lead}(?:{k.value})' for k in ENTITY_PATTERNS.values())}|{_PERSON_PATTERN})(?![A-Za-z0-9])"


def build_names_pattern(mentions: Column) -> Column:
    """Build a regex alternation of the distinct given and family names in an array of mentions."""
    parts = F.flatten(F.transform(mentions, lambda mention: split_mention(mention)))
    names = F.filter(parts, lambda part: part["kind"].isin(GIVEN_NAME, FAMILY_NAME))[
        "value"
    ]
    return F.array_join(F.array_distinct(names), "|")


def build_mention_or_name_pattern(names_pattern: Column) -> Column:
    """Build a regex that matches any entity mention or a standalone occurrence of a name in ``names_pattern``."""
    standalone_pattern = F.concat(
        F.lit(r"|(?<!\p{L})(?:"), names_pattern, F.lit(r")(?!\p{L})")
    )
    return F.concat(
        F.lit(MENTION_PATTERN),
        F.when(names_pattern != "", standalone_pattern).otherwise(""),
    )


def split_mention(mention: Column) -> Column:
    """Split a mention into an array of ``lead``, ``kind`` and ``value`` structs.

    Person names produce one struct per word, with a null ``kind`` for titles and initials. Other entities produce a
    single struct.
    """
    branches = []
    for entity_type, pattern in ENTITY_PATTERNS.items():
        anchored_pattern = f"^({pattern.lead})({pattern.value})$"
        prefix, value = (
            F.regexp_extract(mention, anchored_pattern, group) for group in (1, 2)
        )
        branches.append(
            F.when(
                mention.rlike(anchored_pattern),
                F.array(_part(prefix, F.lit(entity_type), value)),
            )
        )
    return F.coalesce(*branches, F.transform(F.split(mention, " "), _build_name_part))


def _build_name_part(word: Column, number: Column) -> Column:
    entity_type = F.when(word.isin(_ALL_GIVEN_NAMES), GIVEN_NAME).when(
        ~word.isin(TITLES) & ~word.endswith("."), FAMILY_NAME
    )
    return _part(F.when(number > 0, " ").otherwise(""), entity_type, word)


def _part(prefix: Column, entity_type: Column, value: Column) -> Column:
    return F.struct(
        prefix.alias("lead"), entity_type.alias("kind"), value.alias("value")
    )
