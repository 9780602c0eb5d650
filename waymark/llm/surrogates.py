"""Column expressions that generate a surrogate with the same kind, script and format as an entity.

An entity's identity is its normalized value, without formatting that varies between mentions, such as case or the
spaces in a number. Surrogates are generated per identity and then formatted to match each mention.
"""

import hashlib
import hmac
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.llm.columns import bind_once
from waymark.llm.entities import FAMILY_NAME, GIVEN_NAME, GIVEN_NAMES

_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", GIVEN_NAME, FAMILY_NAME)
# After this many collisions, assume the format has too few values for all its entities and lengthen the surrogates.
_FORMAT_PRESERVING_ATTEMPTS = 6

# Lower-case character classes and their replacement alphabets. Vowels map to vowels to keep names pronounceable.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvw",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעקרשת",
    r"\p{IsArabic}": "ابتجحدرزسشصعفقكلمنهوي",
    r"\p{IsHan}": "山川天文方月木水火田白石竹花金雨",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
# Suffixes that indicate gender in Slavic and Greek family names.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:ов|ев|ин|ова|ева|ина|ский|ская|ov|ev|ova|eva|ová|ski|ska|ος|ης|ας|ου)$"
)


def identity(kind: Column, value: Column) -> Column:
    """Return the normalized value shared by all mentions of an entity."""
    normalized = F.when(
        kind.isin(*_NUMERIC_KINDS), F.regexp_replace(value, "[^0-9A-Z]", "")
    )
    return normalized.when(
        kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(value)
    ).otherwise(value)


def apply_original_format(kind: Column, surrogate: Column, value: Column) -> Column:
    """Apply the separators or capitalization of the mention ``value`` to a surrogate identity."""
    chars = F.split(surrogate, "")
    with_separators = F.zip_with(
        F.split(value, "[0-9A-Z]"),
        chars,
        lambda separator, new: F.concat_ws("", separator, new),
    )
    with_case = F.zip_with(chars, F.split(value, ""), _match_case)
    formatted = (
        F.when(kind.isin(*_NUMERIC_KINDS), with_separators)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), with_case)
        .otherwise(chars)
    )
    return F.array_join(formatted, "")


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, using the SHA-256 digest of ``key`` as the HMAC key."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def generate_candidate(
    kind: Column, original: Column, digest: Column, attempt: int
) -> Column:
    """Derive a candidate surrogate from a digest, for any identity other than a given name.

    Card numbers keep their network digit and IBANs their country code, both with valid check digits. Email addresses
    keep their top-level domain, family names keep any gendered suffix, and hexadecimal values stay hexadecimal.
    """
    prefix_repeats = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    template = F.concat(F.repeat(F.substring(original, 1, 2), prefix_repeats), original)

    def scramble_except_suffix(pattern: str) -> Column:
        return F.concat(
            _scramble_characters(F.regexp_replace(template, pattern, ""), digest),
            F.regexp_extract(template, pattern, 0),
        )

    first_char = F.substring(template, 1, 1)
    scrambled_tail = _scramble_characters(F.substr(template, F.lit(2)), digest)
    leading_digit = F.when(first_char == "0", first_char).otherwise(
        _sample_character(F.lit("2345678"), digest, F.lit(-1))
    )
    return (
        F.when(kind == "email", scramble_except_suffix(r"\.[^.]+$"))
        .when(kind == FAMILY_NAME, scramble_except_suffix(_GENDERED_SUFFIX_PATTERN))
        .when(
            kind == "card",
            bind_once(
                F.concat(first_char, F.substr(scrambled_tail, F.lit(2))),
                _append_luhn_digit,
            ),
        )
        .when(
            kind == "iban",
            bind_once(
                F.substr(scrambled_tail, F.lit(4)),
                lambda account: _build_iban(F.left(template, F.lit(2)), account),
            ),
        )
        .when(
            kind == "ipv4",
            _generate_ipv4_address(original, digest, keep_widths=not prefix_repeats),
        )
        .when(kind.isin("phone", "ssn"), F.concat(leading_digit, scrambled_tail))
        .when(
            template.rlike("^[0-9A-Fa-f:-]+$"),
            _scramble_characters(
                template, digest, {r"\d": "0123456789", "[a-f]": "abcdef"}
            ),
        )
        .otherwise(_scramble_characters(template, digest))
    )


def build_given_name_mapping(
    key: str, observed_names: Collection[str]
) -> dict[str, str]:
    """Map each observed lower-case name to a unique replacement of the same script and gender.

    Names outside ``observed_names`` are assigned first.
    """
    surrogates = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        used = [name for name in shuffled if name in observed_names]
        unused = [name for name in shuffled if name not in observed_names]
        surrogates.update(zip(used, (unused or used[-1:]) + used))
    return surrogates


def _scramble_characters(
    template: Column, digest: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    def replace_character(old: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(old.rlike(f"(?iu){char_class}"), replacements)
                for char_class, replacements in alphabets.items()
            )
        )
        return F.coalesce(
            bind_once(
                alphabet,
                lambda chars: _match_case(
                    _sample_character(chars, digest, position), old
                ),
            ),
            old,
        )

    return F.array_join(F.transform(F.split(template, ""), replace_character), "")


def _sample_character(alphabet: Column, digest: Column, position: Column) -> Column:
    return F.substr(
        alphabet,
        F.pmod(F.xxhash64(digest, position), F.length(alphabet)).cast("int") + 1,
        F.lit(1),
    )


def _match_case(new: Column, old: Column) -> Column:
    return F.when(old != F.lower(old), F.upper(new)).otherwise(new)


def _append_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_end: Column) -> Column:
        return (
            F.when(
                index_from_end % 2 == 0, F.translate(digit, "0123456789", "0246813579")
            )
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4_address(
    original: Column, digest: Column, keep_widths: bool
) -> Column:
    def generate_octet(old: Column, position: Column) -> Column:
        width = F.length(old) if keep_widths else F.lit(0)
        min_value = F.get(F.lit([1, 1, 10, 100]), width)
        range_size = F.get(F.lit([254, 9, 90, 155]), width)
        return (min_value + F.pmod(F.xxhash64(digest, position), range_size)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(original, r"\."), generate_octet), ".")
