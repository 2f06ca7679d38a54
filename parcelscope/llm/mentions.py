"""Column expressions for regex-based detection of personal data (PII) in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.llm.birth_dates import BIRTH_DATE, parse_date
from parcelscope.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES, TITLES

ALPHANUMERIC = r"\p{L}\p{N}"
_WORD_START = rf"(?<![{ALPHANUMERIC}_])"
_WORD_END = rf"(?![{ALPHANUMERIC}_])"
# Fast rejection: most words are lowercase letters followed by whitespace and cannot start a mention.
_NO_PLAIN_WORD = r"(?!\p{Ll}*+[.,]?\s)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[\da-fA-F]{1,4}+"
_IBAN_COUNTRY = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIX = r"AKIA|gh[opsu]_|sk-"
# Street types that follow or precede the street name.
_STREET_SUFFIX = "Avenue|Boulevard|Drive|Lane|Road|Square|Street|Terrace"
_STREET_PREFIX = "Avenida|Calle|Paseo|Rua"
_STREET_NAME = r"(?:\p{Lu}\p{Ll}{1,30}+ ){1,3}"

# Identifiers detectable by format alone, in match priority order.
IDENTIFIER_PATTERNS = {
    "email": (
        rf"[{ALPHANUMERIC}_][{ALPHANUMERIC}_.%+-]{{0,63}}+"
        rf"@(?:[{ALPHANUMERIC}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}"
    ),
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6_address": (
        rf"{_HEXTET}:(?:{_HEXTET}(?::{_HEXTET}){{6}}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})"
    ),
    "mac_address": r"[\da-fA-F]{2}(?::[\da-fA-F]{2}){5}",
    "iban": rf"(?:{_IBAN_COUNTRY})\d\d ?[A-Z\d]{{4}}(?: ?\d{{4}}){{1,6}}(?: ?\d{{1,3}})?",
    "card": r"(?<!\d[.,])(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,10}"
    ),
    "street_address": (
        rf"[1-9]\d{{0,4}}+ {_STREET_NAME}(?:{_STREET_SUFFIX})"
        rf"|(?:{_STREET_PREFIX}) {_STREET_NAME}[1-9]\d{{0,4}}+"
    ),
    "secret": rf"AKIA[A-Z\d]{{16}}|(?:{_KEY_PREFIX})(?=[A-Za-z_-]{{0,64}}+\d)[\w-]{{16,}}+",
}
# A long value containing a digit also counts as a secret when assigned to one of these names.
_ASSIGNED_SECRET = (
    r"(?=[A-Za-z_+/-]{0,64}+\d)"
    r"""(?<=(?i:token|secret|password|passwd|key)["']? {0,3}[=:] {0,3}["']?)[\w+/-]{12,}+"""
)

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}}){_WORD_START}"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?={_GIVEN} ))"
    rf"((?:{_GIVEN} ){{0,3}}{_NAME}){_WORD_END}"
)


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of names that follow a title or start with a known given name."""
    names = F.regexp_extract_all(text, F.lit(_PERSON), 1)
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, " ")))
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches any identifier and every occurrence of a text's `name_words`."""
    identifiers = "|".join(
        [*IDENTIFIER_PATTERNS.values(), _ASSIGNED_SECRET, BIRTH_DATE]
    )
    pattern = F.concat_ws("|", F.lit(identifiers), name_words)
    return F.concat(
        F.lit(f"{_WORD_START}{_NO_PLAIN_WORD}(?:"), pattern, F.lit(f"){_WORD_END}")
    )


def classify_mention(mention: Column) -> Column:
    """Return the PII kind of a mention matched by `build_mention_pattern`."""
    patterns = {**IDENTIFIER_PATTERNS, "given_name": _GIVEN, "surname": _NAME}
    kinds = [F.when(mention.rlike(f"^(?:{x})$"), kind) for kind, x in patterns.items()]
    return F.coalesce(
        *kinds, F.when(parse_date(mention).isNull(), "secret"), F.lit("birth_date")
    )


def extract_preserved_prefix(mention: Column, kind: Column) -> Column:
    """Return the non-identifying prefix: a country code, key issuer prefix or street type."""
    return (
        F.when(
            kind == "phone",
            F.regexp_extract(mention, r"^\+(?:\d{1,3}(?!\d)|[17]|\d\d)", 0),
        )
        .when(kind == "secret", F.regexp_extract(mention, f"^(?:{_KEY_PREFIX})", 0))
        .when(
            kind == "street_address",
            F.regexp_extract(mention, f"^(?:{_STREET_PREFIX}) ", 0),
        )
        .otherwise("")
    )


def extract_preserved_suffix(mention: Column, kind: Column) -> Column:
    """Return the non-identifying suffix: a top-level domain, gendered ending or street type."""
    ending_pattern = f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$"
    return (
        F.when(kind == "email", F.regexp_extract(mention, r"\.[^.]+$", 0))
        .when(kind == "surname", F.regexp_extract(mention, ending_pattern, 0))
        .when(
            kind == "street_address",
            F.regexp_extract(mention, f" (?:{_STREET_SUFFIX})$", 0),
        )
        .otherwise("")
    )


def normalize_entity(core: Column, kind: Column) -> Column:
    """Normalize `core` (a mention minus its preserved prefix and suffix) to a canonical key."""
    normalized = F.regexp_replace(F.lower(core), f"[^{ALPHANUMERIC}]", "")
    return (
        F.when(kind == "ip_address", core)
        .when(kind == "birth_date", parse_date(core).cast("string"))
        .otherwise(normalized)
    )
