"""Column expressions that generate keyed PII surrogates and format them to match each mention."""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.llm.birth_dates import permute_date, format_date_like
from parcelscope.llm.mentions import ALPHANUMERIC
from parcelscope.llm.person_names import GIVEN_NAMES

# After this many collisions, a surrogate may be longer than the original to widen the value space.
SAME_SIZE_ATTEMPTS = 4

# A corpus may contain every value of these low-cardinality kinds, so their values are permuted.
PERMUTED_KINDS = ("given_name", "birth_date")

# Consonants and vowels of each script, which alternate in a surrogate. Latin is the fallback.
LATIN = ("bdfgklmnprstvz", "aeiou")
SCRIPTS = {
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
    "Arabic": ("بتجدرزسفقكلمن", "اوي"),
    "Hebrew": ("בגדזכלמנספקרשת", "אהוי"),
    "Devanagari": ("कगचजतदनपबमरलवस", "अइउए"),
    "Hiragana": ("かきこさしたちなのはまみやら", "あいうえお"),
    "Katakana": ("カキコサシタチナノハマミヤラ", "アイウエオ"),
    "Hangul": ("강김민박서수윤이장정조지최한", "아연영우은준현호"),
    "Han": ("王李张刘陈杨黄赵周吴徐孙林何", "文明华平安海玉春"),
}


def generate_surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """Generate a candidate surrogate for an entity, in the form returned by `normalize_entity`.

    The result is deterministic, but appears random to anyone who does not know `key`.
    """
    seed = F.sha2(
        F.concat_ws("\n", F.lit(_derive_key(key, f"attempt {attempt}")), kind, entity),
        256,
    )
    padding = max(attempt - SAME_SIZE_ATTEMPTS + 1, 0)
    template = F.split(
        F.concat(entity, F.repeat(F.right(entity, F.lit(1)), padding)), ""
    )
    is_hex = kind.isin("secret", "ipv6_address", "mac_address") & entity.rlike(
        "^[0-9a-f]*$"
    )

    def build_candidate(params: Column) -> Column:
        chars = F.transform(
            template, lambda x, i: _substitute_char(x, i, params.seed, params.is_hex)
        )
        candidate = F.array_join(chars, "")
        return (
            F.when(kind == "given_name", _permute_given_name(entity, key))
            .when(kind == "birth_date", _permute_birth_date(entity, key))
            .when(
                kind == "street_address", F.regexp_replace(candidate, r"(?<!\d)0", "1")
            )
            .when(
                kind == "ip_address",
                _generate_ip_address(entity, params.seed, same_size=not padding),
            )
            .when(kind == "card", _generate_card_number(entity, candidate))
            .when(kind == "iban", _generate_iban(entity, candidate))
            .otherwise(candidate)
        )

    # Pass `seed` and `is_hex` through a one-element array to evaluate them once, not per character.
    return F.transform(F.array(record(seed=seed, is_hex=is_hex)), build_candidate)[0]


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate with the punctuation and capitalization of the mention it replaces."""

    def append_segment(state: Column, segment: Column) -> Column:
        is_alphanumeric = segment.rlike(f"^[{ALPHANUMERIC}]")
        part = F.when(
            is_alphanumeric, F.substring(surrogate, state.used + 1, F.length(segment))
        )
        consumed = state.used + F.when(is_alphanumeric, F.length(segment)).otherwise(0)
        return record(
            text=F.concat(state.text, F.coalesce(part, segment)), used=consumed
        )

    formatted = F.aggregate(
        F.regexp_extract_all(
            mention, F.lit(f"[{ALPHANUMERIC}]+|[^{ALPHANUMERIC}]+"), 0
        ),
        record(text=F.lit(""), used=F.lit(0)),
        append_segment,
        lambda state: F.concat(state.text, F.substr(surrogate, state.used + 1)),
    )
    cased_chars = F.zip_with(
        F.split(formatted, ""),
        F.split(mention, ""),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind == "ip_address", surrogate)
        .when(
            kind == "birth_date", format_date_like(mention, surrogate.try_cast("date"))
        )
        .otherwise(F.array_join(cased_chars, ""))
    )


def _derive_key(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), "sha256").hexdigest()


def _seeded_randint(
    seed: Column, position: Column, upper_bound: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(upper_bound)).cast("int")


def _substitute_char(
    char: Column, position: Column, seed: Column, is_hex: Column
) -> Column:
    """Replace a digit with a pseudorandom digit, or a letter with one from the same script."""
    scripts = [
        F.when(char.rlike(rf"\p{{Is{x}}}"), F.lit(list(y))) for x, y in SCRIPTS.items()
    ]
    alphabet = (
        F.when(char.rlike(r"\p{N}"), "0123456789")
        .when(is_hex, "abcdef")
        .otherwise(F.get(F.coalesce(*scripts, F.lit(list(LATIN))), position % 2))
    )
    return F.substring(
        alphabet, _seeded_randint(seed, position, F.length(alphabet)) + 1, 1
    )


def _permute_given_name(name: Column, key: str) -> Column:
    """Map a name to the next one of the same script and gender in a keyed cyclic order.

    The mapping is one-to-one, so surrogate names never collide.
    """
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted((x.lower() for x in names), key=lambda x: _derive_key(key, x))
        successors |= zip(cycle, [*cycle[1:], cycle[0]])
    return F.map_from_arrays(F.lit(list(successors)), F.lit(list(successors.values())))[
        name
    ]


def _permute_birth_date(birth_date: Column, key: str) -> Column:
    return permute_date(
        birth_date.try_cast("date"), _derive_key(key, "birth dates")
    ).cast("string")


def _generate_ip_address(address: Column, seed: Column, same_size: bool) -> Column:
    def make_octet(octet: Column, position: Column) -> Column:
        if not same_size:
            return _seeded_randint(seed, position, 256)
        low, count = (
            F.get(F.lit(x), F.length(octet) - 1) for x in ([1, 10, 100], [9, 90, 155])
        )
        return low + _seeded_randint(seed, position, count)

    return F.array_join(
        F.transform(F.split(address, r"\."), make_octet).cast("array<string>"), "."
    )


def _generate_card_number(number: Column, candidate: Column) -> Column:
    """Generate a card number that keeps the original's network digit and Luhn check result."""
    payload = F.concat(
        F.left(number, F.lit(1)), F.substring(candidate, 2, F.length(candidate) - 2)
    )
    check_digit = F.pmod(
        _luhn_sum(number) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _generate_iban(iban: Column, candidate: Column) -> Column:
    """Generate an IBAN with the original country code and recomputed check digits."""

    def mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.left(iban, F.lit(2))
    bban = F.substr(candidate, F.lit(5))
    checksum = 98 - F.aggregate(
        F.split(F.concat(bban, country, F.lit("00")), ""), F.lit(0), mod97
    )
    return F.concat(country, F.format_string("%02d", checksum), bban)


def _luhn_sum(number: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = F.split(F.reverse(number), "").cast("array<int>")
    terms = F.transform(
        digits, lambda x, i: F.when(i % 2 == 1, F.get(doubled, x)).otherwise(x)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)
