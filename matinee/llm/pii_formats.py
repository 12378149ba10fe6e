"""Column expressions that generate surrogates with the same kind, gender, script and format as the original PII.

Values are compared and generated in canonical form, so `+1 (555) 010-4477` and `555.010.4477` are the
same number. `format_surrogate` then applies each mention's case and punctuation to the surrogate.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from matinee.llm.pii_detection import (
    GIVEN_NAMES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREET_COMPOUND_SUFFIXES,
    STREET_PARTICLES,
    luhn_digit,
)

DIGITS = "0123456789"
# Vowels and consonants used to build synthetic words, by script.
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghklmnprstvz"),
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "Greek": ("αειου", "βγδκλμνπρτφχ"),
}
# Suffixes for synthetic names, by script and role. Cyrillic and Greek family names are gendered.
NAME_ROLES = ("female_name", "male_name", "given_name", "family_name", "her_family")
NAME_SUFFIXES = {
    "Latin": ("na", "rio", "n", "ner", "ner"),
    "Cyrillic": ("на", "слав", "ша", "нов", "нова"),
    "Greek": ("νία", "νής", "ν", "νίδης", "νίδου"),
}
FEMALE_SURNAME_SUFFIX = "(?:[вн]а|ая|ο[υύ]|[ηήαά])$"
# Number of attempts that sample from the list of real given names; later attempts use increasingly long synthetic names.
NAME_LIST_ATTEMPTS = 2
# After this many failed attempts the format is running out of values, so each retry adds one character.
SAME_LENGTH_ATTEMPTS = 12
_ALPHANUMERIC = r"[\p{L}\p{N}]"
# Substrings that are preserved because they indicate a value's kind without identifying anyone.
PRESERVED_PATTERNS = {
    "email": r"\.[^.]+$",
    "street": rf"(?iu)(?<!\S)(?:{STREET_PREFIXES}|{STREET_PARTICLES}) | (?:{STREET_SUFFIXES})$|(?:{STREET_COMPOUND_SUFFIXES}) ",
}
_NEVER_MATCH = "(?!)"


def canonical(kind: Column, value: Column) -> Column:
    """Normalise case and number punctuation so that variants of the same entity compare equal."""
    is_number = kind.isin("phone", "card", "national_id", "iban")
    return lower(when(is_number, regexp_replace(value, r"\W", "")).otherwise(value))


def _seeded_choice(choices: str | list[str], *seed: Column) -> Column:
    return split(lit(" ".join(choices)), " ")[
        pmod(xxhash64(*seed), len(choices)).cast("int")
    ]


def _scramble(value: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with one of the same class and script. Hex values remain valid hex."""

    def replace_character(character: Column, index: Column) -> Column:
        replacement = when(character.rlike(r"\d"), _seeded_choice(DIGITS, seed, index))
        replacement = replacement.when(
            character.rlike("[a-f]") & is_hex, _seeded_choice("abcdef", seed, index)
        )
        for script, (vowels, consonants) in ALPHABETS.items():
            replacement = replacement.when(
                character.rlike(f"[{vowels}]"), _seeded_choice(vowels, seed, index)
            )
            replacement = replacement.when(
                character.rlike(rf"\p{{Is{script}}}"),
                _seeded_choice(consonants, seed, index),
            )
        return replacement.otherwise(character)

    is_hex = left(value, lit(64)).rlike("^[0-9a-f:-]+$")
    return array_join(transform(split(value, ""), replace_character), "")


def _left_pad_value(value: Column, pad_length: Column | int) -> Column:
    """Left-pad a value with `pad_length` copies of its first letter or digit."""
    return concat(repeat(regexp_extract(value, _ALPHANUMERIC, 0), pad_length), value)


def _scramble_partially(kind: Column, value: Column, seed: Column) -> Column:
    """Scramble a value except for its kind's `PRESERVED_PATTERNS` matches. House numbers never start with 0."""
    preserved_pattern = coalesce(
        *(when(kind == name, pattern) for name, pattern in PRESERVED_PATTERNS.items()),
        lit(_NEVER_MATCH),
    )
    segments = transform(
        split(value, preserved_pattern),
        lambda segment, index: _scramble(segment, xxhash64(seed, index)),
    )
    scrambled = interleave(segments, regexp_extract_all(value, preserved_pattern, 0))
    return regexp_replace(
        scrambled, when(kind == "street", r"(?<!\d)0").otherwise(_NEVER_MATCH), lit("1")
    )


def _generate_digits(n_digits: Column, seed: Column) -> Column:
    return array_join(
        transform(
            sequence(lit(1), n_digits),
            lambda index: _seeded_choice(DIGITS, seed, index),
        ),
        "",
    )


def _generate_phone(value: Column, seed: Column) -> Column:
    first_digit = when(value.startswith("0"), "0").otherwise(
        _seeded_choice("23456789", seed)
    )
    return concat(first_digit, _generate_digits(length(value) - 1, seed))


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit (the card network) and a valid Luhn check digit."""
    payload = concat(left(value, lit(1)), _generate_digits(length(value) - 2, seed))
    return concat(payload, luhn_digit(payload))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = left(value, lit(2))
    account = _scramble(substr(value, lit(5)), seed)
    numbers = transform(
        split(concat(account, country, lit("00")), ""),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _generate_ipv4(seed: Column) -> Column:
    octets = (
        pmod(xxhash64(seed, lit(index)), max_octet) + 1
        for index, max_octet in enumerate((223, 254, 254, 254))
    )
    return concat_ws(".", *(octet.cast("string") for octet in octets))


def _generate_name(
    script: str, kind: Column, word: Column, seed: Column, attempt: int
) -> Column:
    vowels, consonants = ALPHABETS[script]
    n_syllables = 3 + max(0, attempt - NAME_LIST_ATTEMPTS)
    syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
    role = when(
        (kind == "family_name") & word.rlike(FEMALE_SURNAME_SUFFIX), "her_family"
    ).otherwise(kind)
    suffix = coalesce(
        *(
            when(role == name, role_suffix)
            for name, role_suffix in zip(NAME_ROLES, NAME_SUFFIXES[script])
        )
    )
    synthetic_name = concat(
        *(_seeded_choice(syllables, seed, lit(index)) for index in range(n_syllables)),
        suffix,
    )
    name_lists = GIVEN_NAMES.items() if attempt < NAME_LIST_ATTEMPTS else ()
    sampled_names = (
        when(kind == gender, _seeded_choice(names[script].lower().split(), seed))
        for gender, names in name_lists
    )
    return coalesce(*sampled_names, synthetic_name)


def _name(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    def replace_word(word: Column, index: Column) -> Column:
        word_seed = xxhash64(seed, index)
        names_by_script = {
            script: _generate_name(script, kind, word, word_seed, attempt)
            for script in ALPHABETS
        }
        script_cases = (
            when(word.rlike(rf"^\p{{Is{script}}}"), name)
            for script, name in names_by_script.items()
        )
        return coalesce(*script_cases, names_by_script["Latin"])

    return array_join(transform(split(value, "-"), replace_word), "-")


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a canonical surrogate from `seed`, using the canonical `value` only as a format template."""
    template = _left_pad_value(value, max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS))
    return (
        when(kind.endswith("_name"), _name(kind, value, seed, attempt))
        .when(kind == "phone", _generate_phone(template, seed))
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(kind == "ipv4", _generate_ipv4(seed))
        .otherwise(_scramble_partially(kind, template, seed))
    )


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with `segments`."""
    return array_join(
        zip_with(
            segments,
            insertions,
            lambda segment, insertion: concat_ws("", segment, insertion),
        ),
        "",
    )


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the case and punctuation of the original `value` to a canonical surrogate."""
    template = _left_pad_value(
        value,
        regexp_count(surrogate, lit(_ALPHANUMERIC))
        - regexp_count(value, lit(_ALPHANUMERIC)),
    )
    template_chars, surrogate_chars = (
        regexp_extract_all(text, lit(_ALPHANUMERIC), 0)
        for text in (template, surrogate)
    )
    cased_chars = zip_with(
        template_chars,
        surrogate_chars,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    capitalised = array_join(
        transform(split(surrogate, "-"), lambda word: initcap(word)), "-"
    )
    return (
        when(kind.endswith("_name"), capitalised)
        .when(kind == "ipv4", surrogate)
        .otherwise(interleave(split(template, _ALPHANUMERIC), cased_chars))
    )
