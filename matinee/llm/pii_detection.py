"""PII detection with a single regular expression, using only built-in Spark functions.

A mention is one regex match. It is parsed into parts, each with a `lead` (a prefix to preserve, such
as `password=`, a country code or `Dr. `), a `value` to replace and its PII `kind`. A card-like number
that fails the Luhn check is stored entirely in `lead`, so it is not replaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from matinee.llm.tables import row_key

# Common given names by kind and script.
GIVEN_NAMES = {
    "female_name": {
        "Latin": "Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika Nathalie Olivia "
        "Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan",
        "Cyrillic": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Greek": "Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    },
    "male_name": {
        "Latin": "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Hans James Javier Jean John "
        "José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Paul Pedro "
        "Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang",
        "Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Greek": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    },
}
# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    "female_name": r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme\.?|Mlle\.?|Señora|Sra\.|Госпожа|Κυρία",
    "male_name": r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|Господин|Κύριος",
    "given_name": r"Dr\.?|Prof\.?|Mx\.?",
}
# Street types that follow, precede or are compounded with the street name, and the particles linking type and name.
STREET_SUFFIXES = "Street|Avenue|Road|Lane|Boulevard|Ave|Blvd|Rd"
STREET_PREFIXES = r"[Rr]ue|avenue|boulevard|Calle|Avenida|улица|ул\.|Οδός"
STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|allee"
STREET_PARTICLES = "de la|del|des|du|de"

# Latin, Greek and Cyrillic letter ranges.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_CAPITALISED = rf"[{LETTERS}&&\p{{Lu}}][{LETTERS}&&\p{{Ll}}]{{1,30}}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Da-d]?"
_STREET_NAME = f"(?: {_CAPITALISED}){{1,3}}"
_PREFIXED_STREET = f"(?:{STREET_PREFIXES})(?: (?:{STREET_PARTICLES}))?{_STREET_NAME}"
_COMPOUND_STREET = f"(?>{_CAPITALISED})(?<={STREET_COMPOUND_SUFFIXES})"
# A number followed by this pattern is the start of another value, not a house number.
_CONTINUATION = r"[ .-]\d|\S{0,63}@"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_SECRET_NAME = "(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_UNQUOTED = "[!#-&(-~]"
# An unquoted value after a colon must contain a digit, to avoid matching ordinary prose.
_ASSIGNMENT = rf"""["']? ?(?:= ?["']?|: ?["']|: ?(?={_UNQUOTED}{{0,64}}\d))"""

# (kind, lead pattern, value pattern) for all PII except names. The first entry to match at a position takes precedence.
FORMATS = (
    (
        "email",
        "",
        rf"[{LETTERS}\d][{LETTERS}\d._%+-]{{0,63}}+@[{LETTERS}\d.-]{{1,253}}\.[{LETTERS}]{{2,24}}",
    ),
    ("secret", _SECRET_NAME + _ASSIGNMENT, f"{_UNQUOTED}{{5,}}[A-Za-z0-9]"),
    ("secret", "AKIA|gh[pousr]_|sk[-_]|xox[abp]-", r"[\w-]{16,}"),
    ("iban", "", r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    ("card", "", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"),
    ("national_id", "", r"\d{3}-\d{2}-\d{4}"),
    ("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    (
        "ipv6",
        "",
        rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}",
    ),
    (
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    ),
    ("phone", r"\+(?:\d{1,3}[ .-]|[17]|\d{2})", r"\(?\d(?:\)?[ .-]?\d){7,11}"),
    (
        "street",
        "",
        f"{_HOUSE_NUMBER}(?:{_STREET_NAME} (?:{STREET_SUFFIXES})|,? {_PREFIXED_STREET})",
    ),
    (
        "street",
        "",
        f"(?:{_PREFIXED_STREET},?|{_COMPOUND_STREET}) {_HOUSE_NUMBER}(?!{_CONTINUATION})",
    ),
)

_TITLE = f"(?:(?:{'|'.join(TITLES.values())}) ){{1,3}}"
_GIVEN_NAME = "|".join(
    name
    for scripts in GIVEN_NAMES.values()
    for names in scripts.values()
    for name in names.split()
)
_NAME = f"(?:O')?{_CAPITALISED}(?:-?{_CAPITALISED})?"
# A given name alone causes too many false positives, so require a title before it or a family name after it.
PERSON_PATTERN = rf"(?=\p{{Lu}})(?:{_TITLE}{_NAME}(?: {_NAME})?|(?=\p{{L}}{{2,12}}+ \p{{Lu}})(?:(?:{_GIVEN_NAME}) ){{1,2}}{_NAME})"

_BEFORE = rf"(?<![{LETTERS}\d])(?:"
_AFTER = rf")(?![{LETTERS}\d])"
_ANY_PII_PATTERN = "|".join(
    [*(f"(?:{lead})(?:{value})" for _, lead, value in FORMATS), PERSON_PATTERN]
)
MENTION_PATTERN = _BEFORE + _ANY_PII_PATTERN + _AFTER


def mention_pattern(names: Column) -> Column:
    """Extend `MENTION_PATTERN` to match standalone occurrences of the `names` found in a document."""
    return concat(
        lit(_BEFORE), concat_ws("|", lit(_ANY_PII_PATTERN), names), lit(_AFTER)
    )


def luhn_digit(payload: Column) -> Column:
    """Compute the Luhn check digit that completes a card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(digit)

    terms = transform(split(reverse(payload), "").cast("array<int>"), luhn_term)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), 10).cast("string")


def _passes_luhn(number: Column) -> Column:
    return number.endswith(luhn_digit(regexp_replace(number, r"\D|.$", "")))


def _part_struct(lead: Column, kind: Column, value: Column) -> Column:
    return struct(lead.alias("lead"), kind.alias("kind"), value.alias("value"))


def _name_words(mention: Column) -> Column:
    return split(regexp_replace(mention, f"^{_TITLE}", ""), " ")


def _classify_name_words(mention: Column) -> Column:
    """Return a (`kind`, `value`) struct for each word of a person's name."""
    words = _name_words(mention)
    title_kinds = [
        when(mention.rlike(f"(?:^| )(?:{titles}) "), kind)
        for kind, titles in TITLES.items()
    ]

    def classify(word: Column, index: Column) -> Column:
        lookup_kinds = (
            when(word.isin(" ".join(names.values()).split()), kind)
            for kind, names in GIVEN_NAMES.items()
        )
        family_kind = when(index == size(words) - 1, "family_name")
        kind = coalesce(
            when(index > 0, family_kind), *lookup_kinds, family_kind, *title_kinds
        )
        return struct(kind.alias("kind"), word.alias("value"))

    return transform(words, classify)


def _parse_mention(mention: Column, name_kinds: Column) -> Column:
    format_cases = []
    for kind, lead_pattern, value_pattern in FORMATS:
        full_pattern = f"^({lead_pattern})({value_pattern})$"
        matched_lead, matched_value = (
            regexp_extract(mention, full_pattern, group) for group in (1, 2)
        )
        part = _part_struct(matched_lead, lit(kind), matched_value)
        if kind == "card":
            part = when(_passes_luhn(mention), part).otherwise(
                _part_struct(mention, lit(None), lit(None))
            )
        format_cases.append(when(mention.rlike(full_pattern), array(part)))

    def build_name_part(word: Column, index: Column) -> Column:
        lead = when(index == 0, regexp_extract(mention, f"^{_TITLE}", 0)).otherwise(" ")
        return _part_struct(lead, get(name_kinds, index), word)

    return coalesce(*format_cases, transform(_name_words(mention), build_name_part))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention part: `row_key`, `mention_no`, `part_no`, `lead`, `kind` and `value`.

    If a document mentions a person, each word of their name is also matched on its own in that document.
    """
    texts = docs.filter(col("text").rlike(MENTION_PATTERN)).select(
        row_key().alias("row_key"), "text"
    )
    with_matches = texts.withColumn(
        "found", regexp_extract_all("text", lit(MENTION_PATTERN), 0)
    )
    person_mentions = F.filter(
        array_distinct("found"), lambda mention: mention.rlike(f"^{PERSON_PATTERN}$")
    )
    with_names = with_matches.withColumn(
        "names",
        array_distinct(flatten(transform(person_mentions, _classify_name_words))),
    )

    def lookup_name_kind(word: Column) -> Column:
        return get(F.filter("names", lambda name: name["value"] == word), 0)["kind"]

    def add_name_kinds(mention: Column) -> Column:
        return struct(
            mention.alias("text"),
            transform(_name_words(mention), lookup_name_kind).alias("name_kinds"),
        )

    extended_matches = regexp_extract_all(
        "text", mention_pattern(col("names.value")), 0
    )
    mentions = transform(
        when(size("names") > 0, extended_matches).otherwise(col("found")),
        add_name_kinds,
    )
    # Every row has a mention. The outer explode stops Spark from adding a non-empty filter that would rerun the regex.
    exploded = with_names.select(
        "row_key", posexplode_outer(mentions).alias("mention_no", "mention")
    )
    parts = posexplode_outer(
        _parse_mention(col("mention.text"), col("mention.name_kinds"))
    ).alias("part_no", "part")
    return exploded.select("row_key", "mention_no", parts).select(
        "row_key", "mention_no", "part_no", "part.*"
    )
