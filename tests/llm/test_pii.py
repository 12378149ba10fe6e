"""Tests for replacing PII with surrogates. All names, addresses, numbers and secrets here are synthetic."""

import re
from ipaddress import ip_address

import pytest

from matinee.llm import pii, queries
from matinee.llm.pii import replace_personal_data
from matinee.llm.pii_detection import GIVEN_NAMES, find_personal_data
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import as_tuples, make_df

FEMALE, MALE = (
    "|".join(" ".join(names.values()).split()) for names in GIVEN_NAMES.values()
)
HER = rf"(?:{FEMALE}|\w+(?:na|на|νία))"
HIS = rf"(?:{MALE}|\w+(?:rio|слав|νής))"

# Each entry is (preserved prefix, PII value, regex its surrogate must match).
VALUES = [
    (
        "",
        "Jo.Doe78@mail3.example.com",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
    ),
    ("", "иван@пример.рф", r"[а-я]{4}@[а-я]{6}\.рф"),
    ("+1 ", "(422) 555-0170", r"\([2-9]\d\d\) \d{3}-\d{4}"),
    ("+49 ", "30 5550 1234", r"\d\d \d{4} \d{4}"),
    ("", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
    ("", "378282246310005", r"3\d{14}"),
    ("", "DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
    ("", "078-05-1120", r"\d{3}-\d\d-\d{4}"),
    ("", "203.0.113.7", r"\d+(\.\d+){3}"),
    ("", "2001:db8::ff00:42", r"[\da-f]{4}:[\da-f]{3}::[\da-f]{4}:\d\d"),
    ('token = "', "0a1b2c3d4e5f6a7b", r"(\d[a-f]){8}"),
    ("db_password=", "Hunter2!x9", r"[A-Z][a-z]{5}\d![a-z]\d"),
    ("AKIA", "MADEUPMADEUP0000", r"[A-Z]{12}\d{4}"),
    (
        "",
        "221B Maria Quill Street",
        r"[1-9]\d\d[A-Z] [A-Z][a-z]{4} [A-Z][a-z]{4} Street",
    ),
    ("", "14, rue de la Plume", r"[1-9]\d, rue de la [A-Z][a-z]{4}"),
    ("", "Calle del Tintero 7", r"Calle del [A-Z][a-z]{6} [1-9]"),
    ("", "Federkielstraße 120", r"[A-Z][a-z]{8}straße [1-9]\d\d"),
    ("", "ул. Перьевая, 35", r"ул\. [А-Я][а-я]{7}, [1-9]\d"),
    ("", "Maria Quill-Brook", rf"(?=[A-Z]){HER} [A-Z][a-z]+-[A-Z][a-z]+"),
    ("Mr. ", "Zebulon Fitch", rf"(?=[A-Z]){HIS} [A-Z][a-z]+"),
    ("Frau Dr. ", "Öztürk", r"[A-Z][a-z]+"),
    ("", "Ольга Петрова", rf"(?=[А-Я]){HER} [А-Я][а-я]+ова"),
    ("", "Иван Петров", rf"(?=[А-Я]){HIS} [А-Я][а-я]+ов"),
    ("", "Νίκος Παππάς", rf"(?=[Ά-Ω]){HIS} [Α-Ω][α-ω]+ίδης"),
]
NON_PII_TEXTS = [
    "Order 4111111111111112 of 2024-01-15 at 12:30:45, version 1.2.3.4.5 or 300.1.2.3, costs 1,234.56.",
    "Maria is alone here. The secret: patience. Licensed under the Apache License, Version 2.0. @home",
    "Wall Street fell by 12 points, and the Hauptstraße was closed on 3 days along the rue du Port.",
]
PII_TEXTS = [
    "Ms. Anna Weller met John Weller. Anna's number is 422.555.0170, and Weller writes JO.DOE78@MAIL3.EXAMPLE.COM!!",
    "Dr. Weller paid 4111111111111112 with 4111111111111111",
    "filler " * 100_000 + "203.0.113.7",
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each input text to its output row, from a single run with null and duplicate IDs and extra columns."""
    texts = (
        [f"See {prefix}{value} now." for prefix, value, _ in VALUES]
        + NON_PII_TEXTS
        + PII_TEXTS
        + EDGE_CASE_TEXTS
    )
    rows = [(i % 5 or None, text, text) for i, text in enumerate(texts)] * 2
    docs = with_conflicting_columns(
        make_df(spark, rows, f"{DOCS_SCHEMA}, old string"),
        "n_replaced",
        "_edit",
        "row_key",
        "kind",
    )
    result = (
        replace_personal_data(docs.repartition(3), "test key").toArrow().to_pylist()
    )
    assert len(result) == len(rows) and len(
        {(row["old"], row["text"]) for row in result}
    ) == len(texts)
    assert {(row["_edit"], row["row_key"], row["kind"]) for row in result} == {
        ("mine",) * 3
    }
    return {row["old"]: row for row in result}


@pytest.fixture(scope="module")
def surrogates(replaced):
    texts = {
        value: (f"See {prefix}", replaced[f"See {prefix}{value} now."]["text"])
        for prefix, value, _ in VALUES
    }
    return {
        value: text.removeprefix(prefix).removesuffix(" now.")
        for value, (prefix, text) in texts.items()
    }


@pytest.mark.parametrize("value, form", [entry[1:] for entry in VALUES])
def test_surrogate_preserves_kind_gender_script_and_format(surrogates, value, form):
    assert re.fullmatch(form, surrogates[value]) and surrogates[value] != value


def test_check_digits_and_ranges_stay_valid(surrogates):
    assert passes_luhn(surrogates["4111 1111 1111 1111"]) and passes_luhn(
        surrogates["378282246310005"]
    )
    iban = surrogates["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ip_address(surrogates["203.0.113.7"]).version == 4


def test_surrogates_are_consistent_across_formats_and_documents(replaced, surrogates):
    contact_row, payment_row, long_row = (replaced[text] for text in PII_TEXTS)
    phone = ".".join(re.findall(r"\d+", surrogates["(422) 555-0170"]))
    email = surrogates["Jo.Doe78@mail3.example.com"].upper()
    pattern = rf"Ms\. ({HER}) (\w+) met {HIS} \2\. \1's number is {phone}, and \2 writes {email}!!"
    match = re.fullmatch(pattern, contact_row["text"])
    assert match and not re.search("Anna|John|Weller", contact_row["text"])
    card = surrogates["4111 1111 1111 1111"].replace(" ", "")
    assert payment_row["text"] == f"Dr. {match[2]} paid 4111111111111112 with {card}"
    assert (payment_row["n_replaced"], payment_row["replaced_kinds"]) == (
        2,
        ["card", "family_name"],
    )
    assert long_row["text"] == "filler " * 100_000 + surrogates["203.0.113.7"]


def test_street_names_are_fully_replaced_and_do_not_capture_adjacent_pii(
    spark, surrogates
):
    assert not re.search(
        "Quill|Plume|Tintero|Federkiel|Перьевая", " ".join(surrogates.values())
    )
    values = {
        "phone": "422-555-0170",
        "card": "4111 1111 1111 1111",
        "ipv4": "203.0.113.7",
        "email": "7.jo@mail.test",
    }
    detections = find_personal_data(
        documents(spark, [f"Calle Tintero {value}" for value in values.values()])
    )
    assert sorted(as_tuples(detections.select("kind", "value"))) == sorted(
        values.items()
    )


def test_texts_without_pii_are_unchanged(replaced):
    for text in NON_PII_TEXTS + EDGE_CASE_TEXTS:
        assert [
            replaced[text][name] for name in ("text", "n_replaced", "replaced_kinds")
        ] == [text, 0, []]


def test_surrogates_are_unique_despite_collisions_and_depend_on_key(
    spark, without_broadcast, surrogates
):
    # This email format has only 1,000 possible values, so many initial candidates collide.
    texts = [f"{number:02d}@7.org" for number in range(100)]
    rows = by_id(
        replace_personal_data(documents(spark, [*texts, "203.0.113.7"]), "another key")
    )
    assert rows.pop(100)["text"] not in ("203.0.113.7", surrogates["203.0.113.7"])
    actual = {row["text"] for row in rows.values()}
    assert (
        len(actual) == 100
        and not actual & set(texts)
        and all(re.fullmatch(r"\d\d@\d\.org", text) for text in actual)
    )


def test_exhausted_format_is_lengthened_to_keep_surrogates_unique(spark):
    # Every possible value of these two formats already appears in the input.
    secrets = [f"password=*****{n}" for n in range(10)]
    emails = [f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"]
    texts = [*secrets, *emails, "A@A.ORG", "078-05-1120"]
    rows = by_id(replace_personal_data(documents(spark, texts), "test key"))
    actual = {text: rows[doc_id]["text"] for doc_id, text in enumerate(texts)}
    assert len(set(actual.values())) == len(texts) and not set(actual.values()) & set(
        texts
    )
    assert all(re.fullmatch(r"password=\d+\*{5}\d", actual[text]) for text in secrets)
    assert all(
        re.fullmatch(r"[aeiou]{2,}@[aeiou]\.org", actual[text]) for text in emails
    )
    assert actual["A@A.ORG"] == actual["a@a.org"].upper() and re.fullmatch(
        r"\d{3}-\d\d-\d{4}", actual["078-05-1120"]
    )


def test_query_plans_do_not_leak_key_or_its_digest(spark, monkeypatch, capsys):
    def explain_and_store(df, store=pii.store):
        df.explain(extended=True)
        df.explain("formatted")
        return store(df)

    monkeypatch.setattr(pii, "store", explain_and_store)
    entities = make_df(
        spark,
        [("one", "ipv4", "203.0.113.7")],
        "entity string, kind string, canonical string",
    )
    assert pii.assign_surrogates(entities, "test key").count() == 1
    plans = capsys.readouterr().out
    assert "sha2" in plans and not re.search("test key|[0-9a-f]{64}", plans)


def test_empty_input_returns_no_rows(spark):
    assert as_tuples(replace_personal_data(documents(spark, []), "test key")) == []


def test_query_replaces_all_pii_without_python_udfs(
    spark, medium_dir, corpus_sql, capsys
):
    result = queries.pseudonymised_documents(spark, medium_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows, n_values = by_id(result), 0
    for key, text in corpus_sql("SELECT doc_id, text FROM documents"):
        values = re.findall(
            r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|(?i:[\da-f]{40})",
            text,
        )
        values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not any(value in rows[key]["text"] for value in values) and (
            rows[key]["text"] != text
        ) == bool(values)
        n_values += len(values)
    assert n_values > 50
