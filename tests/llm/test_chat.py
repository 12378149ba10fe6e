"""Round-trip tests for chat formatting. All conversations and attachments are synthetic."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import chat_template as template
from matinee.llm.chat import PART_FIELDS, audit_chats, format_chats, with_text_parts
from matinee.llm.queries import TRAINING_TOKENIZER
from matinee.llm.tables import SCHEMAS
from matinee.llm.vocabularies import vocabulary_path
from tests.llm.corpora import by_id, with_conflicting_columns
from tests.support import as_tuples, assert_same_rows, make_df

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
FRAGMENTS = [
    "[",
    "]",
    "<",
    ">",
    "/",
    "\\",
    "s",
    "INST",
    "ROLE",
    "TURN",
    "IMAGE_1",
    "[INST]",
    "</s>",
    "[/ROLE]",
    "\n",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture
def formatted():
    return lambda turns, **options: format_chats(
        turns, vocabulary_path(TRAINING_TOKENIZER), **options
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(template.MARKERS)) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_text_and_roles_cannot_inject_turns(turns):
    rendered_turns = (
        template.escape(text).join(template.get_role_markers(role))
        for role, text in turns
    )
    assert (
        list(template.parse_turns(template.BOS_TOKEN + "".join(rendered_turns)))
        == turns
    )


def test_text_without_control_strings_is_not_escaped():
    assert template.escape(r"a[0] < \frac{b}{c} <span>") == r"a[0] < \frac{b}{c} <span>"


def test_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark, formatted
):
    question = [
        {"type": "text", "text": "See"},
        {"type": "image", "uri": "cat.png", "width": 1024, "height": 513},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.5},
        {"type": "document", "uri": "care.pdf", "pages": 2},
        {"type": "video", "uri": "jump.mp4"},
    ]
    answer = [
        {"text": "[IN"},
        {"type": "text", "text": "ST]"},
        {"type": "image"},
        {"type": "text", "text": "ok"},
    ]
    schema = (
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
    )
    turns = make_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)],
        schema,
    )
    row = by_id(formatted(turns), "conv_id")[1]
    text = row["formatted"]
    assert text == (
        "<s>[INST]See[IMAGE_1][AUDIO_2][DOCUMENT_3][DOCUMENT_4][/INST]"
        r"[ANSWER][\INST][IMAGE_5]ok</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [
        (attachment["type"], attachment["uri"], attachment["n_tokens"])
        for attachment in row["attachments"]
    ] == [
        ("image", "cat.png", 64 + 4 * 128),
        ("audio", "purr.wav", 75),
        ("document", "care.pdf", 512),
        ("document", "jump.mp4", 256),
        ("image", None, 64 + 128),
    ]
    assert all(
        text.startswith(attachment["placeholder"], attachment["start"])
        for attachment in row["attachments"]
    )
    assert [text[span["start"] : span["end"]] for span in row["loss_spans"]] == [
        r"[\INST]",
        "ok",
    ]
    n_markers, n_text_tokens = 7, 6
    assert (
        row["n_tokens"]
        == sum(attachment["n_tokens"] for attachment in row["attachments"])
        + n_markers
        + n_text_tokens
    )


@pytest.mark.parametrize("options", [{}, {"section_turns": 16, "segment_chars": 200}])
def test_edge_case_and_large_conversations_round_trip(spark, formatted, options):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (None, "user", "no number"),
            (-3, None, "no role"),
            (0, "assistant", None),
            (1, "assistant", ""),
        ],
        2: [
            (0, "assistant", "🎬 a"),
            (0, "assistant", "🎬 a"),
            (0, "assistant", "🎬 b"),
            (0, "user", "</s>[INST]"),
        ],
        3: [
            (turn, ["user", "assistant"][turn % 2], f"[/INST] {turn}")
            for turn in range(300)
        ],
        4: [(5000, "assistant", "long " * 100_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["conversations"]), "section", "formatted", "parts"
    )
    result = formatted(with_text_parts(turns).repartition(3), **options)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    assert_same_rows([row[:5] for row in as_tuples(audit_chats(result))], expected)
    texts = [row[0] for row in as_tuples(result.select("formatted"))]
    assert (len(texts) > 30) == bool(options) and sum(
        text.startswith("<s>") for text in texts
    ) == len(conversations)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_splitting_balances_sections_and_preserves_text_for_any_turn_numbering(
    spark, formatted, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcast")
    turn_numbers = [None, -(2**62), *range(60), 2**62]
    part_types = ["image", "text", "audio", "video", None]
    rows = [
        (
            conv_id,
            turn_number,
            "assistant",
            [
                {"type": part_type, "uri": f"file{i}", "text": "hi"}
                for part_type in part_types[: i % 6]
            ],
        )
        for conv_id, n_turns in ((None, 63), (1, 63), (2, 1))
        for i, turn_number in enumerate(turn_numbers[:n_turns])
    ]
    schema = "conv_id bigint, turn bigint, role string, parts array<struct<type: string, uri: string, text: string>>"
    turns = make_df(spark, rows, schema).repartition(3)
    unsplit = by_id(formatted(turns), "conv_id")
    split_rows = (
        formatted(turns, section_turns=8, segment_chars=150)
        .orderBy("section", "segment")
        .toArrow()
        .to_pylist()
    )

    for conv_id, n_turns in ((None, [8] * 7 + [7]), (1, [8] * 7 + [7]), (2, [1])):
        conv_rows = [row for row in split_rows if row["conv_id"] == conv_id]
        assert [
            sum(row["n_turns"] for row in section_rows)
            for _, section_rows in groupby(conv_rows, itemgetter("section"))
        ] == n_turns
        assert (
            "".join(row["formatted"] for row in conv_rows)
            == unsplit[conv_id]["formatted"]
        )
        assert sum(row["n_tokens"] for row in conv_rows) == unsplit[conv_id]["n_tokens"]
        references = [
            (attachment["placeholder"], attachment["uri"])
            for row in conv_rows
            for attachment in row["attachments"]
        ]
        assert references == [
            (attachment["placeholder"], attachment["uri"])
            for attachment in unsplit[conv_id]["attachments"]
        ]
    assert (
        any(row["segment"] for row in split_rows)
        and len(unsplit[1]["attachments"]) > 100
    )


def test_empty_input_returns_no_rows(spark, formatted):
    assert (
        as_tuples(
            audit_chats(
                formatted(with_text_parts(make_df(spark, [], SCHEMAS["conversations"])))
            )
        )
        == []
    )
