"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pytest

import corpus_pipeline
from matinee.llm.tables import SCHEMAS
from tests.llm.corpora import by_id, generate_prose, with_conflicting_columns
from tests.support import as_tuples, make_df


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on rows and returns each stage's input and the final output."""

    def run_pipeline(rows: list[tuple]) -> tuple[list[list[dict]], list[tuple]]:
        docs = with_conflicting_columns(
            make_df(spark, rows, SCHEMAS["documents"]), "kept", "n_replaced"
        )
        stage_inputs = []
        docs.write.parquet(str(tmp_path / "documents.parquet"))

        def spy_on(stage):
            def wrapper(session, input_df, directory):
                assert input_df.dtypes == docs.dtypes[:5] and input_df.inputFiles()
                stage_inputs.append(input_df)
                return stage(
                    session,
                    with_conflicting_columns(input_df, "kept", "n_replaced", "length"),
                    directory,
                )

            return wrapper

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on(f)) for name, f in corpus_pipeline.STAGES],
        )
        return stage_inputs, as_tuples(corpus_pipeline.run(spark, str(tmp_path)))

    return run_pipeline


def test_each_stage_receives_previous_stage_output(run):
    rng = random.Random(11)
    texts = {doc_id: generate_prose(rng, 200) for doc_id in range(30)}
    passage = generate_prose(rng, 60)
    unique_text = generate_prose(rng, 150)
    texts |= {
        30: None,
        31: "",
        32: generate_prose(rng, 200).upper(),
        33: texts[0],
        34: texts[1] + " The end.",
    }
    texts |= {
        35: f"{passage} {generate_prose(rng, 150)}",
        36: f"{passage} {unique_text}",
        37: generate_prose(rng, 20_000),
    }
    texts[38] = f"{generate_prose(rng, 150)} Write to made.up@example.com soon."
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    stage_inputs, output = run(
        rows + [rows[2]] * 3 + [(None, generate_prose(rng, 100), None, None, None)]
    )

    valid_ids = texts.keys() - {30, 31, 32} | {None}
    assert {row[0] for row in as_tuples(stage_inputs[1])} == valid_ids and stage_inputs[
        1
    ].count() == len(valid_ids) + 3
    deduped, trimmed, masked = map(by_id, stage_inputs[2:])
    assert (
        deduped.keys()
        == trimmed.keys()
        == masked.keys()
        == valid_ids - {33, 34}
        == {row[0] for row in output}
    )
    assert [doc_id for doc_id in trimmed if trimmed[doc_id] != deduped[doc_id]] == [36]
    assert (trimmed[36]["text"], trimmed[36]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert [doc_id for doc_id in masked if masked[doc_id] != trimmed[doc_id]] == [
        38
    ] and "made.up" not in masked[38]["text"]


def test_empty_input_returns_no_rows(run):
    assert run([])[1] == []
