"""Tests for chat formatting, using hand-computed examples and round trips on synthetic turns."""

import random

import pytest
from pyspark.sql.functions import col, lit, size

from shopsignal.llm.chat import ESCAPE, Template, format_conversations
from tests.llm.corpus import CONFLICTING_COLUMNS, make_dataframe

INSTRUCTION_STYLE = Template(
    "<s>", "[INST]", "[/INST]", "{file ", "}", reserved=("</s>",)
)


def turns(spark, rows):
    turns_df = make_dataframe(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )
    return turns_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_rendered_conversations(turns_df, template: Template = Template()) -> dict:
    formatted = col("formatted")
    parsed_df = format_conversations(turns_df, template=template).select(
        "conv_id",
        template.turns(formatted),
        template.masked_text(formatted, col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, messages)), loss_text)
        for conv_id, messages, loss_text in parsed_df.collect()
    }


def test_typed_parts_become_ordered_placeholders(spark):
    part_schema = "type string, text string, uri string, width int, height int, seconds double, pages int"
    question = [
        {"type": "text", "text": "Où?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    rows.append(
        (2, 0, "user", [{"type": "audio", "seconds": float("nan")}, {"type": "video"}])
    )
    schema = f"conv_id long, turn int, role string, parts array<struct<{part_schema}>>"
    formatted_df = format_conversations(spark.createDataFrame(rows, schema), "parts")
    first, second = formatted_df.orderBy("conv_id").collect()

    assert first.formatted == (
        "<|turn|>user<|content|>Où?<|attachment:image:1|><|attachment:audio:2|></s>"
        "<|turn|>assistant<|content|>See <|attachment:document:3|>.</s>"
        "<|turn|>user<|content|></s>"
    )
    encoded = first.formatted.encode()
    assert [encoded[start:end] for start, end in first.loss_spans] == [b"See ", b"."]
    assert [
        (*attachment[:4], encoded[slice(*attachment.span)])
        for attachment in first.attachments
    ] == [
        (1, "image", "a.png", 3, b"<|attachment:image:1|>"),
        (2, "audio", "b.wav", 38, b"<|attachment:audio:2|>"),
        (3, "document", "c.pdf", 512, b"<|attachment:document:3|>"),
    ]
    assert (first.attachment_tokens, second.attachment_tokens) == (553, 2)


@pytest.mark.parametrize("template", [Template(), INSTRUCTION_STYLE])
def test_round_trip_preserves_control_strings_in_text(spark, template):
    rng = random.Random(1)
    escapes = [ESCAPE, f"{ESCAPE}3c;", f"{ESCAPE}241b;"]
    fragments = [*template.controls, *"<[/s>|{\\$\né😀", *escapes, "INST]"]
    roles = ["user", "assistant", *template.controls]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=i % 9)))
        for i in range(600)
    ]
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_df = turns(
        spark, [(7, i, *message) for i, message in enumerate(messages)][::-1]
    )
    assert collect_rendered_conversations(turns_df, template) == {
        7: (messages, loss_text)
    }


def test_adjacent_parts_cannot_form_a_control_string(spark):
    rows = [(1, 0, "assistant", [("</",), ("s>",), ("<",), ("",), ("|turn",), ("|>",)])]
    schema = "conv_id long, turn int, role string, text array<struct<text string>>"
    turns_df = spark.createDataFrame(rows, schema)
    assert collect_rendered_conversations(turns_df) == {
        1: ([("assistant", "</s><|turn|>")], "</s><|turn|>")
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [(None, 0, "user", "lost")]
    messages = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    expected = {1: (messages, "twicetwice"), None: ([("user", "lost")], "")}
    assert collect_rendered_conversations(turns(spark, rows)) == expected


def test_handles_long_texts_and_conversations(spark):
    rows = [(1, turn, "assistant", f"é{turn}") for turn in range(30_000)]
    rows.append((2, 0, "user", "<" * 10**6))
    turns_df = turns(spark, rows)
    conversations = collect_rendered_conversations(turns_df)
    assert conversations[1][1] == "".join(text for *_, text in rows[:-1])
    assert conversations[2] == ([rows[-1][2:]], "")
    chunks_df = format_conversations(turns_df, turns_per_row=1000).filter("conv_id = 1")
    assert chunks_df.groupBy(size("loss_spans")).count().collect() == [(1000, 30)]


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(
    spark, sample_dir
):
    assert collect_rendered_conversations(turns(spark, [])) == {}
    formatted_df = format_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
