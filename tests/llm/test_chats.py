"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random

from pyspark.sql import functions as F

from reeltally.llm import jobs
from reeltally.llm.chat_layouts import Messages, Turn, canonical_turns
from reeltally.llm.chat_rows import collect_turns
from reeltally.llm.chat_template import (
    TURN_END,
    TURN_START,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from tests.llm.corpora import LONG_TEXT, read_stored_rows
from tests.support import make_df

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def collect_canonical_turns(spark, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = make_df(spark, "record string", [(text,) for text in texts])
    return canonical_turns(df, **options).collect()


def formatted(spark, conversations):
    schema = "turns array<struct<role: string, text: string>>"
    chats_df = format_chats(
        make_df(spark, schema, [(turns,) for turns in conversations])
    )
    return chats_df.withColumns(
        {"read": parse_turns(), "trained": extract_masked_texts()}
    ).collect()


def messages(turns, role="role", content="content"):
    return [{role: speaker, content: text} for speaker, text in turns]


def collect_gathered_turns(spark, records, **options):
    df = make_df(spark, "conv_id long, turn long, role string, text string", records)
    wide_df = df.withColumns(
        dict.fromkeys(("chat", "part", "place", "count"), F.lit(7))
    )
    return collect_turns(wide_df, **options).collect()


def test_sorts_turns_by_number_then_role_and_text(spark):
    turns = [
        (0, "user", "z"),
        (0, "user", "z"),
        (1, None, "a"),
        (1, "user", None),
        (None, "a", ""),
    ]
    records = [(conv_id, *turn) for conv_id in (1, None) for turn in reversed(turns)]
    expected = [(role or "", text or "") for _, role, text in turns]
    chats = {
        chat.conv_id: (chat.part, chat.turns)
        for chat in collect_gathered_turns(spark, records)
    }
    assert chats == {1: (None, expected), None: (None, expected)}


def test_splits_only_long_conversations_and_preserves_all_turns(spark):
    long_chat = [(None, i // 3 * 10**9, "user", f"{i:03d}") for i in range(205)]
    chats = collect_gathered_turns(
        spark, [*long_chat[::-1], *[(1, 0, "user", "Hi")] * 10], turns_per_part=10
    )
    assert [(chat.part, len(chat.turns)) for chat in chats if chat.conv_id] == [
        (None, 10)
    ]
    parts = {chat.part: chat.turns for chat in chats if chat.conv_id is None}
    assert parts == {
        i: [turn[2:] for turn in long_chat[10 * i : 10 * i + 10]] for i in range(21)
    }


def test_all_layouts_normalize_to_same_turns(spark):
    multipart_turns = [
        ("user", [{"text": "Hi"}]),
        ("model", [{"text": "Hel"}, {"text": "lo"}]),
    ]
    records = {
        "messages": {"messages": messages(EXCHANGE)},
        "from_value": {
            "conversations": messages(
                [("human", "Hi"), ("gpt", "Hello")], "from", "value"
            )
        },
        "content_parts": {"contents": messages(multipart_turns, content="parts")},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "prompt_completion": {"prompt": "Hi", "completion": "Hello", "system": None},
        "prompt_response": {"response": "Hello", "prompt": "Hi"},
        "question_answer": {"question": "Hi", "answer": "Hello"},
    }
    actual = collect_canonical_turns(spark, records.values())
    assert [(row.layout, row.turns) for row in actual] == [
        (name, EXCHANGE) for name in records
    ]
    assert len({row.fingerprint for row in actual}) == len(records)


def test_fingerprints_ignore_values_field_order_and_metadata(spark):
    base_record = {"messages": messages(EXCHANGE)}
    noisy_record = {
        "meta": {"prompt": [1]},
        "messages": [{"content": "?", "at": 5, "role": "tool"}],
    }
    first, second, third = collect_canonical_turns(
        spark, [base_record, base_record, noisy_record]
    )
    assert first == second and first.fingerprint == third.fingerprint


def test_handles_optional_and_null_fields(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": None, "content": "a"}, {"role": "user"}]},
    ]
    assert [row.turns for row in collect_canonical_turns(spark, records)] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("", "a"), ("user", "")],
    ]


def test_unmatched_and_ambiguous_records_are_kept_with_null_turns(spark):
    ambiguous_record = {"prompt": "a", "completion": "b", "response": "c"}
    actual = collect_canonical_turns(
        spark,
        [None, "", '{"prompt": "cut', "[1]", {}, {"prompt": "a"}, ambiguous_record],
    )
    assert [(row.layout, row.turns) for row in actual] == [(None, None)] * 7


def test_supports_custom_layouts(spark):
    layout = [
        Turn("system", "$.case.topic"),
        Messages("$.case.log", "by", "said", {"me": "user"}),
    ]
    record = {"case": {"topic": "Billing", "log": [{"by": "me", "said": "Hi"}]}}
    (actual,) = collect_canonical_turns(spark, [record], layouts={"ticket": layout})
    assert (actual.layout, actual.turns) == (
        "ticket",
        [("system", "Billing"), ("user", "Hi")],
    )


def test_loss_mask_covers_assistant_text_bytes(spark):
    (chat,) = formatted(spark, [[("user", "é?"), ("assistant", "<|x")]])
    assert chat.formatted == (
        "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    assert [chat.formatted.encode()[start:end] for start, end in chat.loss_mask] == [
        b"<\\|x"
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(9)
    fragments = [
        TURN_START,
        TURN_END,
        "assistant",
        "$1",
        *"<<||\\\\>\n\r%+ é\U0001f39e",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_turn():
        return rng.choice(["user", "assistant", make_random_text()]), make_random_text()

    conversations = [[make_turn() for _ in range(i % 7)] for i in range(300)]
    conversations += [
        [make_turn() for _ in range(5_000)],
        [("assistant", LONG_TEXT + "\\" * 50_000)],
    ]
    for turns, chat in zip(conversations, formatted(spark, conversations), strict=True):
        assert chat.read == turns
        assert chat.trained == [text for role, text in turns if role == "assistant"]
        assert chat.formatted.count("<|") == 2 * len(turns)


def test_null_roles_and_texts_become_empty_and_null_turns_stay_null(spark):
    blank_chat, null_chat = formatted(spark, [[(None, "a"), ("assistant", None)], None])
    assert (blank_chat.read, blank_chat.trained) == (
        [("", "a"), ("assistant", "")],
        [""],
    )
    assert (null_chat.formatted, null_chat.loss_mask, null_chat.read) == (
        None,
        None,
        None,
    )


def test_extra_columns_pass_through_unless_overwritten(spark):
    df = make_df(
        spark, "record string", [(json.dumps({"messages": messages(EXCHANGE)}),)]
    )
    extra_cols = ("row", "json", "a.b", "turns", "layout", "formatted")
    chats_df = format_chats(
        canonical_turns(df.withColumns(dict.fromkeys(extra_cols, F.lit(7))))
    )
    (chat,) = chats_df.collect()
    assert [chat[name] for name in extra_cols[:5]] == [7, 7, 7, EXCHANGE, "messages"]
    assert chat.formatted.startswith(TURN_START)


def test_empty_input_returns_no_chats(spark):
    assert (
        collect_gathered_turns(spark, [])
        == collect_canonical_turns(spark, [])
        == formatted(spark, [])
        == []
    )


def test_job_loss_masks_cover_all_assistant_texts(spark, sample_dir):
    expected = {}
    for row in sorted(
        read_stored_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).extend(
            [row["text"]] * (row["role"] == "assistant")
        )
    masked_df = jobs.training_chats(spark, sample_dir).select(
        "conv_id", extract_masked_texts()
    )
    assert dict(masked_df.collect()) == expected
