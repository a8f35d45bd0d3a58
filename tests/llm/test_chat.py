"""Test that all layouts parse to the same turns, which round-trip through the template. All chats are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyline.llm.chat_layouts import Messages, Turn, collect_turns, with_turns
from tallyline.llm.chat_template import ChatTemplate, format_chats, extract_masked_text
from tallyline.llm.tables import CONVERSATIONS
from tallyline.sources.literals import literal_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import rows


def record_table(spark, records):
    texts = (
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    )
    return with_conflicting_columns(
        literal_table(spark, enumerate(texts), "id int, record string")
    )


def run_format_detection(spark, records, **options):
    result = with_turns(record_table(spark, records), **options).orderBy("id").collect()
    parsed = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in result]
    return parsed, [row.fingerprint for row in result]


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_common_layouts_parse_to_same_turns(spark):
    turns = [("user", "a\n\nb"), ("assistant", "c")]
    parts = [
        {"type": "text", "text": "a\n"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    records = [
        ("messages", as_messages(turns)),
        ("messages", as_messages([("user", parts), turns[1]])),
        (
            "speakers",
            {
                "conversations": [
                    {"from": "human", "value": "a\n\nb"},
                    {"from": "gpt", "value": "c"},
                ]
            },
        ),
        (
            "contents",
            {
                "contents": [
                    {"role": "user", "parts": parts},
                    {"role": "model", "parts": [{"text": "c"}]},
                ]
            },
        ),
        (
            "instruction",
            {"instruction": "a", "input": "b", "output": "c", "meta": {"tags": ["x"]}},
        ),
        (
            "instruction",
            {
                "instruction": "a\n\nb",
                "input": "",
                "output": "c",
                "prompt": "x",
                "completion": "y",
            },
        ),
        ("prompt", {"prompt": "a\n\nb", "completion": "c", "system": None}),
        ("question", {"question": "a", "context": "b", "answer": "c"}),
    ]
    parsed, fingerprints = run_format_detection(
        spark, [record for _, record in records]
    )
    assert parsed == [(layout, turns) for layout, _ in records]
    assert len(set(fingerprints)) == len(records)


def test_fingerprint_depends_only_on_field_paths(spark):
    reordered = {
        "messages": [{"content": None, "role": None}, {"content": 5, "role": "tool"}],
        "system": "s",
    }
    parsed, (first, second) = run_format_detection(
        spark, [{"system": "", **as_messages([("user", "x")])}, reordered]
    )
    assert first == second
    assert parsed[1] == ("messages", [("system", "s"), ("", ""), ("tool", "5")])


def test_unknown_and_malformed_records_are_kept_without_turns(spark):
    records = [
        {"text": "x"},
        {"messages": []},
        {"prompt": "x"},
        "[1]",
        "{broken",
        "",
        None,
    ]
    parsed, fingerprints = run_format_detection(spark, records)
    assert parsed == [(None, None)] * 7
    assert [fingerprint is None for fingerprint in fingerprints] == [False] * 4 + [
        True
    ] * 3
    assert (
        rows(format_chats(record_table(spark, records)), "formatted", "loss_spans")
        == [(None, None)] * 7
    )
    assert rows(format_chats(record_table(spark, []))) == []


def test_supports_custom_layouts(spark):
    log = Messages("case.log", "by.kind", ["body"], {"agent": "assistant"})
    layouts = {"ticket": (Turn("system", "case.title"), log)}
    record = {"case": {"title": "t", "log": [{"by": {"kind": "agent"}, "body": "b"}]}}
    assert run_format_detection(spark, [record], layouts=layouts)[0] == [
        ("ticket", [("system", "t"), ("assistant", "b")])
    ]


def test_template_escapes_markers_and_computes_loss_spans(spark):
    record = as_messages([("user", "🙂"), ("assistant", r"\### </turn>")])
    (chat,) = format_chats(record_table(spark, [record])).collect()
    assert (
        chat.formatted
        == "### user: 🙂</turn>\n" + r"### assistant: \\#\## <\/turn></turn>" + "\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        r"\\#\## <\/turn>"
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "$\n", "[end]", ("assistant", "tool"))],
)
def test_escaping_prevents_turn_injection(spark, template):
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *"".join(markers), "\\", "\n", "é🙂", "$1", "assistant"]
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "tool"]
    chats = [
        [(rng.choice([*roles, make_fuzz_text()]), make_fuzz_text()) for _ in range(4)]
        for _ in range(300)
    ]
    chats += [chats[0], [("assistant", prose(0, 100_000))]]
    formatted_df = format_chats(
        record_table(spark, map(as_messages, chats)), template
    ).orderBy("id")
    text = col("formatted")
    spans = col("loss_spans")
    round_tripped = formatted_df.select(
        text, template.parse(text), extract_masked_text(text, spans)
    ).collect()
    for turns, (rendered, parsed, masked) in zip(chats, round_tripped, strict=True):
        assert list(map(tuple, parsed)) == turns
        assert (
            rendered.count(template.opening)
            == rendered.count(template.closing)
            == len(turns)
        )
        assert masked == "".join(
            text for role, text in turns if role in template.trained_roles
        )


@pytest.mark.parametrize(
    "markers",
    [
        ("### ", ": ", "</turn>"),
        ("<a>", "<a", "<a>b"),
        ("ab", "=>", "xab"),
        ("abc", "=ab", "yz"),
    ],
)
def test_escapes_all_markers_including_overlaps(spark, markers):
    opening, separator, closing = markers
    fragments = [*markers, *"".join(markers), "\\", "🙂"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]

    def escape(text, *targets):
        return "".join(
            char + "\\" * text.startswith(("\\", *targets), pos)
            for pos, char in enumerate(text)
        )

    chats = format_chats(
        record_table(spark, [as_messages([(text, text)]) for text in texts]),
        ChatTemplate(*markers),
    )
    for text, (_, rendered) in zip(texts, rows(chats, "id", "formatted"), strict=True):
        assert (
            rendered
            == f"{opening}{escape(text, *markers)}{separator}{escape(text, opening, closing)}{closing}\n"
        )


def test_template_handles_null_empty_and_corrupt_turns(spark):
    # The 0xff byte is synthetic test data that simulates invalid UTF-8.
    df = spark.sql("""
        SELECT id, CAST(turns AS array<struct<role: string, text: string>>) AS turns FROM VALUES
            (0, NULL), (1, array()), (2, array(('assistant', ''))), (3, array(('assistant', NULL), (NULL, 'a'))),
            (4, array(('assistant', string(x'61ff62')))) AS chats(id, turns)
    """)
    template, turns = ChatTemplate(), col("turns")
    text = template.render(turns)
    spans = template.loss_spans(turns)
    result_df = df.select(
        "id",
        spans["end"],
        template.parse(text)["text"],
        extract_masked_text(text, spans),
        F.hex(text),
    )
    sanitized = "a\N{REPLACEMENT CHARACTER}b"
    assert [
        (*row[:4], row[4] and bytes.fromhex(row[4]).decode()) for row in rows(result_df)
    ] == [
        (0, None, None, None, None),
        (1, [], [], "", ""),
        (2, [15], [""], "", "### assistant: </turn>\n"),
        (3, [None], [], "", ""),
        (4, [18], [sanitized], sanitized, f"### assistant: {sanitized}</turn>\n"),
    ]


def test_plain_markers_are_matched_without_regex(spark, capsys):
    template, turns = ChatTemplate(), col("turns")
    df = spark.range(1).selectExpr(
        "array(struct('user' AS role, string(id) AS text)) AS turns"
    )
    df.select(
        template.render(turns).alias("text"), template.loss_spans(turns).alias("spans")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "regexp" not in plan and len(re.findall(r"\.text\b", plan)) == 2
    df.select(template.parse(template.render(turns)).alias("turns")).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("split(") == 1


def test_spans_may_be_empty_null_overlapping_or_out_of_order(spark):
    text = "aé🙂 漢字\nbcdefg"
    rng = random.Random(0)
    offsets = [None, *range(len(text) + 3)]
    masks = [
        [tuple(rng.choices(offsets, k=2)) for _ in range(rng.randrange(6))]
        for _ in range(200)
    ]
    expected = [
        "".join(text[start:end] for start, end in mask if None not in (start, end))
        for mask in masks
    ]
    chats = [
        *((text, mask) for mask in masks),
        (text, [(0, 1), None, (2, 3)]),
        (text, None),
        (None, [(0, 1)]),
    ]
    schema = "id int, text string, spans array<struct<start: bigint, end: bigint>>"
    df = literal_table(
        spark, [(chat_id, *chat) for chat_id, chat in enumerate(chats)], schema
    )
    result_df = df.select("id", extract_masked_text(col("text"), col("spans")))
    assert rows(result_df) == list(enumerate([*expected, "a🙂", None, ""]))


def test_span_extraction_resumes_from_previous_span(spark, capsys):
    df = spark.range(1).selectExpr(
        "string(id) AS text", "array(struct(0 AS start, int(id) AS end)) AS spans"
    )
    df.select(extract_masked_text(col("text"), col("spans")).alias("masked")).explain(
        "formatted"
    )
    assert re.search(r"substr\w*\(lambda \S+\.rest,", capsys.readouterr().out)


@pytest.mark.parametrize("closing", ["", "#", "##", "a\\b"])
def test_rejects_markers_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_collect_turns_sorts_and_splits_into_bounded_parts(spark):
    records = [
        (1, None, "user", "last"),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, None, None),
        (None, 0, "", ""),
    ]
    parts = collect_turns(
        with_conflicting_columns(literal_table(spark, records, CONVERSATIONS.schema)),
        most_turns=3,
    )
    assert rows(parts, "conv_id", "part", "turns.text") == [
        (1, 0, ["", "b", "b"]),
        (1, 1, ["last"]),
    ]


def test_skewed_conversation_is_split_across_partitions(spark, many_partitions):
    records = [
        (i % 3 and i, i % 700 or None, "user", str(i % 11)) for i in range(3_000)
    ]
    df = literal_table(spark, records + records[::3], CONVERSATIONS.schema)
    parts = collect_turns(df, most_turns=7, task_turns=100)
    columns = ("conv_id", "part", "turns.text")
    assert rows(parts, *columns) == rows(collect_turns(df, most_turns=7), *columns)
    partition_ids = {
        pid
        for conv_id, pid in rows(parts.select("conv_id", spark_partition_id()))
        if conv_id == 0
    }
    assert len(partition_ids) > 1
