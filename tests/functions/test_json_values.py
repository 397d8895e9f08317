"""Test JSON recovery against Python's strict JSON parser. All replies are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from floodpulse.functions.json_values import recover_json
from tests.awkward_tables import make_reply_texts
from tests.support import WHITE_SPACE, make_df

FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    "'",
    "\\",
    '"a"',
    '{"a":1}',
    "1",
    "-",
    ".5",
    "e2",
    "0",
    "true",
    "null",
    "NaN",
    "```",
    "json",
    " ",
    "\n",
    "\xa0",
    "é",
]


def is_json(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def recover_json_in_python(reply: str | None) -> tuple[str, bool] | None:
    text = (reply or "").strip(WHITE_SPACE)
    opening_fence = "```json" if text.startswith("```json") else "```"
    body = text.removeprefix(opening_fence).removesuffix("```").strip(WHITE_SPACE)
    object_text = body[body.find("{") : body.rfind("}") + 1] if "{" in body else ""
    return next(
        (
            candidate
            for candidate in ((body, True), (object_text, False))
            if is_json(candidate[0])
        ),
        None,
    )


def assert_recovery_matches_python(spark, replies: list[str | None]) -> None:
    replies_df = make_df(
        spark, "reply string", [(reply,) for reply in replies]
    ).repartition(1)
    recovered_df = replies_df.select(
        "reply", recover_json("reply").alias("json")
    ).selectExpr("reply", "json.value IS NOT NULL", "json.text", "json.is_whole")
    for reply, is_parsed, text, is_whole in recovered_df.collect():
        assert ((text, is_whole) if is_parsed else None) == recover_json_in_python(
            reply
        ), reply


def test_recover_json_handles_known_reply_formats(spark):
    assert_recovery_matches_python(spark, make_reply_texts())


def test_recover_json_does_not_truncate_long_replies(spark):
    long_json = json.dumps({"texto": 'a "b" {c} ' * 100_000})
    replies = [
        f"```json\n{long_json}\n```",
        f"Segue: {long_json}",
        "{" * 200_000,
        " " * 200_000,
    ]
    assert_recovery_matches_python(spark, replies)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_recover_json_matches_python_on_fuzzed_input(spark, random):
    replies = [
        "".join(random.choices(FRAGMENTS, k=random.randint(1, 6))) for _ in range(1500)
    ]
    assert_recovery_matches_python(spark, replies)
