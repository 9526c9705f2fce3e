"""Preference formatting on conversations made up for the test."""

import pytest

from tripspark.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, shared string"


def side(spark, turns):
    return spark.createDataFrame([(c, t, r, x, "extra") for c, t, r, x in turns], SCHEMA)


def render(pieces):
    return "".join(("[" + p["text"] + "]") if p["trained"] else p["text"] for p in pieces)


@pytest.fixture(scope="module")
def formatted(spark):
    start = [(1, 1, "assistant", "hello"), (1, 0, "user", "hi")]
    long = [(3, i, "user", f"turn {i}") for i in range(300)]
    chosen = [*start, (1, 2, "user", "more"), (1, 3, "assistant", "good"), (2, 0, "user", "same"), *long, (4, 0, None, None),
              (4, 0, None, None), (5, 0, "user", "only chosen"), (None, 0, "user", "no id")]
    rejected = [*start, (1, 2, "user", "more"), (1, 3, "assistant", "bad"), (1, 4, "user", "why?"), (2, 0, "user", "same"),
                *long[:200], (4, 0, "user", ""), (None, 0, "assistant", "no id")]
    return {r.conv_id: r for r in format_preferences(side(spark, chosen), side(spark, rejected)).collect()}


def test_shared_turns_become_the_prompt(formatted):
    r = formatted[1]
    assert r.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore<|end|>\n"
    assert render(r.chosen) == "<|assistant|>\n[good<|end|>\n]"
    assert render(r.rejected) == "<|assistant|>\n[bad<|end|>\n]<|user|>\nwhy?<|end|>\n"


def test_odd_conversations(formatted):
    assert set(formatted) == {1, 2, 3, 4, None}
    assert formatted[2].chosen == formatted[2].rejected == [] and formatted[2].shared_turns == 1
    assert formatted[3].shared_turns == 200 and len(formatted[3].chosen) == 200 and formatted[3].rejected == []
    assert formatted[4].shared_turns == 1 and render(formatted[4].chosen) == "<|user|>\n<|end|>\n"
    assert formatted[None].prompt == "" and render(formatted[None].rejected) == "<|assistant|>\n[no id<|end|>\n]"


def test_empty_tables(spark):
    assert format_preferences(side(spark, []), side(spark, [])).count() == 0
