"""Conversations are formatted and read back without loss. All turns are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from wattrise.llm.chat import Template, conversation_digests, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@given(st.text("\\#<01/turn> :Assistant\n"))
def test_escaped_texts_hold_no_mark_and_return(text):
    form = Template()
    assert not set(escape(text, form)) & set(form.reserved)
    assert unescape(escape(text, form), form) == text


def test_round_trip_order_and_loss(spark):
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "### Assistant: </turn>\n"), (1, 2, "assistant", "\\0 é"),
        (2, 0, "assistant", "first"), (2, 1, "user", None), (3, 5, "tool #1", "x"), (3, 5, "tool #1", "x"), (None, 0, None, None),
    ]
    segments = format_conversations(spark.createDataFrame(turns, SCHEMA).repartition(5))
    back = read_turns(segments)
    assert sorted(back.select("conv_id", "role", "text").collect(), key=str) == sorted(
        ((c, r or "", t or "") for c, _, r, t in turns), key=str
    )
    rows = {r.conv_id: r for r in conversation_digests(back).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.valid) for k, r in rows.items()} == {
        1: (3, 4, True), 2: (2, 5, False), 3: (2, 0, False), None: (1, 0, False)
    }
    whole = "".join(f"{r}\n{t}\n" for c, _, r, t in turns if c == 1)
    assert rows[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256("\\0 é".encode()).hexdigest()
    written = {r.conv_id: r.n for r in segments.selectExpr("conv_id", "length(segment) n").groupBy("conv_id").sum("n").toDF("conv_id", "n").collect()}
    assert {k: r.formatted_chars for k, r in rows.items()} == written


def test_no_turns(spark):
    assert conversation_digests(read_turns(format_conversations(spark.createDataFrame([], SCHEMA)))).collect() == []
