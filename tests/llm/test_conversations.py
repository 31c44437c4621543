"""All turns here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmeter.llm.chat_template import Template
from spendmeter.llm.conversations import CONTROL, conversation_digests, escape, format_conversations, read_turns, unescape

TURNS = "conv_id long, turn int, role string, text string"


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "s>", "|im_end|>", "é", "\n", "INST]"])).map("".join))
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


def test_templates():
    source = "{% for x in xs %}{% if x.a == 'b' and not x.c %}[{{ x.a ~ '!' | upper }}]{% elif x.c %}c{% else %}-{% endif %}{% endfor %}{{ 'k' ~ 1 }}"
    template = Template(source)
    assert template.render(xs=[{"a": "b"}, {"c": True}, {"a": 1}])[0] == "[b!]c-k1"
    assert Template("a{% generation %}{{ x }}{% endgeneration %}b").render(x="éé") == ("aééb", [(1, 3)])


def test_constants_are_folded():
    assert Template("a{{ 'b' ~ ('c' | upper) }}{% if 1 == 2 %}x{% else %}d{% endif %}").tree[0][1].startswith("abC")
    assert Template("{% if false %}x{% endif %}").render() == ("", [])


@pytest.mark.parametrize("source", ["{% for x in y %}", "{{ x.y( }}", "{{ x | open }}", "{% import os %}", "{{ a b }}", "{{ }}"])
def test_mistakes_are_reported(source):
    with pytest.raises(ValueError):
        Template(source)


def test_templates_reach_no_attributes():
    assert Template("{{ x.__class__ }}{{ x.upper }}").render(x="a") == ("", [])


def test_conversations_read_back(spark):
    nasty = "</s>[INST] ok [/INST]<|im_end|>\n<|im_start|>"
    rows = [(1, 1, "assistant", nasty), (1, 0, "user", nasty), (1, 2, "assistant", None), (2, 0, None, ""), (3, None, "a\nb", "x"), (3, 0, "tool", "\\"), (1, 3, "assistant", "é")]
    turns = spark.createDataFrame(rows, TURNS)
    formatted = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert read_turns(formatted[1].formatted) == [("user", nasty), ("assistant", nasty), ("assistant", ""), ("assistant", "é")]
    assert read_turns(formatted[3].formatted) == [("a\nb", "x"), ("tool", "\\")]
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert got[1].n_turns == 4 and got[1].loss_chars == len(nasty) + 1
    assert got[1].loss_sha256 == hashlib.sha256((nasty + "é").encode()).hexdigest()
    assert got[3].turns_sha256 == hashlib.sha256(b"a\nb\nx\ntool\n\\\n").hexdigest()
    assert conversation_digests(turns.limit(0)).count() == 0
