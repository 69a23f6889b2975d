"""Conversation repair against trying every edit of every message."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from duelens.llm import conversations
from duelens.llm.conversations import ASSISTANT, ENDS, NOTHING, STATES, SYSTEM, USER, cheapest, repair_conversations

COLUMNS = "extra string, conv_id long, turn long, role string, text string"


def repair_by_hand(codes: str) -> tuple[int, str, str]:
    """(cost, audit, roles) of the best repair by going through all audits that cost no more than deleting everything."""
    best = 2 * len(codes), "D" * len(codes), ""

    def write(at: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles) and (cost, audit) < best[:2]:
            best = cost, audit, roles
        if inserted < 2:
            for role in "ua":
                write(at, roles + role, cost + 5, audit + "I", inserted + 1)
        if at < len(codes):
            write(at + 1, roles, cost + 2, audit + "D", 0)
            if codes[at] != "x":
                extra = 5 * codes[at].isupper()
                write(at + 1, roles + codes[at].lower(), cost + extra, audit + "K", 0)
                for role in "ua":
                    write(at + 1, roles + role, cost + 1 + extra, audit + "R", 0)

    write(0, "", 0, "", 0)
    return best


def test_cheapest_edits_of_all_short_conversations():
    for length in range(5):
        for codes in itertools.product("suaoxUA", repeat=length):
            text = "".join(codes)
            assert min(way for end in ENDS if (way := cheapest(text, NOTHING, end))) == repair_by_hand(text)[:2], text


def message(code: str, number: int) -> tuple[str, str]:
    """A made-up message that gets the code."""
    role = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}[code.lower()]
    return role, " \n" if code == "x" else f"Text {number}" + ("" if code.isupper() else "!") + "\t"


def hashed(codes: str, texts: list, audit: str) -> str:
    lines, state, at = [], NOTHING, 0
    following = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        state = SYSTEM if edit == "K" and codes[at] in "sS" else following[state]
        own = {USER: "user", ASSISTANT: "assistant"}.get(state)
        lines.append(f"{own}:" if edit == "I" else f"{texts[at][0] if edit == 'K' else own}:{texts[at][1]}")
        at += edit != "I"
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [1000, 2])
def test_whole_and_cut_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    draw = random.Random(stretch)
    chats = {i: "".join(draw.choices("suaoxUA", [1, 6, 6, 1, 1, 1, 1], k=draw.randint(1, 7))) for i in range(60)}
    chats[None] = "uauxa"
    rows, expected = [], {}
    for i, codes in chats.items():
        texts = [message(code, number) for number, code in enumerate(codes)]
        rows += [("", i, 3 * number, *text) for number, text in enumerate(texts)]
        cost, audit, _ = repair_by_hand(codes)
        initials = [role[0] for role, _ in texts]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        gaps = 3 * (len(codes) - 1) + 1 - len(codes)
        expected[i] = (gaps, codes.count("x"), 0, sum(c.isupper() for c in codes), illegal, cost, audit, hashed(codes, texts, audit))
    draw.shuffle(rows)
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == expected


def test_odd_messages(spark):
    # made-up messages: nulls, repeats, repeated turns, other white space, and only null turns
    rows = [
        ("", 1, None, None, "No role."), ("", 1, 5, "assistant", "Same."), ("", 1, 5, "assistant", "Same."), ("", 1, 9, "user", None),
        ("", 2, None, "user", "Hi "), ("", 2, None, "user", ""), ("", 3, 1, "", "."),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert tuple(found[1])[1:-1] == (3, 1, 1, 0, 2, 5, "RKDD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:No role.\nassistant:Same.").hexdigest()
    assert tuple(found[2])[1:-1] == (0, 1, 0, 1, 1, 4, "DD")
    assert found[3].audit == "D" and found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_long_conversation_and_no_rows(spark):
    rows = spark.range(7001).selectExpr("'' extra", "1L conv_id", "id turn", "IF(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    found = repair_conversations(rows).first()
    assert (found.cost, found.audit) == (2, "K" * 7000 + "D")
    assert repair_conversations(rows.limit(0)).count() == 0


def test_every_pair_of_states():
    assert cheapest("u", NOTHING, SYSTEM) is None
    assert cheapest("", USER, USER) == (0, "")
    assert all(cheapest("ua", begin, ASSISTANT) for begin in STATES)
