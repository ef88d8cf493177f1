"""Chat formatting and the trie of conversations against plain Python, on small tables with odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from vultus.llm import chat_format, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, segment string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented chats: control strings, nulls, a repeated row, copies, one long conversation and a very long text."""
    odd = ["\\### user: </turn> ok", "</turn>\n### assistant: no", "####\\\\#", "", None, "ends with \\", "<", "x" * 40_000]
    chats = {i: [("user" if t % 2 == 0 else "assistant", odd[(i + t) % len(odd)]) for t in range(i % 7 + 1)] for i in range(40)}
    chats |= {100 + i: [("user", "same"), ("assistant", "start"), *([("user", f"end {i % 3}")] if i % 4 else [])] for i in range(30)}
    chats[200] = [("user" if t % 2 == 0 else "assistant", f"turn {t} ###") for t in range(150)]
    chats[201] = [(None, "no role"), ("a: b\\", "role with a colon"), ("assistant", "fine")]
    out = [(c, t, *turn, "s") for c, turns in chats.items() for t, turn in enumerate(turns)]
    return [*out, out[5], (3, None, "system", "before all others", "s")]


def ordered(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    chats = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        chats[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [x[1:] for x in sorted(turns)] for c, turns in chats.items()}


def test_formatted_conversations_read_back(spark, rows):
    table = spark.createDataFrame([*rows, (None, 0, "assistant", "no id", "s")], SCHEMA).repartition(3)
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(table)).collect()}
    assert found[None]["loss_chars"] == 5 and len(found) == len(ordered(rows)) + 1
    for conv, turns in ordered(rows).items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), digest)
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row["formatted_chars"] == len(chat_format.marked_turns(turns))
    assert chat_format.format_conversations(table.where("false")).count() == 0


def test_parts_are_the_whole_rendering(spark, rows):
    parts = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).where("conv_id = 200")).orderBy("segment", "part").collect()
    assert len(parts) > 5 and "".join(p["text"] for p in parts) == chat_format.marked_turns(ordered(rows)[200])


def test_any_template_can_be_located():
    numbered = lambda turns: "<s>" + "".join(f"[{i} {role}]{text.strip()}[{role} {i}]" for i, (role, text) in enumerate(turns))
    turns = [("user", "hi"), ("assistant", "[0 assistant] yes"), ("assistant", "")]
    pieces = list(chat_format.turn_pieces(numbered, [], turns))
    assert "".join(p for p, _, _ in pieces) == numbered(turns)
    assert [p[a:b] for p, a, b in pieces] == ["", "[0 assistant] yes", ""]


def test_templates_that_rewrite_history_are_detected(spark, rows):
    last_only = lambda turns: "".join(text if turn is turns[-1] else text[:3] for turn in turns for text in [turn[1]])
    assert list(chat_format.turn_pieces(last_only, [], [("user", "abcdef"), ("assistant", "x")]))[1] is None
    table = spark.createDataFrame([(1, 0, "user", "abcdef", ""), (1, 1, "user", "x", ""), (2, 0, "user", "abcdef", "")], SCHEMA)
    found = {r["conv_id"]: r for r in chat_format.format_conversations(table, last_only).collect()}
    assert found[1]["rewrites"] and found[1]["text"] is None and found[2]["text"] == "abcdef"


def expected_nodes(chats: dict) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(chats[c]) == len(path))
        above = min(members[path[:-1]]) if path else None
        out.add((len(path), min(members[path]), above, len(members[path]), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("container_sequences", [prefix_trie.CONTAINER_SEQUENCES, 5, 1])
def test_trie_equals_all_prefixes(spark, rows, container_sequences):
    table = spark.createDataFrame([*rows, (None, 0, "user", "no id", "s")], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(900,), (1,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(table, silent, container_sequences).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_nodes(ordered(rows) | {900: []})


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    assert prefix_trie.prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).collect()[0]["n_leaves"] == 1
