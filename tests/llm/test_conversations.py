"""Packed conversations and their prefix tree, against plain versions over small made-up conversations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from feedlake.llm.chat_packing import escape, pack_conversations, read_back, read_turn, turn_pieces, unescape
from feedlake.llm.conversation_tree import SpillingQueue, conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up chats: shared beginnings, copies, a repeated row, nulls, an empty text, control strings and a long chat.
CHATS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi"),
    (2, 0, "system", "be kind"), (2, 1, "user", "hello"), (2, 2, "assistant", "hi"),
    (3, 0, "system", "be kind"), (3, 1, "user", "hello"), (3, 2, "assistant", "good day"), (3, 3, "user", "bye"),
    (4, 0, "system", "be kind"),
    (5, None, None, None), (5, 7, "user", ""), (5, 7, "user", ""),
    (6, 0, "a\\n\nb", "<|im_end|>\n</s>"), (6, 1, "assistant", "<\\/s> [INST] <s"),
    *[(7, turn, "assistant", "é" * turn) for turn in range(30)],
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chats() -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, _, role, text in CHATS:
        found[conv].append((role or "", text or ""))
    return found


@pytest.mark.parametrize("most_turns", [4096, 6, 1])
def test_packed_conversations_read_back(spark, most_turns):
    packed, conversations = pack_conversations(spark.createDataFrame(CHATS, SCHEMA), "conv_id", "turn", "role", "text", most_turns=most_turns)
    got = {row.conv_id: tuple(row)[1:5] for row in read_back(packed, conversations).collect()}
    expected = {}
    for conv, turns in chats().items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        expected[conv] = (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learnt), digest(learnt))
    assert got == expected
    if most_turns == 4096:
        # Every shared turn is written once.
        assert packed.count() == len({tuple(turns[: at + 1]) for turns in chats().values() for at in range(len(turns))})


def test_turns_see_their_ancestors_and_nothing_else(spark):
    packed, _ = pack_conversations(spark.createDataFrame(CHATS, SCHEMA), "conv_id", "turn", "role", "text")
    sequences = defaultdict(str)
    rows = sorted(packed.collect(), key=lambda row: (row.sequence, row.start))
    for row in rows:
        assert row.start == len(sequences[row.sequence])
        sequences[row.sequence] += row.text
    beginnings = {tuple(turns[:at]) for turns in chats().values() for at in range(len(turns))}
    for row in rows:
        seen = "".join(sequences[row.sequence][part.start : part.end] for part in row.attends)
        assert len(seen) == row.position
        assert seen in {"".join("".join(turn_pieces(*turn)) for turn in turns) for turns in beginnings}


def test_tokens_follow_the_same_places(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = {letter: number for number, letter in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    tokenizer = Tokenizer(models.BPE(vocab=letters, merges=[]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    tokenizer.save(str(tmp_path / "bytes.json"))
    packed, _ = pack_conversations(spark.createDataFrame(CHATS, SCHEMA), "conv_id", "turn", "role", "text", tokenizer_file=str(tmp_path / "bytes.json"))
    for row in packed.collect():
        assert len(row.tokens) == row.length
        assert row.tokens.count(tokenizer.token_to_id("<|im_end|>")) == 1
        if row.loss:
            assert row.loss.end - row.loss.start == len(escape(read_turn(row.text)[1]).encode())


@pytest.mark.parametrize("text", ["", "<s>", "<\\s>", "<\\\\/s>[INST]", "<<s>", "\\", "<|im_end|><|im_start|>user\n"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(word in escape(text) for word in ("<s>", "</s>", "[INST]", "<|im_end|>", "<|im_start|>"))
    assert read_turn("".join(turn_pieces(text, text))) == (text, text)


def plain_tree(turns: dict[int, list], members: set[int]) -> set[tuple]:
    inside, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(members):
        path = tuple(turns.get(conv, ()))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            inside[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(inside, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(inside[node]) - 1) * size + sum(saved[child] for child in children[node])
    return {
        (found[0], len(node), inside[node[:-1]][0] if node else None, len(found), len(children[node]), leaves[node], saved[node], digest(",".join(map(str, ends[node]))))
        for node, found in inside.items()
    }


@pytest.mark.parametrize(("subtree_turns", "queue_items"), [(1_000_000, 1_000_000), (5, 1), (1, 0)])
def test_tree_equals_a_plain_one(spark, subtree_turns, queue_items):
    members = [*chats(), 8, 9]
    found = conversation_tree(
        spark.createDataFrame(CHATS, SCHEMA), "conv_id", "turn", "role", "text", spark.createDataFrame([(conv,) for conv in members + members], "id long"), subtree_turns, queue_items
    )
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_tree(chats(), set(members))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(nothing, "conv_id", "turn", "role", "text", nothing.select("conv_id")).count() == 0
    assert read_back(*pack_conversations(nothing, "conv_id", "turn", "role", "text")).count() == 0


def test_queue_keeps_order_across_its_files(tmp_path):
    queue = SpillingQueue(tmp_path.as_uri(), 2)
    items = [(number * 7 % 11, number, 0, 0, 0, 0) for number in range(11)]
    for item in items:
        queue.push(item)
    assert list(queue.pop_until((5,))) == sorted(items)[:6]
    queue.push((6, 0, 0, 0, 0, 0))
    assert list(queue.pop_until((99,))) == sorted([*items, (6, 0, 0, 0, 0, 0)])[6:]
    assert not list(tmp_path.iterdir())
