"""Conversations formatted for training, with the turns that they share stored once.

Conversations that begin alike are packed into one sequence: a prefix tree, written depth-first. Each turn carries its position in its own
conversation and the intervals of the sequence that it may attend to, which are its ancestors in the tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.conversation_prefixes import NODE, cut_into_subtrees, prefix_rows
from feedlake.llm.tables import saved
from feedlake.session import ship_package

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that tokenizers or chat templates read as control tokens. Each begins with a bracket and has no other opening one, so none can overlap.
CONTROL = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_ESCAPED = re.compile("|".join(rf"(?:{re.escape(word[0])}\\*{re.escape(word[1:])})" for word in CONTROL))

INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
PACKED = {
    "sequence": pa.string(), "start": pa.int64(), "length": pa.int64(), "position": pa.int64(), "text": pa.string(), "tokens": pa.list_(pa.int32()),
    "loss": INTERVAL, "attends": pa.list_(INTERVAL), "node": pa.string(), "depth": pa.int64(), "n_children": pa.int64(), "ends": pa.bool_(),
}
PACKED_DDL = (
    "sequence string, start long, length long, position long, text string, tokens array<int>, loss struct<start: long, end: long>, "
    "attends array<struct<start: long, end: long>>, node string, depth long, n_children long, ends boolean"
)
DIGESTS_DDL = "sequence string, node string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGESTS = pa.schema([(field.split()[0], pa.int64() if field.endswith("long") else pa.string()) for field in DIGESTS_DDL.split(", ")])


def escape(text: str) -> str:
    """Text in which no control string stands: each gets a backslash after its first character, and one more if it has some there."""
    return _ESCAPED.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda found: found[0].replace("\\", "", 1), text)


def turn_pieces(role: str, text: str) -> tuple[str, str, str]:
    """A turn as its template writes it: header, text and footer. In a role, backslashes and line feeds are escaped too."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{TURN_START}{escape(name)}\n", escape(text), f"{TURN_END}\n"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a turn that ``turn_pieces`` wrote."""
    name, _, text = formatted.removeprefix(TURN_START).partition("\n")
    role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(name))
    return role, unescape(text.removesuffix(f"{TURN_END}\n"))


class _Turn:
    """A node of the tree on its way into a sequence."""

    def __init__(self, row: dict, sizes: tuple[int, int, int], text: str, tokens: list[int] | None):
        self.row, self.sizes, self.text, self.tokens = row, sizes, text, tokens
        self.children: list[_Turn] = []


class _Sequence:
    """Gives the turns of one sequence their places, depth-first."""

    def __init__(self, learnt_role: str):
        self.at, self.learnt_role = 0, learnt_role

    def place(self, turn: _Turn, position: int, sees: list[dict], n_children: int) -> tuple[dict, list[dict]]:
        """The finished row of a turn, and the intervals that its children see."""
        header, body, footer = turn.sizes
        start, self.at = self.at, self.at + header + body + footer
        joins = bool(sees) and sees[-1]["end"] == start
        seen = [*sees[:-1], {"start": sees[-1]["start"], "end": self.at}] if joins else [*sees, {"start": start, "end": self.at}]
        row = {
            "sequence": turn.row["sequence"], "start": start, "length": self.at - start, "position": position, "text": turn.text, "tokens": turn.tokens,
            "loss": {"start": start + header, "end": start + header + body} if turn.row["role"] == self.learnt_role else None,
            "attends": sees, "node": turn.row["node"], "depth": turn.row["depth"], "n_children": n_children, "ends": turn.row["ends"],
        }
        return row, seen

    def write(self, root: _Turn, position: int, sees: list[dict]) -> Iterator[dict]:
        waiting = [(root, position, sees)]
        while waiting:
            turn, position, sees = waiting.pop()
            row, seen = self.place(turn, position, sees, len(turn.children))
            yield row
            waiting += [(child, position + row["length"], seen) for child in reversed(turn.children)]


def _encoder(tokenizer_file: str) -> Callable[[tuple[str, str, str]], list[list[int]]]:
    """Tokens of a turn's header, text and footer; only in the text are control tokens of the vocabulary read as ordinary text."""
    from tokenizers import Tokenizer

    template, plain = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    plain.encode_special_tokens = True
    return lambda pieces: [reader.encode(piece, add_special_tokens=False).ids for reader, piece in zip((template, plain, template), pieces)]


def _packer(learnt_role: str, tokenizer_file: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write the turns of each sequence, which come level by level, depth-first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file) if tokenizer_file else None
        schema = pa.schema(list(PACKED.items()))
        sequence, name, stem, root, level = None, None, (0, []), None, {}

        def finished() -> Iterator[dict]:
            if root is not None:
                yield from sequence.write(root, *stem)

        for batch in batches:
            done: list[dict] = []
            for row in batch.to_pylist():
                if row["sequence"] != name:
                    done += finished()
                    sequence, name, stem, root, level = _Sequence(learnt_role), row["sequence"], (0, []), None, {}
                pieces = turn_pieces(row["role"], row["text"])
                tokens = encode(pieces) if encode else None
                turn = _Turn(row, tuple(map(len, tokens or pieces)), "".join(pieces), sum(tokens, []) if encode else None)
                if row["depth"] <= row["shared"]:
                    # The turns above the subtree are a single chain, so each can go out at once.
                    placed, seen = sequence.place(turn, *stem, int(row["depth"] < row["last_depth"]))
                    done.append(placed)
                    stem = (stem[0] + placed["length"], seen)
                elif root is None:
                    root, level = turn, {row["node"]: turn}
                else:
                    level[row["parent"]].children.append(turn)
                    level[row["node"]] = turn
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(list(finished()), schema)

    return pack


def _node_name(*key: str | Column) -> Column:
    return F.concat_ws("-", *[F.lower(F.hex(part)) for part in key])


def pack_conversations(
    turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, learnt_role: str = "assistant", most_turns: int = 4096, tokenizer_file: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Format all conversations and pack those that begin alike into common sequences.

    Returns two tables. The first has one row per turn of a sequence, in the order of ``start``: its formatted ``text``, its ``length``, the
    ``position`` of its beginning in its conversation, the interval under the ``loss`` mask (null unless ``learnt_role`` speaks) and the intervals of
    ancestors that it ``attends`` to beside itself. All numbers count tokens of ``tokenizer_file``, a file that every executor can
    read, and ``tokens`` has them; without one they count characters. ``node`` names the turn, ``n_children`` tells how many turns follow it and
    ``ends`` whether a conversation ends there. The second table has the ``sequence`` and the last ``node`` of each conversation (``conv``, a struct of its id).

    A sequence holds at most about ``most_turns`` turns, copies counted, or one conversation. Where more begin alike, such as under a common
    system prompt, they go to several sequences, and each of these repeats the shared beginning. Turns are read as ``prefix_rows`` says.
    """
    ship_package(turns.sparkSession)
    rows = saved(prefix_rows(turns, id_col, turn_col, role_col, text_col))
    lengths, roots = cut_into_subtrees(rows, most_turns)
    placed = rows.join(lengths, "conv").join(roots, "conv", "left")
    placed = placed.withColumns({"node": _node_name(*NODE), "parent": _node_name(F.col("depth") - 1, "parent_a", "parent_b"), "last": F.col("depth") == F.col("turns")})
    # A conversation that ends among the shared nodes has a sequence of its own, and so have all its copies.
    sequence = F.when(F.col("root_depth").isNull(), F.col("node")).otherwise(_node_name("root_depth", "root_a", "root_b"))
    last = saved(placed.where("last").select("conv", sequence.alias("sequence"), "node"))
    columns = ["parent", "depth", "shared", F.col("turns").alias("last_depth")]
    kept = placed.join(last.select("conv", "sequence"), "conv").select("sequence", "node", F.struct("conv", "turn", "turn_a", "turn_b").alias("source"), "last", *columns)
    kept = kept.groupBy("sequence", "node").agg(
        F.min("source").alias("source"), F.max("last").alias("ends"), F.max("last_depth").alias("last_depth"), *[F.first(column).alias(column) for column in ("parent", "depth", "shared")]
    )
    kept = kept.select("source.*", "sequence", "node", "parent", "ends", "depth", "shared", "last_depth")

    role, text = F.coalesce(turns[role_col], F.lit("")), F.coalesce(turns[text_col], F.lit(""))
    key = ["conv", "turn", "turn_a", "turn_b"]
    texts = turns.select(
        F.struct(turns[id_col].alias("id")).alias("conv"), turns[turn_col].cast("long").alias("turn"), F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit(1), role, text).alias("turn_b"), role.alias("role"), text.alias("text"),
    )
    same = [kept[column].eqNullSafe(texts[column]) for column in key]
    whole = kept.join(texts.dropDuplicates(key), same).select("sequence", "node", "parent", "ends", "depth", "shared", "last_depth", "role", "text")
    ordered = whole.repartition("sequence").sortWithinPartitions("sequence", "depth", "node")
    return saved(ordered.mapInArrow(_packer(learnt_role, tokenizer_file), PACKED_DDL)), last


class _Reading:
    """What has been read of a conversation up to some turn."""

    def __init__(self) -> None:
        self.turns, self.loss_chars, self.formatted_chars = 0, 0, 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def copy(self) -> _Reading:
        other = _Reading()
        other.turns, other.loss_chars, other.formatted_chars = self.turns, self.loss_chars, self.formatted_chars
        other.turns_hash, other.loss_hash = self.turns_hash.copy(), self.loss_hash.copy()
        return other

    def read(self, turn: dict) -> None:
        role, text = read_turn(turn["text"])
        self.turns += 1
        self.formatted_chars += len(turn["text"])
        self.turns_hash.update(f"{role}\n{text}\n".encode())
        if turn["loss"]:
            learnt = unescape(turn["text"][turn["loss"]["start"] - turn["start"] : turn["loss"]["end"] - turn["start"]])
            self.loss_chars += len(learnt)
            self.loss_hash.update(learnt.encode())

    def row(self, turn: dict) -> dict:
        values = (turn["sequence"], turn["node"], self.turns, self.turns_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.formatted_chars)
        return dict(zip(DIGESTS.names, values))


def _read_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each sequence; only turns with several children are remembered until the last child has come."""
    reading, depth, branches = _Reading(), 0, []
    for batch in batches:
        done = []
        for turn in batch.to_pylist():
            if turn["depth"] == 1:
                reading, branches = _Reading(), []
            elif turn["depth"] != depth + 1:
                while branches[-1][0] >= turn["depth"]:
                    branches.pop()
                reading = branches[-1][1].copy()
            reading.read(turn)
            depth = turn["depth"]
            if turn["n_children"] > 1:
                branches.append((depth, reading.copy()))
            if turn["ends"]:
                done.append(reading.row(turn))
        yield pa.RecordBatch.from_pylist(done, DIGESTS)


def read_back(packed: DataFrame, conversations: DataFrame) -> DataFrame:
    """Read every conversation from both tables of ``pack_conversations``, made without a tokenizer.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of each turn, a line feed after both), ``loss_chars`` and ``loss_sha256``
    (of all text under the loss mask) and ``formatted_chars``.
    """
    ship_package(packed.sparkSession)
    ordered = packed.select("sequence", "start", "text", "loss", "node", "depth", "n_children", "ends").repartition("sequence").sortWithinPartitions("sequence", "start")
    digests = saved(ordered.mapInArrow(_read_sequences, DIGESTS_DDL))
    return conversations.join(digests, ["sequence", "node"]).select(F.col("conv.id").alias("conv_id"), *DIGESTS.names[2:])
