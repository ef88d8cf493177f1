"""Conversations as training text, with the places of the texts to learn from.

A template is a black box: a function from turns to text.  What belongs to a turn
is found by rendering ever longer beginnings of a conversation: whatever a further
turn appends is that turn's piece.  If an output does not begin with the one
before, the template rewrites history, and no mask over its text could be right.
Where the turn's own text lies in its piece is found in the same way, by rendering
the turn with two texts that differ in their only letter.

A long conversation is cut in segments of turns.  Each is rendered behind the last
few turns before it, which are then cut off, so that the work per turn does not
grow with the conversation and segments run in tasks of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vultus.llm.ordered import fold_in_order
from vultus.session import ship_package

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

SEGMENT_TURNS = 16
CONTEXT_TURNS = 4
PART_CHARS = 1 << 20
LEARNT_ROLES = ("assistant",)

# --- the library's own template ------------------------------------------------

START, END = "### ", "</turn>\n"
_CONTROL = re.compile(r"\\|#(?=#)|<(?=/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, and every backslash doubled."""
    return _CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """``### role: text</turn>`` for every turn, on a line of its own."""
    return "".join(f"{START}{escape(role).replace(':', chr(92) + ':')}: {escape(text)}{END}" for role, text in turns)


def read_turns(text: str) -> Iterator[Turn]:
    """The turns that :func:`marked_turns` rendered."""
    for piece in text.split(END)[:-1]:
        header = _HEADER.match(piece)
        yield unescape(header[1]), unescape(piece[header.end() :])


# --- rendering -------------------------------------------------------------------


def turn_pieces(template: Template, history: list[Turn], turns: list[Turn], learnt: tuple[str, ...] = LEARNT_ROLES) -> Iterator[tuple[str, int, int] | None]:
    """What each turn appends to the rendered text, and where in it the text to learn lies (0, 0 if it is not learnt).

    None stands for a turn that changed what was rendered before it.
    """
    known = list(history)
    before = template(known) if known else ""
    for role, text in turns:
        if len(known) >= SEGMENT_TURNS + CONTEXT_TURNS:
            known = known[-CONTEXT_TURNS:]
            before = template(known)
        after = template([*known, (role, text)])
        if not after.startswith(before):
            yield None
        elif role in learnt:
            one, other = (template([*known, (role, letter)]) for letter in "xy")
            start = len(commonprefix([one, other]))
            yield after[len(before) :], start - len(before), len(after) - len(before) - (len(one) - start - 1)
        else:
            yield after[len(before) :], 0, 0
        known.append((role, text))
        before = after


PARTS = "conv_id long, segment long, part int, n_turns long, text string, learnt array<struct<start: int, end: int>>, rewrites boolean"


def format_conversations(turns: DataFrame, template: Template = marked_turns, learnt: tuple[str, ...] = LEARNT_ROLES) -> DataFrame:
    """Conversations rendered by ``template``, in parts that follow each other by ``segment`` and ``part``.

    ``turns`` has ``conv_id, turn, role, text``; the parts' texts joined in order
    are the whole conversation.  ``learnt`` holds the places of the learnt roles'
    texts in the part.  A part in which the template rewrites history has
    ``rewrites`` set and neither text nor places.

    A null role or text counts as empty.  A null turn comes first; of turns with
    one number the role, then the text decides; repeated rows are repeated turns.
    Rows without ``conv_id`` form a conversation of their own.  An empty table
    gives no rows; other columns are not read.
    """
    ship_package(turns.sparkSession)
    schema = StructType.fromDDL(PARTS)
    arrow = to_arrow_schema(schema)
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    segment = F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(-(1 << 60)))
    follows = F.pmod("turn", F.lit(SEGMENT_TURNS)) >= SEGMENT_TURNS - CONTEXT_TURNS
    place = lambda at, own: F.struct(at.alias("segment"), F.lit(own).alias("own"))
    places = F.when(follows, F.array(place(segment, True), place(segment + 1, False))).otherwise(F.array(place(segment, True)))
    dealt = rows.select("*", F.inline(places)).repartition("conv_id", "segment")

    def render(key: tuple, history: list[Turn], own: list[Turn]) -> Iterator[tuple]:
        text, size, count, spans, part, rewrites = [], 0, 0, [], 0, False
        for found in turn_pieces(template, history, own, learnt):
            count += 1
            if found is None:
                rewrites = True
            else:
                piece, start, end = found
                if end:
                    spans.append({"start": size + start, "end": size + end})
                text.append(piece)
                size += len(piece)
            if size >= PART_CHARS:
                yield *key, part, count, *((None, None) if rewrites else ("".join(text), spans)), rewrites
                text, size, count, spans, part, rewrites = [], 0, 0, [], part + 1, False
        if count:
            yield *key, part, count, *((None, None) if rewrites else ("".join(text), spans)), rewrites

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, history, own, done = None, [], [], []
        for batch in batches:
            for conv, seg, is_own, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "own", "role", "text")), strict=True):
                if (conv, seg) != now:
                    done += render(now, history, own) if own else ()
                    now, history, own = (conv, seg), [], []
                (own if is_own else history).append((role, text))
            if done:
                yield _batch(done)
                done = []
        if own:
            yield _batch(list(render(now, history, own)))

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), arrow, strict=True)], schema=arrow)

    return dealt.sortWithinPartitions("conv_id", "segment", "own", "turn", "role", "text").mapInArrow(run, schema)


class _ReadBack:
    """Digests of a conversation's turns and of what its mask covers, read from the formatted text."""

    def __init__(self):
        self.turns, self.learnt, self.counts = sha256(), sha256(), [0, 0, 0]

    def add(self, part: dict) -> None:
        if part["rewrites"]:
            raise ValueError(f"the template rewrites history in conversation {part['conv_id']}")
        for role, text in read_turns(part["text"]):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.counts[0] += 1
        for span in part["learnt"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            self.learnt.update(text.encode())
            self.counts[1] += len(text)
        self.counts[2] += len(part["text"])

    def result(self) -> tuple:
        return self.counts[0], self.turns.hexdigest(), self.counts[1], self.learnt.hexdigest(), self.counts[2]


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Per conversation, its size and digests of its turns and learnt texts, read back from parts in the library's template.

    They tell whether formatting lost or changed anything.
    """
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return fold_in_order(parts, "conv_id", ["segment", "part"], _ReadBack, schema)
