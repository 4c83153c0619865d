"""The cheapest edits that make a conversation one of alternating turns.

A repaired conversation is empty, or has user and assistant turns by turns, the
assistant last, with at most one system message before them. Its messages are
read once, in order. For each role that the repaired part may end with, the
cheapest edits so far survive. Survivors are leaves of a tree, in which edits
that led to several of them stand once. As soon as all survivors descend from
one node, what lies before it is settled and leaves the tree, so that memory
holds only the messages whose edits still depend on what follows.

Among equally cheap edits those whose initials come first in ASCII order win.
Each survivor knows its place in that order. The edits of different survivors
never begin one another, as each ends with the same message's edit, so these
places compare their whole edits at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

from skytrack.llm.steps import extended, small_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
EDIT_NAMES = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}

# What a repaired part ends with: nothing yet, or a message whose role has this initial.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
INSERTS_TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# From each end, how much more the best continuation can cost than that from another end.
EXTRA = {
    START: {SYSTEM: 0, USER: 3, ASSISTANT: 0},
    SYSTEM: {START: 6, USER: 3, ASSISTANT: 6},
    USER: {START: 7, SYSTEM: 3, ASSISTANT: 3},
    ASSISTANT: {START: 4, SYSTEM: 0, USER: 3},
}


def wanted(end: str) -> str:
    """The initial of the role that a new message takes after ``end``."""
    return ASSISTANT if end == USER else USER


@lru_cache(maxsize=None)
def steps(end: str, initial: str, delete: bool, truncated: bool) -> list[tuple[int, str, str]]:
    """Cost, edits and new end of everything that can be done with one message, inserts before it included."""
    out, before, cost = [], "", 0
    for _ in range(3):
        out.append((cost + COSTS["D"], before + "D", end))
        if not delete:
            flaw = TRUNCATED_COST if truncated else 0
            out.append((cost + COSTS["R"] + flaw, before + "R", wanted(end)))
            if initial == wanted(end) or (initial == SYSTEM and end == START):
                out.append((cost + flaw, before + "K", initial))
        end, before, cost = wanted(end), before + "I", cost + COSTS["I"]
    return out


class Node:
    """The edits of one message, after those of its parent."""

    __slots__ = ("parent", "edits", "references", "children")

    def __init__(self, parent: Node | None, edits: str):
        self.parent, self.edits, self.references, self.children = parent, edits, 0, []


class Repair:
    """Edits of one conversation, settled as early as the messages allow."""

    def __init__(self):
        self.root = Node(None, "")
        self.root.references = 1
        # Cost and leaf by end, in ASCII order of their edits.
        self.survivors: dict[str, tuple[int, Node]] = {START: (0, self.root)}

    def add(self, initial: str, delete: bool, truncated: bool) -> Iterator[str]:
        """Take the next message and yield the edits of those that are settled by it."""
        best: dict[str, tuple[int, int, str, Node]] = {}
        for place, (end, (spent, leaf)) in enumerate(self.survivors.items()):
            for cost, edits, after in steps(end, initial, delete, truncated):
                found = (spent + cost, place, edits, leaf)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        live = [(place, edits, end, cost, leaf) for end, (cost, place, edits, leaf) in best.items()
                if not any(best[other][0] + EXTRA[other][end] < cost for other in best if other != end)]
        old, self.survivors = self.survivors, {}
        for _, edits, end, cost, leaf in sorted(live, key=lambda s: s[:2]):
            node = Node(leaf, edits)
            node.references = 1
            leaf.references += 1
            leaf.children.append(node)
            self.survivors[end] = (cost, node)
        for _, leaf in old.values():
            self._release(leaf)
        yield from self._settled()

    def finish(self) -> list[str]:
        """The edits of all remaining messages, and last the inserts behind them."""
        ends = [(cost + COSTS["I"] * INSERTS_TO_END[end], place, end, leaf) for place, (end, (cost, leaf)) in enumerate(self.survivors.items())]
        _, _, end, node = min(ends, key=lambda e: e[:2])
        out = ["I" * INSERTS_TO_END[end]]
        while node is not self.root:
            out.append(node.edits)
            node = node.parent
        return out[::-1]

    def _release(self, node: Node) -> None:
        node.references -= 1
        while not node.references and node.parent:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1

    def _settled(self) -> Iterator[str]:
        while self.root.references == 1 and self.root.children:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.edits


def message_fault(text: str | None, seen: bool) -> str | None:
    """The first that applies: ``blank``, ``duplicate``, ``truncated``."""
    end = (text or "").rstrip(WHITE_SPACE)[-1:]
    if not end:
        return "blank"
    return "duplicate" if seen else None if end in SENTENCE_ENDS else "truncated"


OUTPUT = "place long, edit string, fault string, repaired_role string, cost int"


def repair_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each edit: the message's id, turn, role and text, and what becomes of it.

    ``edit`` is ``keep``, ``rerole`` (to user or assistant), ``delete`` or
    ``insert`` (of a message without text, turn and old role);
    ``repaired_role`` is null where a message is deleted. ``fault`` is
    ``blank`` (no text but white space), ``duplicate`` (role and text stand
    earlier in the conversation) or ``truncated`` (no sentence end). Blank and
    duplicate messages are deleted; a truncated one costs as much to leave as
    another role. ``cost`` adds up to the least possible.

    Messages are read by turn, those without one first, equal turns by role and
    text. A null text is blank; a null or other role has to change. Messages
    without a conversation id form one conversation. Other columns are not
    kept. A conversation's rows lie together in one partition, by ``place``;
    its messages pass through one task, which holds the unsettled ones only.
    """
    rows = messages.select(*[F.col(f"`{c}`").alias(n) for c, n in [(conv_col, "conv"), (turn_col, "turn"), (role_col, "role"), (text_col, "text")]])
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    rows = rows.withColumn("seen", earlier).repartition("conv")
    rows = rows.sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text", "seen")
    schema = extended(rows.drop("seen").schema, OUTPUT)
    # Inserted messages have no turn and no old role.
    out = rows.mapInArrow(_edits, StructType([StructField(f.name, f.dataType) for f in schema]))
    return out.withColumnsRenamed({"conv": conv_col, "turn": turn_col, "role": role_col, "text": text_col})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The output rows of sorted messages."""
    out: list[tuple] = []
    held: deque = deque()
    key, repair, place, end = None, None, 0, START

    def settle(edits: str) -> None:
        nonlocal place, end
        for edit in edits:
            turn, role, text, fault = held.popleft() if edit != "I" else (None, None, "", None)
            if edit == "D":
                new = None
            elif edit == "K":
                new, end = role, role[0]
            else:
                new, end = ("assistant", ASSISTANT) if end == USER else ("user", USER)
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            out.append((key, turn, role, text, place, EDIT_NAMES[edit], fault, new, cost))
            place += 1

    def taken() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * len(types)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["conv", "turn", "role", "text", *(c.split()[0] for c in OUTPUT.split(", "))]
    for batch in small_batches(batches):
        types = [*batch.schema.types[:4], pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32()]
        for conv, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv != key:
                for edits in repair.finish() if repair else []:
                    settle(edits)
                key, repair, place, end = conv, Repair(), 0, START
            fault = message_fault(text, seen)
            held.append((turn, role, text, fault))
            for edits in repair.add((role or " ")[0], fault in ("blank", "duplicate"), fault == "truncated"):
                settle(edits)
        yield taken()
    if repair:
        for edits in repair.finish():
            settle(edits)
        yield taken()
