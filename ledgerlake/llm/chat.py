"""Formatting conversations of different layouts as chat training text.

Each layout is declared as the nested field paths it needs and how they map to
turns. Its fingerprint is a hash of those paths; a table is read by the largest
layout whose fingerprint equals that of the same paths in the table's schema. So a
new layout is one more declaration, and columns that no layout knows don't matter.

A turn is formatted by itself, as

    <|im_start|>role
    text<|im_end|>

and a conversation is its turns in order. Control strings inside texts are escaped:
the ``|`` after a ``<`` gets one more backslash than it had, which reading takes away.
The loss mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """``turns`` lists (role, path of the text); ``each`` names an array with one turn
    per element, whose role and text are then the two paths."""

    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None
    order: str | None = None

    @property
    def paths(self) -> frozenset[str]:
        if self.each:
            array, role, text = self.each
            return frozenset({f"{array}[].{role}", f"{array}[].{text}"} if array else {role, text, self.order})
        return frozenset(path for _, paths in self.turns for path in paths.split("+"))


LAYOUTS = [
    Layout(each=("", "role", "text"), order="turn"),
    Layout(each=("messages", "role", "content")),
    Layout(each=("conversations", "from", "value")),
    Layout(turns=(("user", "prompt"), (LEARNED_ROLE, "response"))),
    Layout(turns=(("user", "prompt"), (LEARNED_ROLE, "completion"))),
    Layout(turns=(("user", "instruction"), (LEARNED_ROLE, "output"))),
    Layout(turns=(("user", "instruction+input"), (LEARNED_ROLE, "output"))),
]
# Speakers that some layouts name differently.
ROLES = {"human": "user", "gpt": LEARNED_ROLE}


def field_paths(schema: T.DataType, at: str = "") -> set[str]:
    """Every leaf field of a schema, as ``a.b`` in structs and ``a[].b`` in arrays."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{at}[]")
    if isinstance(schema, T.StructType):
        return {path for f in schema for path in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)}
    return {at}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: T.StructType, layouts: list[Layout] = LAYOUTS) -> Layout:
    known = field_paths(schema)
    fitting = [x for x in layouts if fingerprint(known & x.paths) == fingerprint(x.paths)]
    if not fitting:
        raise ValueError(f"no chat layout has its fields among {sorted(known)}")
    return max(fitting, key=lambda x: len(x.paths))


def canonical_turns(table: DataFrame, conversation: str = "conv_id", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """conv_id, turn, role and text of every turn, whatever the layout of ``table``.

    Null roles and texts are empty; a null array has no turns.
    """
    layout = layout_of(table.schema, layouts)
    conv = F.col(conversation).cast("long").alias("conv_id")
    if layout.turns:
        texts = [F.concat_ws("\n\n", *(F.nullif(F.col(p), F.lit("")) for p in paths.split("+"))) for _, paths in layout.turns]
        turns = table.select(conv, F.posexplode(F.array(*(F.struct(F.lit(role).alias("role"), text.alias("text"))
                                                          for (role, _), text in zip(layout.turns, texts)))).alias("turn", "said"))
        turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "said.role", "said.text")
    else:
        array, role, text = layout.each
        if array:
            turns = table.select(conv, F.posexplode(array).alias("turn", "said"))
            turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("said")[role].alias("role"),
                                 F.col("said")[text].alias("text"))
        else:
            turns = table.select(conv, F.col(layout.order).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
        for name, same in ROLES.items():
            turns = turns.withColumn("role", F.when(F.col("role") == name, same).otherwise(F.col("role")))
    return turns.fillna("", ["role", "text"])


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: its own ``<n`` gets a backslash, then line ends become ``<n``."""
    return F.replace(F.regexp_replace(escape(role), r"<(\\*)n", r"<$1\\n"), F.lit("\n"), F.lit("<n"))


def _role(line: Column) -> Column:
    return unescape(F.regexp_replace(F.replace(line, F.lit("<n"), F.lit("\n")), r"<(\\*)\\n", r"<$1n"))


def format_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, formatted, and the loss mask: loss_start (code points before it)
    and loss_chars. A conversation's training text is ``formatted`` in order of turn."""
    head = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    learned = F.col("role") == LEARNED_ROLE
    return turns.select("conv_id", "turn", F.concat(head, body, F.lit(END)).alias("formatted"),
                        F.when(learned, F.length(head)).alias("loss_start"), F.when(learned, F.length(body)).alias("loss_chars"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns that were formatted, with learned: the unescaped text under the loss mask."""
    line = F.locate("\n", "formatted")
    role = F.substring("formatted", F.lit(len(START) + 1), line - 1 - len(START))
    text = F.substring("formatted", line + 1, F.length("formatted") - line - len(END))
    learned = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    return formatted.select("conv_id", "turn", _role(role).alias("role"), unescape(text).alias("text"), unescape(learned).alias("learned"),
                            F.length("formatted").alias("formatted_chars"))


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns come sorted by conversation; only running digests are kept of each."""
    at, done = None, []
    for batch in batches:
        for conv, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if at is None or conv != at[0]:
                if at:
                    done.append(at)
                at = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            at[1] += 1
            at[2].update(f"{role}\n{text}\n".encode())
            at[3] += len(learned or "")
            at[4].update((learned or "").encode())
            at[5] += chars
        if done:
            yield _summaries(done)
            done = []
    if at:
        yield _summaries([at])


def _summaries(rows: list[list]) -> pa.RecordBatch:
    rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SUMMARY)], schema=_SUMMARY)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``read_turns``: its turns, and SHA-256 digests of all
    roles and texts and of all text under the loss mask, to hold against the source.

    Turns of equal number go by role, then text. A conversation streams through one
    task, however long it is. Turns without conv_id form a conversation of their own.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    return (turns.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text", "learned", "formatted_chars")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
