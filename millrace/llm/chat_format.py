"""Conversations of any layout as training text with marked turns and a loss mask.

Records come from sources that lay conversations out differently: as a prompt with a response, as
an instruction with an input and an output, or as a list of messages. The nested field paths that
a record fills are hashed to its fingerprint, and the fingerprint selects a declarative mapping from
those fields to turns. So one table may mix layouts, and a new layout is one more entry.

Turns are written as ``<turn role>text</turn>`` and a line feed. Inside roles and texts ``<`` is
written as ``\\l``, ``>`` as ``\\g`` and a backslash as ``\\e``, so no text can open or close a turn,
and reading the output back gives the same texts.
"""

from __future__ import annotations

import functools
import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """How the fields of one record layout become turns.

    ``fields`` are pairs of a role and the path of a text field, in turn order. Or, for a list of
    messages, ``messages`` is the list's path, ``role`` and ``text`` the fields of a message. ``beside`` are
    fields that the layout fills as well and that only repeat some of the turns.
    """

    fields: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = "role"
    text: str = "content"
    beside: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        if self.messages:
            return (f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}", *self.beside)
        return (*(path for _, path in self.fields), *self.beside)


LAYOUTS = (
    Layout(messages="messages"),
    Layout(messages="turns", text="text"),
    Layout(messages="conversations", role="from", text="value"),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "prompt"), ("assistant", "completion"))),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(messages="messages", beside=("prompt",)),
    Layout(messages="messages", beside=("prompt", "response")),
    Layout(messages="messages", beside=("prompt", "completion")),
    Layout((("user", "prompt"),)),
    Layout((("system", "system"), ("user", "prompt"))),
    Layout((("user", "instruction"),)),
    Layout((("user", "instruction"), ("user", "input"))),
)
#: Names that sources give to the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: tuple[str, ...]) -> str:
    """Fingerprint of a record that fills exactly these field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def _has(schema, path: str) -> bool:
    for name in path.replace("[]", ".[]").split("."):
        if name == "[]":
            schema = getattr(schema, "elementType", None)
        elif name in getattr(schema, "names", ()):
            schema = schema[name].dataType
        else:
            return False
    return True


def _role(role: Column) -> Column:
    known = functools.reduce(lambda c, r: c.when(role == r, F.lit(ROLES[r])), ROLES, F.when(role.isNull(), F.lit("")))
    return known.otherwise(role)


def _messages(layout: Layout) -> Column:
    return F.transform(layout.messages, lambda m: F.struct(
        _role(m[layout.role]).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")))


def _add(records: DataFrame, **added: Column) -> DataFrame:
    """Adds columns; a column of the records that has the name of one is kept as ``source_<name>``."""
    kept = [F.col(f"`{c}`").alias(f"source_{c}") if c in added else F.col(f"`{c}`") for c in records.columns]
    return records.select(*kept, *(column.alias(name) for name, column in added.items()))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``layout`` (fingerprint of the filled fields) and ``turns`` (role and text, in order).

    A field that is NULL isn't filled; a list counts as filled if it isn't NULL. Only fields that a
    layout names take part, so other columns don't matter. ``turns`` is NULL for a record that
    fits no layout; :func:`unknown_layouts` counts those. A NULL text in a list of messages is empty, a NULL role
    is ''. A column of ``records`` that is called ``layout`` or ``turns`` is kept as ``source_layout`` or ``source_turns``.
    """
    usable = [x for x in layouts if all(_has(records.schema, p) for p in x.paths())]
    paths = sorted({p for x in usable for p in x.paths()})
    filled = [F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in paths]
    marked = records.withColumn("_layout", F.sha2(F.concat_ws("\n", *filled), 256))
    turns = F.lit(None).cast(TURNS)
    for x in usable:
        if x.messages:
            own = _messages(x)
        else:
            own = F.array(*(F.struct(F.lit(role).alias("role"), F.col(path).alias("text")) for role, path in x.fields))
        turns = F.when(F.col("_layout") == fingerprint(x.paths()), own.cast(TURNS)).otherwise(turns)
    return _add(marked, layout=F.col("_layout"), turns=turns).drop("_layout")


def unknown_layouts(turned: DataFrame) -> DataFrame:
    """``layout, records``: how many records of ``canonical_turns`` or ``format_chats`` have each layout that none describes."""
    return turned.filter("turns IS NULL").groupBy("layout").agg(F.count("*").alias("records"))


def _escaped(text: Column) -> Column:
    for plain, mark in (("\\", r"\e"), ("<", r"\l"), (">", r"\g")):
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def plain_text(text: Column) -> Column:
    """What a part of a formatted text, such as a loss span, stands for."""
    for plain, mark in ((">", r"\g"), ("<", r"\l"), ("\\", r"\e")):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``formatted``, the training text of each record, and ``loss_spans`` to its columns.

    ``loss_spans`` are the places (``start`` from 0, ``length``, in characters of ``formatted``) of the
    assistant's texts, on which a model is trained. A record without turns gives '' and no
    spans; both are NULL for a record that fits no layout. Columns of ``records`` with the name of an added one
    are kept as ``source_<name>``, as in :func:`canonical_turns`.
    """
    turned = canonical_turns(records, layouts)
    pieces = _add(turned, _pieces=F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<turn "), _escaped(t["role"]), F.lit(">")).alias("open"), _escaped(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learnt"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))

    def add(done, p):
        begin = done["at"] + F.length(p["open"])
        span = F.struct(begin.alias("start"), F.length(p["body"]).cast("long").alias("length"))
        return F.struct((begin + F.length(p["body"]) + len("</turn>\n")).alias("at"),
                        F.when(p["learnt"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["open"], p["body"], F.lit("</turn>\n"))), "")
    spans = F.aggregate("_pieces", start, add, lambda done: done["spans"])
    return _add(pieces, formatted=text, loss_spans=spans).drop("_pieces")


def read_chats(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds; the inverse of ``format_chats``."""
    parts = F.filter(F.split(formatted, "</turn>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        plain_text(F.substring_index(F.substr(p, F.lit(len("<turn ") + 1)), ">", 1)).alias("role"),
        plain_text(F.substr(p, F.instr(p, ">") + 1)).alias("text")))
