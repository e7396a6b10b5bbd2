"""Column expressions that check JSON documents against a fixed record shape.

A document is accepted only when its whole text is one JSON object whose members are all
known and hold strings or null. Spark's JSON reader would silently skip unknown members and
turn numbers into text, so the checks run on the parsed ``VARIANT`` value instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names for a JSON string and a JSON null.
_TEXT_OR_NULL = ("STRING", "VOID")


def parsed_document(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object; NULL otherwise.

    Spark's JSON parser stops after the first value, so text behind an object would go unseen.
    The text is therefore parsed as the first element of a list whose second element is a seal,
    the text's own hash. Only if nothing but one value precedes it is the seal found there.
    """
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    seal = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    sealed = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, 1), "$", "string") == seal)
    return F.when(looks_like_object & sealed, F.get(elements, 0))


def is_json_object(document: Column) -> Column:
    """True for a parsed object; false for NULL, arrays and scalars."""
    return F.coalesce(F.schema_of_variant(document).startswith("OBJECT<"), F.lit(False))


def members(document: Column) -> Column:
    """The object's members as ``map<string, variant>``."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def only_known_members(document: Column, known: Sequence[str]) -> Column:
    """True when every member name of the object is one of ``known``."""
    names = F.map_keys(members(document))
    allowed = F.array(*[F.lit(name) for name in known])
    return F.size(F.array_except(names, allowed)) == 0


def text_or_null_members(document: Column, names: Sequence[str]) -> Column:
    """True when each of ``names`` is missing, null or a string in the object."""
    checks = [
        F.coalesce(
            F.schema_of_variant(F.variant_get(document, f"$.{name}", "variant")).isin(*_TEXT_OR_NULL),
            F.lit(True),
        )
        for name in names
    ]
    result = checks[0]
    for check in checks[1:]:
        result = result & check
    return result


def text_member(document: Column, name: str) -> Column:
    """A string member as text; NULL when missing or null."""
    return F.variant_get(document, f"$.{name}", "string")


def is_flat_record_list(value: Column, known: Sequence[str]) -> Column:
    """True when a member is missing, null, or an array of objects with only ``known`` text members."""
    kind = F.schema_of_variant(value)
    entries = F.try_variant_get(value, "$", "array<variant>")

    def entry_ok(entry: Column) -> Column:
        entry_members = F.try_variant_get(entry, "$", "map<string,variant>")
        return (
            F.schema_of_variant(entry).startswith("OBJECT<")
            & (F.size(F.array_except(F.map_keys(entry_members), F.array(*[F.lit(k) for k in known]))) == 0)
            & F.forall(F.map_values(entry_members), lambda v: F.schema_of_variant(v).isin(*_TEXT_OR_NULL))
        )

    return (
        value.isNull()
        | (kind == "VOID")
        | (kind.startswith("ARRAY<") & F.forall(entries, entry_ok))
    )
