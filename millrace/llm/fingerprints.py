"""Document fingerprints from anchors that depend on nothing but themselves.

A closed syncmer is a run of ``WIDTH`` words whose smallest word, by hash, is the first or the last
one. Whether a run is chosen doesn't depend on the text around it; so a passage has the same anchors
in every document that holds it. A fingerprint keeps all anchors of a text with their places, however long
the text is. The likeness of two fingerprints is the share of their anchors that match by position: anchors
that both have, and that lie as far apart in one text as in the other.

Everything runs as column expressions on single rows, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 5

_SPACES = r"[\x20\x09-\x0D]+"
#: Longer words, as in scripts without blanks or in encoded data, are taken apart.
_LONG_WORD = 32
#: A piece of a long word ends after a character outside ASCII or one of a few others, so equal passages have equal pieces.
_PIECE = r"[\x00-\x7F&&[^a-h0-4]]{0,31}[a-h0-4[^\x00-\x7F]]?"
#: An anchor is one number: its hash of 30 bits above this many bits for the side and the place.
_PLACE_BITS = 33


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often the function uses it."""
    return F.get(F.transform(F.array(value), function), 0)


def _hash_of(anchor: Column) -> Column:
    return F.shiftright(anchor, _PLACE_BITS)


def _place_of(anchor: Column) -> Column:
    return anchor.bitwiseAND((1 << (_PLACE_BITS - 1)) - 1)


def _anchor(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed.bitwiseAND((1 << 30) - 1), _PLACE_BITS) + place


def _words(text: Column) -> Column:
    words = F.split(F.coalesce(text, F.lit("")), _SPACES)
    pieces = F.transform(words, lambda w: F.when(F.length(w) <= _LONG_WORD, F.array(w)).otherwise(
        F.regexp_extract_all(w, F.lit(_PIECE), F.lit(0))))
    return F.array_remove(F.flatten(pieces), "")


def sketch(text: Column) -> Column:
    """The anchors of a text, ordered by hash; one that comes again is kept once, at its first place.

    The place counts words. A text in which no run is chosen, such as one of fewer than ``WIDTH`` words, has
    one anchor, all its words; a NULL or blank text has none.
    """
    def runs(hashes: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            *inner, last = (F.get(hashes, i + k) for k in range(1, WIDTH))
            smallest = F.least(*inner)
            return F.when(last.isNotNull() & ((first <= smallest) | (last <= smallest)),
                          _anchor(F.xxhash64(first, *inner, last), i.cast("long")))

        whole = F.when(F.size(hashes) > 0, F.array(_anchor(F.xxhash64(hashes), F.lit(0)))).otherwise(
            F.array().cast("array<long>"))
        chosen = F.sort_array(F.array_compact(F.transform(hashes, run)))
        return _bound(chosen, lambda c: F.when(F.size(c) > 0, c).otherwise(whole))

    def first_places(anchors: Column) -> Column:
        return F.filter(anchors, lambda a, i: (i == 0) | (_hash_of(a) != _hash_of(F.get(anchors, i - 1))))

    return _bound(_bound(F.transform(_words(text), lambda w: F.xxhash64(w)), runs), first_places)


def as_text(anchors: Column) -> Column:
    """A sketch as a string: for each anchor eight hexadecimal digits of its hash, then its place."""
    return F.array_join(F.transform(anchors, lambda a: F.concat(
        F.lpad(F.hex(_hash_of(a)), 8, "0"), F.hex(_place_of(a)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two sketches that match by position, from 0 to 1.

    An anchor of both texts matches if the next or the last one that both have is shifted by as many
    words, or if there is no other. Two texts without anchors are alike (1).
    """
    side = 1 << (_PLACE_BITS - 1)

    def in_both(merged: Column) -> Column:
        def shifted(x: Column, i: Column) -> Column:
            other = F.get(merged, i + 1)
            return F.when(_hash_of(x) == _hash_of(other), F.struct(
                _place_of(x).alias("place"), (_place_of(other) - _place_of(x)).alias("shift")))

        return F.sort_array(F.array_compact(F.transform(merged, shifted)))

    def aligned(common: Column) -> Column:
        def supported(x: Column, i: Column) -> Column:
            last = F.when(i > 0, F.get(common, i - 1)["shift"])
            return F.coalesce(x["shift"] == last, F.lit(False)) | F.coalesce(
                x["shift"] == F.get(common, i + 1)["shift"], F.lit(False))

        return F.when(F.size(common) == 1, F.lit(1)).otherwise(F.size(F.filter(common, supported)))

    merged = F.sort_array(F.concat(a, F.transform(b, lambda x: x + side)))
    sizes = F.size(a) + F.size(b)
    return F.when(sizes == 0, F.lit(1.0)).otherwise(
        _bound(_bound(_bound(merged, in_both), aligned), lambda n: n / (sizes - n)))
