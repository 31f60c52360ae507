"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken 2003), in built-in expressions only.

Every run of `k` tokens gets a rolling hash, and every window of `window` hashes gives its smallest, the rightmost
of equals, with its position. Two texts that share `k + window - 1` consecutive tokens are certain to share a mark
inside that passage, and matches of fewer than `k` tokens are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.frames import let, sanitize_text

# Patterns for what separates tokens: white space and ASCII punctuation, or also the gap between any two characters.
WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CHARACTER_SEPARATOR = WORD_SEPARATOR + r"|(?<=.)(?![\uDC00-\uDFFF])"
_POSITION_BITS = 31
_MAX_POSITION = (1 << _POSITION_BITS) - 1
_ROTATION_BITS = 7


@dataclass(frozen=True)
class Winnowing:
    """Use `separator=CHARACTERS` and a larger `k` for source code and for scripts that are written without spaces."""

    k: int = 4
    window: int = 8
    separator: str = WORD_SEPARATOR

    def __post_init__(self) -> None:
        if not 1 <= self.k < 64 or self.window < 1:
            raise ValueError("k must lie between 1 and 63, and window be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """The text's marks as `array<struct<hash, position>>`, by position, which counts tokens from 0.

        Case is ignored. A text with fewer than `k` tokens has one mark for all of them, and one without has none.
        """
        return let(self.gram_hashes(text), self._marks)

    def gram_hashes(self, text: Column) -> Column:
        tokens = F.array_remove(F.split(F.lower(text), self.separator), "")
        return let(F.transform(tokens, lambda token: F.xxhash64(token)), self._rolled)

    def _rolled(self, hashes: Column) -> Column:
        whole = F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda rolled, token: _combine_hashes(rolled, token, 1),
        )
        return F.when(F.size(hashes).between(1, self.k - 1), F.array(whole)).otherwise(
            _rolling_hash(hashes, self.k)
        )

    def _marks(self, grams: Column) -> Column:
        """A hash's lowest bits give way to its distance from the end, so a plain minimum takes the rightmost."""
        ranked = F.transform(
            grams, lambda gram, place: gram.bitwiseOR(_MAX_POSITION) - place
        )
        firsts = F.sequence(
            F.lit(1), F.greatest(F.size(grams) - self.window + 1, F.lit(1))
        )
        minima = let(
            ranked,
            lambda keys: F.transform(
                firsts, lambda at: F.array_min(F.slice(keys, at, self.window))
            ),
        )
        places = F.transform(
            F.array_distinct(minima),
            lambda key: F.bitwise_not(key).bitwiseAND(_MAX_POSITION),
        )
        marks = F.transform(
            places,
            lambda place: F.struct(grams[place].alias("hash"), place.alias("position")),
        )
        return F.when(F.size(grams) > 0, marks).otherwise(F.array())


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add `fingerprint`, which depends on the row's text alone. A null or empty text has no marks."""
    return docs.withColumn("fingerprint", winnowing.fingerprint(sanitize_text()))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; 1 if both are empty."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    return F.coalesce(
        F.try_divide(shared, F.size(F.array_union(one["hash"], other["hash"]))),
        F.lit(1.0),
    )


def matching_positions(one: Column, other: Column) -> Column:
    """The positions of the first fingerprint's marks that the second has too, which locate shared passages.

    Looking up each mark would take quadratic time. Instead, the marks are sorted into runs of one hash, and the runs
    are sorted together with the other's hashes, so that a shared hash comes directly before its run.
    """
    theirs = F.transform(
        other["hash"],
        lambda value: _hash_positions_struct(value, F.array().cast("array<long>")),
    )
    merged = F.sort_array(
        F.concat(let(F.sort_array(one), _group_positions_by_hash), theirs)
    )

    def shared(runs: Column) -> Column:
        return F.filter(
            runs, lambda run, at: F.get(runs, at - 1)["hash"] == run["hash"]
        )

    return F.sort_array(F.flatten(let(merged, shared)["positions"]))


def format_fingerprint(fingerprint: Column) -> Column:
    """Marks as `position:hash`, the hash in hexadecimal, separated by spaces."""
    marks = F.transform(
        fingerprint,
        lambda mark: F.concat_ws(":", mark["position"], F.hex(mark["hash"])),
    )
    return F.array_join(marks, " ")


def _group_positions_by_hash(marks: Column) -> Column:
    """Each hash of sorted marks, with all its positions."""

    def is_border(at: Column) -> Column:
        return ~F.get(marks, at - 1)["hash"].eqNullSafe(F.get(marks, at)["hash"])

    def between(start: Column, end: Column) -> Column:
        return _hash_positions_struct(
            marks[start]["hash"], F.slice(marks, start + 1, end - start)["position"]
        )

    borders = F.filter(F.sequence(F.lit(0), F.size(marks)), is_border)
    return F.zip_with(
        F.array_remove(borders, F.size(marks)), F.array_remove(borders, 0), between
    )


def _hash_positions_struct(value: Column, positions: Column) -> Column:
    return F.struct(value.alias("hash"), positions.alias("positions"))


def _rolling_hash(hashes: Column, size: int) -> Column:
    """The cyclic-polynomial rolling hash (Cohen 1997) of every run of `size` hashes.

    Array functions carry nothing from one element to the next, so the hash rolls forward by doubling: a run's hash
    follows from those of its two halves, in O(log size) passes.
    """
    if size == 1:
        return hashes
    head = size - 1 if size % 2 else size // 2
    count = F.greatest(F.size(hashes) - size + 1, F.lit(0))

    def extended(heads: Column) -> Column:
        tails = F.slice(hashes if size % 2 else heads, head + 1, count)
        return F.zip_with(
            F.slice(heads, 1, count),
            tails,
            lambda first, rest: _combine_hashes(first, rest, size - head),
        )

    return let(_rolling_hash(hashes, head), extended)


def _combine_hashes(head: Column, tail: Column, tail_size: int) -> Column:
    turn = _ROTATION_BITS * tail_size % 64
    return (
        F.shiftleft(head, turn)
        .bitwiseOR(F.shiftrightunsigned(head, 64 - turn))
        .bitwiseXOR(tail)
    )
