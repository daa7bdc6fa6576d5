"""Spans found in texts, as arrays of ``kind``, ``start`` and ``end`` (code points, end exclusive)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"


def pattern_matches(text: Column, pattern: str) -> Column:
    """Matches of a Java pattern, leftmost first and not overlapping: ``start``, ``match``.

    The lengths of the matches and of the text between them give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(gap.alias("gap"), m.alias("m")))
    starts = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda seen, x: F.struct(
            (seen["at"] + x["gap"] + F.length(x["m"])).alias("at"),
            F.array_append(seen["starts"], seen["at"] + x["gap"]).alias("starts"),
        ),
        lambda seen: seen["starts"],
    )
    return F.zip_with(found, starts, lambda m, at: F.struct(at.alias("start"), m.alias("match")))


def as_spans(matches: Column, kind: str) -> Column:
    """Matches as spans of one kind."""
    return F.transform(
        matches,
        lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["match"])).alias("end")
        ),
    ).cast(SPANS)


def spans_text(spans: Column, kinds: list[str], kind_first: bool = False) -> Column:
    """``kind:start:end`` of each span, comma-joined: by start, then kind as listed, or by kind first."""
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"]).cast("int")
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            (rank(s) if kind_first else s["start"]).alias("first"),
            (s["start"] if kind_first else rank(s)).alias("second"),
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("shown"),
        ),
    )
    return F.concat_ws(",", F.transform(F.array_sort(keyed), lambda s: s["shown"]))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(kinds))
