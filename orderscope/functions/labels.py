"""Derived labels: bands, routes, decoded codes, segments, status lights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import lookups


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_status(is_late: Column | str = "is_late") -> Column:
    """'late' when the flag is 1, otherwise 'on time'."""
    return F.when(_col(is_late) == 1, F.lit("late")).otherwise(F.lit("on time"))


def late_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """1 if delivered strictly after the estimate, else 0 (also for NULLs)."""
    return F.when(_col(delivered) > _col(estimated), F.lit(1)).otherwise(F.lit(0)).cast("int")


def bad_review_flag(score: Column | str, max_bad: int = 3) -> Column:
    """1 if score <= max_bad, 0 if higher, NULL without a score."""
    s = _col(score)
    return F.when(s.isNull(), F.lit(None)).when(s <= max_bad, F.lit(1)).otherwise(F.lit(0)).cast("int")


def delay_band(delay_days: Column | str, edges: Sequence[float] = lookups.DELAY_BAND_EDGES) -> Column:
    """Right-closed band 1..len(edges)+1; NULL delay falls into the last band."""
    d = _col(delay_days)
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = F.when(d <= edge, F.lit(i)) if expr is None else expr.when(d <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def delay_band_label(band: Column | str, labels: Sequence[str] = lookups.DELAY_BAND_LABELS) -> Column:
    """Readable label of a delay band."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), _col(band).cast("int"))


def count_band(n: Column | str) -> Column:
    """'1', '2', or '3+' (NULL falls into '3+')."""
    c = _col(n)
    return F.when(c == 1, F.lit("1")).when(c == 2, F.lit("2")).otherwise(F.lit("3+"))


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """'SP → RJ'; NULL if either end is NULL."""
    return F.concat(_col(origin), F.lit(" → "), _col(destination))


def decode(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map a code to its description; unknown codes pass through unchanged."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(m, _col(code)), _col(code))


def keyword_segment(
    name: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = lookups.SEGMENT_RULES,
    default: str = lookups.OTHER_SEGMENT,
) -> Column:
    """First rule whose keyword is a substring of the lower-cased name."""
    low = F.lower(_col(name))
    expr = None
    for segment, words in rules:
        hit = None
        for w in words:
            h = low.contains(w)
            hit = h if hit is None else (hit | h)
        expr = F.when(hit, F.lit(segment)) if expr is None else expr.when(hit, F.lit(segment))
    return expr.otherwise(F.lit(default))


def weekday_short(dow: Column | str) -> Column:
    """'Sun'..'Sat' for 0..6."""
    return F.element_at(F.array(*[F.lit(x) for x in lookups.WEEKDAY_SHORT]), _col(dow) + 1)


def lower_is_better_light(value: Column | str, green: float, amber: float) -> Column:
    """'green' if value <= green, 'amber' if <= amber, else 'red'; NULL stays NULL."""
    v = _col(value)
    return (F.when(v.isNull(), F.lit(None)).when(v <= green, F.lit("green"))
            .when(v <= amber, F.lit("amber")).otherwise(F.lit("red")))


def higher_is_better_light(value: Column | str, green: float, amber: float) -> Column:
    """'green' if value >= green, 'amber' if >= amber, else 'red'; NULL stays NULL."""
    v = _col(value)
    return (F.when(v.isNull(), F.lit(None)).when(v >= green, F.lit("green"))
            .when(v >= amber, F.lit("amber")).otherwise(F.lit("red")))


def magnitude(value: Column | str, cuts: Sequence[tuple[float, str]], top: str = "large") -> Column:
    """Label |value| by the first cut it lies strictly below; NULL stays NULL."""
    v = F.abs(_col(value))
    expr = F.when(v.isNull(), F.lit(None))
    for cut, label in cuts:
        expr = expr.when(v < cut, F.lit(label))
    return expr.otherwise(F.lit(top))


def score_tone(score: Column | str) -> Column:
    """'negative' for 1-2, 'positive' for 4-5, 'neutral' for 3 and NULL."""
    s = _col(score)
    return (F.when(s.isin(1, 2), F.lit("negative")).when(s.isin(4, 5), F.lit("positive"))
            .otherwise(F.lit("neutral")))


def clip(value: Column | str, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], keeping NULL."""
    v = _col(value)
    return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
