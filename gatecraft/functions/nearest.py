"""Nearest-centre expressions for a small, fixed list of centres.

The centres are inlined as literals, so labelling a point is a projection:
no join and no shuffle. For a handful of centres the winner is a CASE over
the squared distances: centre ``i`` wins when it is no farther than every
later centre and nearer than every earlier one, so ties go to the lower id.
That is plain comparisons in generated code, with no per-row objects. Longer
lists use ``array_min`` over ``(squared distance, id)`` structs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature order of a point: Ly6C, CD11b, SCA1 (the export's fields 11, 7 and 6).
FEATURES = ("ly6c", "cd11b", "sca1")

# A longer list would make the generated projection too large, so it is looped over.
MAX_LITERAL_CENTRES = 1024
# Up to this many centres the winner is found by pairwise comparisons.
MAX_CASE_CENTRES = 12


def squared_distance(features: Sequence[str | Column], centre: Sequence[float]) -> Column:
    """Sum of squared differences, added in feature order."""
    total = None
    for f, c in zip(features, centre, strict=True):
        col = F.col(f) if isinstance(f, str) else f
        diff = col - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def euclidean(features: Sequence[str | Column], centre: Sequence[float]) -> Column:
    return F.sqrt(squared_distance(features, centre))


def nearest_centre(
    centres: Sequence[tuple[int, Sequence[float]]],
    features: Sequence[str | Column] = FEATURES,
) -> Column:
    """Struct ``(d2, id)`` of the nearest centre; ties go to the lowest id.

    ``centres`` is a list of ``(id, coordinates)``. The ids need not be
    consecutive. With no centres the result is NULL.
    """
    if not centres:
        return F.lit(None).cast("struct<d2:double,id:int>")
    if len(centres) > MAX_LITERAL_CENTRES:
        listed = F.array(*(F.struct(F.lit(int(cid)).cast("int").alias("id"),
                                    *(F.lit(float(v)).alias(f"v{i}") for i, v in enumerate(coords)))
                           for cid, coords in centres))
        columns = [F.col(f) if isinstance(f, str) else f for f in features]

        def distance(c: Column) -> Column:
            terms = [(col - c[f"v{i}"]) * (col - c[f"v{i}"]) for i, col in enumerate(columns)]
            return F.struct(reduce(lambda a, b: a + b, terms).alias("d2"), c["id"].alias("id"))

        return F.array_min(F.transform(listed, distance))
    if len(centres) <= MAX_CASE_CENTRES:
        return _nearest_by_case(centres, features)
    options = [
        F.struct(
            squared_distance(features, coords).alias("d2"),
            F.lit(int(cid)).cast("int").alias("id"),
        )
        for cid, coords in centres
    ]
    return F.array_min(F.array(*options))


def _nearest_by_case(centres: Sequence[tuple[int, Sequence[float]]],
                     features: Sequence[str | Column]) -> Column:
    ordered = sorted(centres, key=lambda c: c[0])
    d2 = [squared_distance(features, coords) for _, coords in ordered]
    ids = [int(cid) for cid, _ in ordered]
    if len(ordered) == 1:
        return F.struct(d2[0].alias("d2"), F.lit(ids[0]).cast("int").alias("id"))
    winner = None
    for i in range(len(ordered) - 1):
        cond = None
        for j in range(i + 1, len(ordered)):
            term = d2[i] <= d2[j]
            cond = term if cond is None else cond & term
        winner = (F.when(cond, F.lit(ids[i])) if winner is None else winner.when(cond, F.lit(ids[i])))
    best_id = winner.otherwise(F.lit(ids[-1])).cast("int")
    return F.struct(F.least(*d2).alias("d2"), best_id.alias("id"))
