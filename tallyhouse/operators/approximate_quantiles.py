"""Approximate quantiles and bins using mergeable sketches, in a few scans with no global sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import count_true, named
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.cleaning import parse_numbers
from tallyhouse.operators.quantiles import bin_by_value

# A sketch's rank error is at most n / _ACCURACY.
_ACCURACY = 10_000
# Sketches are queried at this many equal steps, which adds half a step to the rank error.
_STEPS = 250
# Ties at a bin boundary are broken until the tied rows are at most this fraction of all rows.
_TIE_TOLERANCE = 0.002

CutPoint = tuple[float, ...]


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int
) -> DataFrame:
    """Return ``approx_value`` and ``value_count`` per column and interior boundary ``part``."""
    probabilities = [part / parts for part in range(1, parts)]

    def build_sketch(name: str) -> Column:
        value = finite(named(name).cast("double"))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            percentile_approx(value, probabilities, _ACCURACY).alias("values"),
        )

    return (
        df.agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select(inline("sketches"))
        .withColumn("part", explode(sequence(lit(1), lit(parts - 1))))
        .select(
            "column_name",
            "part",
            "value_count",
            try_element_at("values", "part").alias("approx_value"),
        )
    )


def approximate_quantile_bins(
    df: DataFrame,
    *,
    by_value: Mapping[str, Column],
    by_rank: Mapping[str, Column],
    key: Sequence[str],
    parts: int = 5,
) -> DataFrame:
    """Approximate ``quantile_bins``, with every boundary within 0.5% of its exact rank.

    The ``key`` columns must be integers, because ties at a boundary are broken by sketching the
    keys of the tied rows.
    """
    measures = {name: named(name) for name in [*by_value, *by_rank]}
    df = parse_numbers(df.withColumns({**by_value, **by_rank}), measures)
    sketches = df.agg(
        *(_sketch([m], ()).alias(name) for name, m in measures.items())
    ).first()
    tiebreakers = [col for name in key for col in _as_doubles(named(name))]
    sort_keys = {
        name: [measures[name], *tiebreakers] for name in by_rank if sketches[name].tied
    }
    cuts = _find_cut_points(df, sort_keys, sketches, parts)

    bins = {}
    for name, measure in measures.items():
        if not sketches[name].tied:
            bins[name] = lit(None).cast("int")
        elif name in by_value:
            edges = [
                lit(_quantile(sketches[name], part, parts)) for part in range(parts)
            ]
            bins[name] = bin_by_value(measure, edges)
        else:
            pairs = (
                _comparison_arrays(sort_keys[name], cuts[name, i])
                for i in range(1, parts)
            )
            bins[name] = when(
                measure.isNotNull(), count_true(row > cut for row, cut in pairs)
            )
    return df.withColumns(bins)


def _find_cut_points(
    df: DataFrame,
    sort_keys: Mapping[str, list[Column]],
    global_sketches: Row,
    parts: int,
) -> dict[tuple[str, int], CutPoint]:
    """Find the sort key prefix of the last row in each bin, resolving one sort key per scan."""
    sketches = {
        (name, i): global_sketches[name] for name in sort_keys for i in range(1, parts)
    }
    cuts = dict.fromkeys(sketches, ())
    while True:
        unresolved = {}
        for (name, part), sketch in sketches.items():
            row_count = global_sketches[name].tied
            value = _value_at(sketch, part * (row_count - 1) // parts)
            cut = cuts[name, part] = (*cuts[name, part], value)
            max_ties = sketch.tied * (sketch.steps.count(value) + 1) / _STEPS
            if max_ties >= max(_TIE_TOLERANCE * row_count, 2) and len(cut) < len(
                sort_keys[name]
            ):
                unresolved[name, part] = _sketch(sort_keys[name], cut)
        if not unresolved:
            return cuts
        sketches = dict(
            zip(unresolved, df.agg(*unresolved.values()).first(), strict=True)
        )


def _sketch(sort_keys: list[Column], cut: CutPoint) -> Column:
    """Count rows ``below`` and ``tied`` with the cut, and sketch the tied rows' next sort key."""
    is_below = lit(False)
    is_tied = sort_keys[0].isNotNull()
    if cut:
        row, bound = _comparison_arrays(sort_keys, cut)
        is_below = is_tied & (row < bound)
        is_tied = row == bound
    probs = expr(
        f"array({', '.join(f'{step / _STEPS}D' for step in range(_STEPS + 1))})"
    )
    return struct(
        count_if(is_below).alias("below"),
        count_if(is_tied).alias("tied"),
        percentile_approx(when(is_tied, sort_keys[len(cut)]), probs, _ACCURACY).alias(
            "steps"
        ),
    )


def _comparison_arrays(sort_keys: list[Column], cut: CutPoint) -> tuple[Column, Column]:
    return array(*sort_keys[: len(cut)]), array(*map(lit, cut))


def _value_at(sketch: Row, rank: int) -> float:
    """Return the sketch value nearest to a zero-based global rank."""
    step = round((rank - sketch.below + 0.5) / sketch.tied * _STEPS)
    return sketch.steps[min(max(step, 0), _STEPS)]


def _quantile(sketch: Row, part: int, parts: int) -> float:
    rank, remainder = divmod(part * (sketch.tied - 1), parts)
    lower = _value_at(sketch, rank)
    upper = _value_at(sketch, rank + 1)
    return lower + (upper - lower) * remainder / parts


def _as_doubles(key: Column) -> list[Column]:
    """Split an integer into two order-preserving doubles, since a double holds only 53 bits."""
    rounded = key.cast("double")
    remainder = (key - rounded.cast("bigint")).cast("double")
    return [coalesce(rounded, lit(float("-inf"))), coalesce(remainder, lit(0.0))]
