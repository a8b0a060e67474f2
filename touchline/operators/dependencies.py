"""Discovering the minimal functional dependencies and the candidate keys of a table, exactly.

Trying every set of columns would take exponentially many aggregations. Instead, the smallest
determinants that nothing has refuted yet are tested together in one. Each group of rows reports the
columns in which it is constant, and so refutes, for all other columns, every subset of those. That
repeats until no new determinant turns up. A few rows are searched first, only because their
counterexamples are cheap; whatever holds there is then tested on the whole table.

Sets of columns are bit masks, and only distinct masks leave the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, xxhash64

from touchline.operators.tasks import repartition_by_row_count, with_salt
from touchline.scratch import ScratchTable

INITIAL_SAMPLE_ROWS = 5_000
MAX_COLUMNS = 20

# In sizing the tasks, so many columns of a group count as one row.
_COLUMNS_PER_ROW = 4


@dataclass(frozen=True)
class FunctionalDependency:
    """``determinant`` fixes ``dependent``, and no part of it does."""

    determinant: tuple[str, ...]
    dependent: str
    is_key: bool
    breaks_3nf: bool


def find_minimal_dependencies(
    table: DataFrame, first_rows: int = INITIAL_SAMPLE_ROWS
) -> list[FunctionalDependency]:
    """All of them; none if there are fewer than two different rows. Null is a value like others."""
    names, width = table.columns, len(table.columns)
    if width > MAX_COLUMNS:
        raise ValueError(
            f"A table of over {MAX_COLUMNS} columns can have too many dependencies."
        )
    everything, constant_sets = (1 << width) - 1, set()
    stored = ScratchTable(table.toDF(*(f"c{place}" for place in range(width))))
    with stored as rows:
        if stored.count > first_rows:
            with ScratchTable(rows.limit(first_rows)) as few:
                constant_sets = _discover_agree_sets(few, first_rows, constant_sets)
        constant_sets = _discover_agree_sets(rows, stored.count, constant_sets) - {
            everything
        }
    if not constant_sets:
        return []

    keys = _find_minimal_uncovered_subsets(constant_sets, everything)
    return [
        FunctionalDependency(
            tuple(
                sorted(name for place, name in enumerate(names) if mask >> place & 1)
            ),
            names[dependent],
            is_key=mask in keys,
            breaks_3nf=mask not in keys
            and not any(key >> dependent & 1 for key in keys),
        )
        for dependent in range(width)
        for mask in sorted(_find_minimal_determinants(constant_sets, dependent, width))
    ]


def _discover_agree_sets(rows: DataFrame, count: int, known: set[int]) -> set[int]:
    width, tested = len(rows.columns), set()
    while (
        untested := set().union(
            *(_find_minimal_determinants(known, c, width) for c in range(width))
        )
        - tested
    ):
        known = known | _compute_agree_sets(rows, count, sorted(untested))
        tested |= untested
    return known


def _find_minimal_determinants(
    constant_sets: set[int], dependent: int, width: int
) -> set[int]:
    refuting = {mask for mask in constant_sets if not mask >> dependent & 1}
    return _find_minimal_uncovered_subsets(
        refuting, (1 << width) - 1 - (1 << dependent)
    )


def _find_minimal_uncovered_subsets(masks: set[int], allowed: int) -> set[int]:
    """The minimal subsets of ``allowed`` that lie within none of ``masks``."""
    smallest = {0}
    for mask in sorted(masks, key=int.bit_count, reverse=True):
        outside = [
            1 << bit
            for bit in range(allowed.bit_length())
            if (allowed & ~mask) >> bit & 1
        ]
        intact = {one for one in smallest if one & ~mask}
        grown = {one | bit for one in smallest - intact for bit in outside}
        smallest = intact | {
            one for one in grown if all(other & ~one for other in intact)
        }
    return smallest


def _compute_agree_sets(
    rows: DataFrame, count: int, determinants: list[int]
) -> set[int]:
    """Group by each determinant, and return the sets of columns in which some group is constant.

    A determinant can have a group per row, or one group of all rows. So the groups are formed in
    bounded parts of the table first, and then merged in as many tasks.
    """
    places = range(len(rows.columns))
    work = count * len(determinants) * len(places) // _COLUMNS_PER_ROW
    shown = {f"k{i}": expr(f"if(mask & {1 << i} != 0, c{i}, NULL)") for i in places}
    # Hashes have a fixed width, which keeps this a hash aggregation for text columns too.
    ends = (
        expr(f"{end}(xxhash64(c{i})) AS {end}{i}")
        for i in places
        for end in ("min", "max")
    )
    parts = (
        with_salt(rows, work, *rows.columns)
        .withColumn("mask", explode(lit(determinants)))
        .withColumns(shown)
        .groupBy("salt", "mask", *shown)
        .agg(*ends)
        .withColumn("group", xxhash64("mask", *shown))
    )
    groups = repartition_by_row_count(parts.drop("salt"), work, "group").groupBy(
        "group", "mask", *shown
    )
    constant = " + ".join(f"if(min(min{i}) = max(max{i}), {1 << i}, 0)" for i in places)
    masks = groups.agg(expr(constant).alias("constant")).select("constant").distinct()
    return {row.constant for row in masks.collect()}
