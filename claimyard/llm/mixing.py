"""Resample a corpus to target token shares using iterative proportional fitting (IPF).

Documents are aggregated into cells, one per combination of margin values (e.g. source, language
and topic). Cell token masses are then raked (Deming and Stephan, 1940): scaled to each margin's
targets in turn until all margins converge. A cell's sampling rate is its fitted mass divided by its
observed mass. The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from claimyard.llm.support.columns import get_bound_columns, make_unique_column_name
from claimyard.llm.support.storage import materialise, materialise_with_metric
from claimyard.llm.support.words import WORD_PATTERN
from claimyard.operators.lookup import Lookup

MAX_SINGLE_TASK_CELLS = 100_000

_ITERATIONS_PER_PASS = 5
_RANDOM_BITS = 53

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to ``tokens ** exponent``: 1 keeps the mix, 0 makes it uniform."""

    exponent: float


Target = TemperatureTarget | Mapping[str | None, float]


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, as a proxy when token counts are unavailable."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def assign_keyword_topic(
    text: str | Column, num_topics: int = 8, min_length: int = 8
) -> Column:
    """Assign a coarse topic to unlabelled text by hashing its keyword into ``num_topics`` buckets.

    The keyword is the most frequent word with at least ``min_length`` letters; ties go to the larger
    hash. Texts with the same keyword share a bucket. Returns null if no word is long enough.
    """
    long_words = regexp_extract_all(
        text, lit(rf"(?:^|\s)(\p{{L}}{{{min_length},}}+)"), 1
    )
    hashes = sort_array(transform(long_words, lambda word: xxhash64(lower(word))))

    def make_state(
        previous: Column, run_length: Column, best: Column, longest: Column
    ) -> Column:
        fields = {
            "previous": previous,
            "run": run_length,
            "best": best,
            "longest": longest,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, word_hash: Column) -> Column:
        run_length = when(word_hash == acc["previous"], acc["run"] + 1).otherwise(1)
        best = when(run_length >= acc["longest"], word_hash).otherwise(acc["best"])
        return make_state(
            word_hash, run_length, best, greatest(run_length, acc["longest"])
        )

    null = lit(None).cast("bigint")
    top_hash = aggregate(hashes, make_state(null, lit(0), null, lit(0)), update_state)[
        "best"
    ]
    return concat(lit("topic"), pmod(top_hash, lit(num_topics)))


def _build_cell_key(margins: Mapping[str, Target]) -> Column:
    """Serialise a row's margin values into a single null-safe JSON key."""
    return to_json(array(*(col(name).cast("string") for name in margins)))


def _compute_target_weight(target: Target, value: Column, tokens: Column) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.pow(tokens, target.exponent)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("target weights must not be negative")
    weights = {
        str(name): float(weight) for name, weight in target.items() if name is not None
    }
    weight_map = create_map(*(lit(part) for entry in weights.items() for part in entry))
    matched = try_element_at(weight_map.cast("map<string, double>"), value)
    return coalesce(matched, when(value.isNull(), float(target.get(None, 0))), lit(0.0))


class _Raking:
    """IPF steps over a cell table with ``group_<n>`` and ``target_<n>`` columns for each margin.

    If ``few`` is true, the table is coalesced to one partition so the window functions need no
    shuffle. Otherwise group totals come from an aggregation, and each step is materialised.
    """

    def __init__(self, targets: list[Target], few: bool) -> None:
        self._targets = dict(enumerate(targets))
        self._few = few

    def _with_total(
        self, cells: DataFrame, name: str, value_expr: str, key: str
    ) -> DataFrame:
        """Add column ``name`` with the sum of the SQL expression ``value_expr`` per ``key``."""
        total = F.sum(expr(value_expr))
        if self._few:
            return cells.coalesce(1).withColumn(
                name, total.over(Window.partitionBy(key))
            )
        cells = materialise(cells.drop(name))
        return Lookup(cells.groupBy(key).agg(total.alias(name)), key).attach(cells, key)

    def start(self, cells: DataFrame) -> DataFrame:
        """Add group keys and target shares, and initialise ``mass`` to each cell's token count."""
        values = from_json("cell", "array<string>")
        cells = cells.withColumns(
            {"mass": col("tokens").cast("double"), "corpus": lit(0)}
        )
        for n, target in self._targets.items():
            cells = cells.withColumn(f"group_{n}", to_json(array(values[n])))
            cells = self._with_total(cells, "held", "tokens", f"group_{n}")
            cells = cells.withColumn(
                "weight", _compute_target_weight(target, values[n], col("held"))
            )
            # Prorate each group's weight across its cells so it is counted only once in the total.
            cells = self._with_total(cells, "total", "weight * tokens / held", "corpus")
            share = expr("coalesce(try_divide(weight, total), 0)")
            cells = cells.withColumn(f"target_{n}", share)
        return cells.drop("held", "weight", "total", "corpus")

    def sweep(self, cells: DataFrame) -> DataFrame:
        """Run one IPF iteration over all margins, recording the largest share error in ``gap``."""
        cells = cells.withColumn("gap", lit(0.0))
        for n in self._targets:
            cells = self._with_total(cells, "total", "mass", f"group_{n}").withColumns(
                {
                    "mass": expr(f"if(total > 0, mass * target_{n} / total, 0)"),
                    "gap": expr(f"greatest(gap, abs(total - target_{n}))"),
                }
            )
        return cells


def fit_sampling_rates(
    docs: DataFrame,
    margins: Mapping[str, Target],
    budget: float | None = None,
    *,
    tokens_column: str = "n_tokens",
    tolerance: float = 1e-6,
    max_sweeps: int = 50,
    few_cells: int = MAX_SINGLE_TASK_CELLS,
) -> DataFrame:
    """Fit a sampling ``rate`` for each ``cell`` with ``tokens``; see :func:`with_sampling_rates`."""
    cells, num_cells = materialise_with_metric(
        docs.groupBy(_build_cell_key(margins).alias("cell"))
        .agg(F.sum(greatest(tokens_column, lit(0))).alias("tokens"))
        .filter("tokens > 0"),
        count("*"),
    )
    raking = _Raking(list(margins.values()), few=num_cells <= few_cells)
    cells = raking.start(cells)
    metrics_expr = expr(
        "named_struct('gap', max(gap), 'mass', sum(mass), 'tokens', sum(tokens),"
        " 'densest', max(mass / tokens))"
    )
    for _ in range(0, max(max_sweeps, 1), _ITERATIONS_PER_PASS):
        fitted_df = reduce(
            lambda df, _: raking.sweep(df), range(_ITERATIONS_PER_PASS), cells
        )
        cells, metrics = materialise_with_metric(fitted_df, metrics_expr)
        if not metrics.mass or metrics.gap <= tolerance:
            break
    else:
        log.warning(
            "the targets cannot all be met; a share is still off by %.2g", metrics.gap
        )

    if not metrics.mass:
        scale = 0.0
    elif budget is None:
        scale = 1 / metrics.densest
    else:
        scale = budget * metrics.tokens / metrics.mass
    # Round so that floating-point summation order cannot change which rows are sampled.
    rate = F.round(col("mass") / col("tokens") * scale, 12)
    return cells.select("cell", "tokens", rate.alias("rate"))


def with_sampling_rates(
    docs: DataFrame,
    margins: Mapping[str, Target],
    budget: float | None = None,
    *,
    id_column: str = "doc_id",
    seed: int = 0,
    **fit_options,
) -> DataFrame:
    """Add each row's calibrated sampling ``rate`` and its sampled copy count, ``n_copies``.

    ``margins`` maps columns to targets: a :class:`TemperatureTarget` or relative weights per value.
    Unlisted values get weight 0, and weights of values missing from the data are redistributed.
    ``budget`` is the sample size as a multiple of the corpus token count. Rows with a rate above 1
    are oversampled; without a budget, the sample is the largest possible without oversampling.
    ``fit_options`` are passed to :func:`fit_sampling_rates`. If the targets conflict, the last
    margin takes precedence and a warning is logged.

    Nulls form their own group. Null and negative token counts are treated as 0, and a cell with no
    tokens has rate 0. Each random draw depends only on the id and ``seed``, so reruns are
    deterministic, rows with duplicate or null ids share a draw, and a larger budget yields a
    superset of the smaller sample.
    """
    rates = Lookup(fit_sampling_rates(docs, margins, budget, **fit_options), "cell")
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), id_column), 64 - _RANDOM_BITS)
    packed_df = docs.select(
        struct("*"), _build_cell_key(margins), hash_bits / 2**_RANDOM_BITS
    )
    joined_df = rates.attach(
        packed_df.toDF("row", "cell", "draw"), "cell", rate="rate"
    ).fillna(0.0)
    temp_column = make_unique_column_name(docs, "drawn")
    n_copies = ceil(col("rate") - col("draw")).alias("n_copies")
    df = joined_df.select("row.*", struct("rate", n_copies).alias(temp_column))
    return df.select(
        *get_bound_columns(df, without=(temp_column, "rate", "n_copies")),
        f"{temp_column}.*",
    )


def sample_mix(
    docs: DataFrame,
    margins: Mapping[str, Target],
    budget: float | None = None,
    **options,
) -> DataFrame:
    """Explode :func:`with_sampling_rates` into one row per sampled ``copy``, numbered from 0."""
    sampled_df = with_sampling_rates(docs, margins, budget, **options).filter(
        "n_copies > 0"
    )
    return sampled_df.withColumn("copy", explode(sequence(lit(0), col("n_copies") - 1)))
