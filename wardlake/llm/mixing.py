"""Sampling a corpus to target shares of tokens along several dimensions at once, in built-in functions alone.

Documents are summed into cells, one for each combination of source, language and topic. Iterative
proportional fitting then scales the cells along one dimension after another until all targets
hold together. A cell's rate is capped at what it can give, and the fitting makes up for that in
the others (truncated raking; Deville and Särndal, 1992). Texts are never shuffled while the
cells fit a broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlake.llm.words import WORD_PATTERN
from wardlake.operators.joins import lookup
from wardlake.storage.scratch import materialize

GENERAL_TOPIC = "general"

# A document is about the first of these topics that it has a phrase of.
TOPIC_PHRASES = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "();"),
    "contact": ("@",),
}

# Up to this many cells are fitted without shuffling them. It changes the plan, never the rates.
CELLS_PER_TASK = 100_000

# Keeps the weight of a cell finite when its target is out of reach.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares in proportion to a power of the present ones: 1 keeps them, and 0 makes them equal."""

    exponent: float


# Or a weight for each value, None included. Values that are not named get none of the tokens.
Target = TemperatureTarget | Mapping[str | None, float]


@dataclass(frozen=True)
class Mixture:
    """The targets by dimension, and the tokens to sample as a `fraction` of all.

    No document is expected more than `max_copies` times. Fitting ends when no cell's rate moves by
    `tolerance` in a sweep, or after `max_sweeps`. Where targets contradict each other, the last holds.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {
            "topic": TemperatureTarget(0.9),
            "lang": TemperatureTarget(0.7),
            "source": TemperatureTarget(0.5),
        }
    )
    fraction: float = 0.5
    max_copies: float = 1.0
    tolerance: float = 1e-3
    max_sweeps: int = 30
    seed: int = 0


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))


def classify_topic(
    text: Column, phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    found = [
        when(text.contains(phrase), topic)
        for topic, of_topic in phrases.items()
        for phrase in of_topic
    ]
    return coalesce(*found, lit(GENERAL_TOPIC))


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    *,
    tokens: Column | None = None,
    topic: Column | None = None,
) -> DataFrame:
    """One row for each of `docs`: doc_id, the dimensions, n_tokens, probability, the `copies` drawn, and the `row`.

    `tokens` and `topic` say how to get these from the columns of `docs`: by default, by counting
    the words of `text` and by `TOPIC_PHRASES`. Any other dimension is the column of its name.
    `probability` is the expected number of copies. The draw is a hash of doc_id and the seed, so
    it is repeatable, and rows that repeat an id share their luck. Without an id the text is hashed.

    Null is a value of its dimension like any other. A null or empty text has no tokens, and is drawn
    at the rate of its cell. A value that cannot reach its target gives all it has.
    """
    text = col("text")
    derived = {"topic": classify_topic(text) if topic is None else topic}
    cell = struct(
        *[derived.get(name, col(name)).alias(name) for name in mixture.targets]
    ).alias("cell")
    n_tokens = (
        greatest(word_count(text) if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("n_tokens")
    )
    identity = xxhash64(lit(mixture.seed), "doc_id", when(isnull("doc_id"), text))
    luck = (shiftrightunsigned(identity, 11) / 2**53).alias("luck")
    rows = docs.select("doc_id", cell, n_tokens, luck, struct("*").alias("row"))

    cells = rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    rated = lookup(rows, rake(cells, mixture).select("cell", "probability"), "cell")
    copies = ceil(col("probability") - col("luck")).cast("int").alias("copies")
    return rated.select("doc_id", "cell.*", "n_tokens", "probability", copies, "row")


def resample_documents(
    docs: DataFrame, mixture: Mixture = Mixture(), **derived: Column
) -> DataFrame:
    """The rows that `draw_mixture` draws, each as often as it is drawn, with their columns unchanged."""
    drawn = sample_mixture(docs, mixture, **derived)
    return drawn.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """`cells` (cell: a struct of the dimensions, tokens) with the fitted `probability` of each."""
    cells = materialize(
        cells.withColumn("weight", lit(float(mixture.fraction))), "cells"
    )
    are_few = cells.count() <= CELLS_PER_TASK
    if are_few:
        cells = materialize(cells.coalesce(1), "cells")
    rate = least("weight", lit(float(mixture.max_copies)))
    goals = {
        name: _target_tokens(cells, name, target, mixture.fraction)
        for name, target in mixture.targets.items()
    }
    with_margins = _with_windowed_margins if are_few else _with_joined_margins

    for _ in range(mixture.max_sweeps):
        fitted = cells.withColumn("before", rate)
        for name, goal in goals.items():
            factor = coalesce(try_divide(goal, "reached"), lit(1.0))
            scaled = least(col("weight") * factor, lit(_MAX_WEIGHT)).alias("weight")
            fitted = with_margins(fitted, name, rate * col("tokens")).select(
                "cell", "tokens", "before", scaled
            )
        cells = materialize(fitted, "cells")
        if cells.filter(F.abs(rate - col("before")) >= mixture.tolerance).isEmpty():
            break
    return cells.select("cell", "tokens", rate.alias("probability"))


def _with_joined_margins(cells: DataFrame, dimension: str, drawn: Column) -> DataFrame:
    """Each cell with its `value` of the dimension, and that value's tokens: those `present`, and those `reached`."""
    margins = _compute_margins(cells, dimension, F.sum(drawn).alias("reached"))
    return cells.join(margins, col("cell")[dimension].eqNullSafe(col("value")), "left")


def _with_windowed_margins(
    cells: DataFrame, dimension: str, drawn: Column
) -> DataFrame:
    """The same for at most `CELLS_PER_TASK` cells, whose whole sweep then is one task."""
    margin = Window.partitionBy("value")
    valued = cells.coalesce(1).withColumn("value", col("cell")[dimension])
    return valued.withColumns(
        {"present": F.sum("tokens").over(margin), "reached": F.sum(drawn).over(margin)}
    )


def _compute_margins(cells: DataFrame, dimension: str, *more: Column) -> DataFrame:
    return cells.groupBy(col("cell")[dimension].alias("value")).agg(
        F.sum("tokens").alias("present"), *more
    )


def _target_tokens(
    cells: DataFrame, dimension: str, target: Target, fraction: float
) -> Column:
    """The tokens wanted for a row of `_margins`. Shares are normalized over the values that have tokens."""
    if isinstance(target, TemperatureTarget):
        weight = F.pow("present", lit(target.exponent))
    else:
        named = [
            when(col("value").eqNullSafe(value), float(share))
            for value, share in target.items()
        ]
        weight = coalesce(*named, lit(0.0))
    tokens, weights = (
        _compute_margins(cells, dimension)
        .filter("present > 0")
        .agg(F.sum("present"), F.sum(weight))
        .first()
    )
    return weight * (fraction * tokens / weights if weights else 0.0)
