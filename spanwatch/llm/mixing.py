"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Each source is first repeated for as many full epochs as its target allows. The remainder is filled
by Efraimidis-Spirakis sampling: each document draws an exponential key divided by its quality
weight, and documents are selected in key order while they fit the word budget. Any remaining gap
is topped up with the unselected document closest to it in size.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    nanvl,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spanwatch.llm.columns import document_key, bind_once, uniform, join_results, words
from spanwatch.operators.joins import lookup_join
from spanwatch.operators.ordered import with_running_totals
from spanwatch.session import materialize, create_local_df

MAX_EPOCHS = 3
_BUDGET_SCHEMA = (
    "origin string, source_size long, target double, epochs long, rest double"
)


def lexical_diversity(tokens: Column) -> Column:
    """Return a nearly length-independent quality weight (at most 1) that penalizes repetition."""
    return F.pow(
        try_divide(log1p(F.size(array_distinct(tokens))), log1p(F.size(tokens))), 2
    )


def allocate_source_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget: float | Fraction,
    max_epochs: int = MAX_EPOCHS,
) -> dict[str | None, Fraction]:
    """Allocate `budget` by weight, capping sources at `max_epochs` and redistributing the excess."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(shares.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        cap = Fraction(max_epochs * sizes[source])
        targets[source] = min(remaining_budget * shares[source] / remaining_weight, cap)
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    quality: Column | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `copies` and `taken`; all but `copies` are word counts.

    The mix has `share` times as many words as `docs`, and `weights` must cover every `source`,
    including null. Documents are never split, so a source misses its target by at most half a
    document. `quality` defaults to `lexical_diversity`; documents with null or non-positive quality
    are sampled last. Null and empty texts have size 0 and are never selected. Duplicate rows are
    all counted and are sampled together; ties are broken by id. Existing columns with the output
    names are overwritten.
    """
    key = struct(
        document_key().alias("document"),
        _source_join_key(col("source")).alias("origin"),
    )

    def compute_stats(tokens: Column) -> Column:
        weight = (
            lexical_diversity(tokens) if quality is None else quality.cast("double")
        )
        return struct(F.size(tokens).cast("long").alias("size"), weight.alias("weight"))

    doc_stats = materialize(
        docs.select(
            key.alias("key"),
            "source",
            inline(array(bind_once(words("text"), compute_stats))),
        )
        .groupBy("key", "source", "size")
        .agg(F.sum("size").alias("words"), F.max("weight").alias("weight"))
    )
    weight = when(nanvl("weight", lit(0.0)) > 0, col("weight"))
    sampling_key = -log(uniform(lit(seed), "key")) / weight
    candidates = doc_stats.select(
        "key", "key.origin", "size", "words", sampling_key.alias("draw")
    )
    ranked = with_running_totals(
        candidates, ["origin"], [asc_nulls_last("draw"), "key"], {"words": F.sum}
    )

    budgets = _compute_source_budgets(doc_stats, weights, share, max_epochs)
    fits_budget = zeroifnull("words_before") + col("words") <= col("rest")
    budgeted = materialize(
        lookup_join(ranked, budgets, ["origin"], ["key"]).withColumn(
            "fits", fits_budget
        )
    )
    is_sampled = col("fits") | col("key").eqNullSafe(col("filler"))
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    plan = lookup_join(
        budgeted, _select_top_up_documents(budgeted), ["origin"], ["key"], "left"
    ).withColumns({"copies": copies, "taken": copies * col("size")})
    output_cols = ["size", "source_size", "target", "copies", "taken"]
    return join_results(
        docs,
        plan.select("key", *output_cols),
        lambda result: struct(*[result[name].alias(name) for name in output_cols]),
        key,
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a one-based `epoch` column."""
    epoch = explode(sequence(lit(1), col("copies")))
    return plan.filter("copies > 0").withColumn("epoch", epoch)


def _source_join_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), source), lit(""))


def _select_top_up_documents(budgeted: DataFrame) -> DataFrame:
    """Return the key of the document that most reduces each source's remaining gap, if any."""
    sampled_words = F.sum(when(col("fits"), col("words")).otherwise(0))
    gaps = budgeted.groupBy("origin").agg((F.max("rest") - sampled_words).alias("gap"))
    abs_error = F.abs(col("words") - col("gap"))
    return (
        lookup_join(budgeted.filter("NOT fits"), gaps, ["origin"], ["key"])
        .filter(abs_error < col("gap"))
        .groupBy("origin")
        .agg(
            min_by("key", struct(abs_error, isnull("draw"), "draw", "key")).alias(
                "filler"
            )
        )
    )


def _compute_source_budgets(
    doc_stats: DataFrame,
    weights: Mapping[str | None, float],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Return each source's size, target, number of full epochs and remaining word budget."""
    # Collecting len(weights) + 1 rows is enough to detect a source with no weight.
    sizes = dict(doc_stats.groupBy("source").agg(F.sum("words")).take(len(weights) + 1))
    if unknown := sizes.keys() - weights.keys():
        raise ValueError(f"No weight is given for the sources {unknown}")
    targets = allocate_source_targets(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_epochs
    )
    rows = []
    for source, size in sizes.items():
        epochs, remainder = divmod(targets[source], size or 1)
        rows.append((source, size, float(targets[source]), epochs, float(remainder)))
    budgets = create_local_df(
        doc_stats.sparkSession, rows, StructType.fromDDL(_BUDGET_SCHEMA)
    )
    return budgets.withColumn("origin", _source_join_key(col("origin")))
