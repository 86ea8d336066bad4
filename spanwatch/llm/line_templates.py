"""Remove boilerplate lines, including those that differ only in a date, number or name.

Lines are parsed like log messages, using a fixed-depth parse tree. The first level splits on token
count and the following levels on the leading tokens, with any token containing a digit masked as a
wildcard. Within a leaf, a token with low support at its position is treated as a variable field and
is also masked. The result is the line's template.

Support is measured relative to the line's anchor tokens, those it shares with most of the leaf.
Variable fields are therefore detected however often their values occur in a large corpus, and a
template is found even if it covers only a small part of its leaf. If the template doesn't recur,
the line falls back to a more specific one that masks only non-recurring tokens, and then to an
exact match, which requires fewer documents.

Leaves are not clustered line by line, since that would depend on input order and send a hot leaf to
a single task. Every step is a count with partial aggregation before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spanwatch.llm.columns import (
    document_key,
    bind_once,
    null_to_empty,
    join_results,
    words,
)
from spanwatch.operators.joins import lookup_join
from spanwatch.session import materialize

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for extracting line templates and deciding which ones recur."""

    leading_tokens: int = 2
    min_documents: int = 10
    # Below this fraction of fixed tokens a template is too generic, so the line is matched exactly.
    min_fixed_share: float = 0.5
    # A token with less than this fraction of its line's anchor support is a variable field.
    min_token_share: float = 0.25
    # Long lines don't repeat verbatim by chance, so exact matches need fewer documents.
    # A threshold of two would remove all the text from a pair of near-duplicates.
    min_exact_documents: int = 3
    min_exact_words: int = 3
    min_exact_characters: int = 20


def find_recurring_lines(
    docs: DataFrame, config: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the lines whose `template` occurs in at least `config.min_documents` documents.

    Exact duplicates of a sufficiently long line only need `config.min_exact_documents`.

    Each row has the document `key`, the zero-based `line_no`, the template's `n_documents` and the
    key of the `first` of those documents. Documents with identical text are counted once.
    """
    lines = _parse_lines(docs, config.leading_tokens)
    min_count = min(config.min_documents, config.min_exact_documents)
    frequent_leaves = lines.groupBy("leaf").count().filter(col("count") >= min_count)
    frequent_leaves = frequent_leaves.withColumnRenamed("count", "leaf_lines")
    candidates = materialize(
        lookup_join(lines, frequent_leaves, ["leaf"], ["key", "line_no"])
    )

    templates = _build_candidate_templates(
        candidates.groupBy("leaf", "leaf_lines", "line").agg(
            _distinct_document_count()
        ),
        config,
    )
    occurrences = candidates.select("key", "content", "line_no", "leaf", _line_id())
    hashed_templates = materialize(
        templates.withColumn("template_id", xxhash64("template"))
    )
    line_keys = ["leaf", "line_id"]
    parsed = lookup_join(
        occurrences,
        hashed_templates.select(*line_keys, "template_id"),
        line_keys,
        ["key", "line_no"],
    )
    template_keys = ["leaf", "template_id"]
    doc_counts = (
        parsed.groupBy(*template_keys)
        .agg(_distinct_document_count())
        .filter(col("n_documents") >= min_count)
    )
    most_general = F.min(struct("rank", "template_id", "template", "n_documents"))
    recurring = (
        lookup_join(hashed_templates, doc_counts, template_keys, ["line_id"])
        .filter(col("n_documents") >= col("needed"))
        .groupBy(*line_keys)
        .agg(most_general.alias("widest"))
        .select(*line_keys, "widest.*")
    )
    matches = materialize(
        lookup_join(occurrences, recurring, line_keys, ["key", "line_no"])
    )
    first_docs = matches.groupBy(*template_keys).agg(F.min("key").alias("first"))
    matches = lookup_join(matches, first_docs, template_keys, ["key", "line_no"])
    return matches.select("key", "line_no", "template", "n_documents", "first")


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Add `kept_text` (the text with recurring lines removed), `n_lines` and `n_dropped`.

    With `keep_first`, a template's lines are kept in the document with the smallest id (nulls
    first), so no text is removed from the corpus entirely. Lines are split on line feeds, and those
    without words are always kept. Null text is treated as one empty line. Duplicate rows are
    counted once and get the same result. Existing columns with the output names are overwritten.
    """
    recurring = find_recurring_lines(docs, config)
    if keep_first:
        recurring = recurring.filter(col("key") != col("first"))
    lines_to_drop = recurring.groupBy("key").agg(
        collect_set("line_no").alias("line_nos")
    )

    def build_output(result: Column) -> Column:
        dropped_indices = coalesce(result["line_nos"], array().cast("array<int>"))

        def filter_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), dropped_indices
            )
            return struct(
                array_join(transform(kept_indices, lambda i: lines[i]), "\n").alias(
                    "kept_text"
                ),
                size(lines).cast("long").alias("n_lines"),
                size(dropped_indices).cast("long").alias("n_dropped"),
            )

        return bind_once(split(null_to_empty("text"), "\n"), filter_lines)

    return join_results(docs, lines_to_drop, build_output)


def _distinct_document_count() -> Column:
    return count_distinct("content").alias("n_documents")


def _line_id() -> Column:
    return xxhash64("line").alias("line_id")


def _mask_numeric_tokens(tokens: Column) -> Column:
    return transform(
        tokens, lambda token: when(token.rlike(r"\d"), WILDCARD).otherwise(token)
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return each line that contains a word, along with its parse tree `leaf`."""

    def build_leaf_array(tokens: Column) -> Column:
        path_hash = xxhash64(
            size(tokens), _mask_numeric_tokens(F.slice(tokens, 1, leading_tokens))
        )
        return when(size(tokens) > 0, array(path_hash))

    keyed_docs = docs.select(
        document_key().alias("key"), xxhash64("text").alias("content"), "text"
    )
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = keyed_docs.select("key", "content", exploded_lines)
    return lines.withColumn("leaf", explode(bind_once(words("line"), build_leaf_array)))


def _build_candidate_templates(
    distinct_lines: DataFrame, config: TemplateTree
) -> DataFrame:
    """Return each candidate `template` per `leaf` and `line_id`, with `rank` 0 the most general.

    `needed` is the minimum document count for the template to be considered recurring.
    """
    lines = materialize(distinct_lines.select("*", _line_id()))
    exploded_tokens = posexplode(_mask_numeric_tokens(words("line"))).alias(
        "position", "token"
    )
    fields = (
        lines.filter(col("leaf_lines") >= config.min_documents)
        .select("leaf", "line_id", "n_documents", exploded_tokens)
        .filter(col("token") != WILDCARD)
        .withColumn("field", xxhash64("leaf", "position", "token"))
    )
    frequent_fields = (
        fields.groupBy("field")
        .agg(F.sum("n_documents").alias("support"))
        .filter(col("support") >= config.min_documents)
    )
    support_by_line = (
        lookup_join(fields, frequent_fields, ["field"], ["line_id"])
        .groupBy("leaf", "line_id")
        .agg(sort_array(collect_list(struct("position", "support"))).alias("common"))
    )

    def build_line_candidates(tokens: Column) -> Column:
        min_fixed = greatest(ceil(config.min_fixed_share * size(tokens)), lit(1)).cast(
            "int"
        )
        anchor_support = get(sort_array("common.support", asc=False), min_fixed - 1)

        def build_candidate(template: Column, required_docs: Column) -> Column:
            return struct(
                array_join(template, " ").alias("template"),
                required_docs.alias("needed"),
            )

        def build_masked_candidate(fixed: Column, required_docs: Column) -> Column:
            template = _with_wildcards(tokens, fixed["position"])
            return when(
                array_size(fixed) >= min_fixed, build_candidate(template, required_docs)
            )

        def build_anchor_candidate(fixed: Column) -> Column:
            # Anchor tokens co-occur consistently, whereas frequent words in prose do so by chance.
            min_cooccurrence = config.min_token_share * get(
                sort_array(fixed["support"]), 1
            )
            return build_masked_candidate(
                fixed, greatest(min_cooccurrence, min_documents)
            )

        def filter_by_support(min_support: Column) -> Column:
            return F.filter("common", lambda field: field["support"] >= min_support)

        min_documents = lit(float(config.min_documents))
        is_long = (size(tokens) >= config.min_exact_words) & (
            length(array_join(tokens, " ")) >= config.min_exact_characters
        )
        return array(
            bind_once(
                bind_once(config.min_token_share * anchor_support, filter_by_support),
                build_anchor_candidate,
            ),
            build_masked_candidate(col("common"), min_documents),
            build_candidate(
                tokens, least(min_documents, when(is_long, config.min_exact_documents))
            ),
        )

    exploded_candidates = posexplode(
        bind_once(words("line"), build_line_candidates)
    ).alias("rank", "reading")
    return (
        lines.join(support_by_line, ["leaf", "line_id"], "left")
        .select("leaf", "line_id", exploded_candidates)
        .filter(col("reading").isNotNull())
        .select("leaf", "line_id", "rank", "reading.*")
    )


def _with_wildcards(tokens: Column, fixed_positions: Column) -> Column:
    """Replace all tokens with wildcards except those at `fixed_positions` (sorted ascending)."""

    def prepend_wildcards(position: Column, previous: Column) -> Column:
        return concat(
            repeat(lit(f"{WILDCARD} "), position - previous - 1), tokens[position]
        )

    previous_positions = F.slice(
        array_prepend(fixed_positions, -1), 1, size(fixed_positions)
    )
    trailing = array_repeat(
        lit(WILDCARD), size(tokens) - array_max(fixed_positions) - 1
    )
    return concat(
        zip_with(fixed_positions, previous_positions, prepend_wildcards), trailing
    )
