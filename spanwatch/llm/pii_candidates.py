"""Candidate PII spans and the features used to classify them.

Four strict generators have a validator, and matches that pass it are treated as definite PII. The
loose generators favour recall: their spans overlap, and many are dates, versions or order numbers.
Patterns are possessive and anchored to the start of a run to avoid quadratic backtracking.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from spanwatch.llm.columns import bind_once, extract_matches

PII_KINDS = ["email", "ip", "card", "phone"]
_CONTEXT_CHARS = 32
# Keywords that typically precede each kind of PII; those under "other" precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ["email", "e-mail", "mail", "write to", "contact"],
    "ip": ["ip", "host", "client", "login from", "address"],
    "card": ["card", "visa", "mastercard", "amex", "paid with"],
    "phone": ["phone", "tel", "call", "mobile", "fax"],
    "other": [
        "order",
        "invoice",
        "version",
        "build",
        "isbn",
        "tracking",
        "serial",
        "total",
        "ref",
    ],
}


class CandidateGenerator(NamedTuple):
    """A regex that is only run on texts matching the cheaper prefilter regex `needs`."""

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(extract_matches(value, "[0-9]")), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_ip(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})\.){4}$"
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT_PATTERN = r" ?[\[({](?i:at)[\])}] ?"
_DOT_PATTERN = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_DIGIT, _MAIL_MARK = "[0-9]", r"[@\[({]"
CANDIDATE_GENERATORS = [
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda value: value.isNotNull(),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?+[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        _MAIL_MARK,
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:{_AT_PATTERN}| ?@ ?){_DOMAIN_LABEL}(?:{_DOT_PATTERN}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?<!\w.)[0-9]{3}([ .-]?+)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "card", _DIGIT, r"3(?<!\w.)[0-9]{3}([ .-]?+)[0-9]{6}\1[0-9]{5}(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"[+(0-9](?<![\w+(].)(?<![0-9][.-].)[0-9]{0,5}+"
        r"(?:[ ()./-]{1,2}+[0-9]{2,8}+){1,4}(?!\w|\.[0-9])",
    ),
    CandidateGenerator("phone", _DIGIT, r"[0-9](?<![\w+].)[0-9]{8,11}+(?!\w)"),
]


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Extract PII candidates from `key` and `text` rows; rows sharing a key must share the text.

    Each candidate has `key`, `kind`, `start` and `end` (0-based code point offsets, end exclusive),
    its `generator` index, the matched `value`, the context `before` and `after` it, and `certain`.
    """

    def run_generator(generator_index: int, generator: CandidateGenerator) -> Column:
        def add_context(matches: Column) -> Column:
            def build_candidates(gaps: Column) -> Column:
                return transform(
                    matches,
                    lambda value, i: struct(
                        lit(generator_index).alias("generator"),
                        i.alias("match_no"),
                        value.alias("value"),
                        length(gaps[i]).alias("gap"),
                        right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                        left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                    ),
                )

            return when(
                size(matches) > 0,
                bind_once(split("text", generator.pattern), build_candidates),
            )

        candidates = bind_once(extract_matches("text", generator.pattern), add_context)
        return when(col("text").rlike(generator.needs), candidates)

    candidate_arrays = array(
        *[run_generator(*entry) for entry in enumerate(CANDIDATE_GENERATORS)]
    )
    generator_index = col("generator")
    value = col("value")
    checks = [
        when(generator_index == i, g.check(value))
        for i, g in enumerate(CANDIDATE_GENERATORS)
        if g.check
    ]
    # Regex extraction returns no offsets, so derive them from a running sum of gap and match lengths.
    running_window = Window.partitionBy("key", "generator").orderBy("match_no")
    return (
        texts.filter(col("text").rlike(r"[0-9@\[({:]"))
        .select(
            "key",
            inline(flatten(F.filter(candidate_arrays, lambda arr: arr.isNotNull()))),
        )
        .repartition("key")
        .distinct()
        .withColumn("end", F.sum(col("gap") + length(value)).over(running_window))
        .withColumn("start", col("end") - length(value))
        .withColumn(
            "kind",
            lit([generator.kind for generator in CANDIDATE_GENERATORS])[
                generator_index
            ],
        )
        .withColumn("certain", coalesce(*checks, lit(False)))
        .drop("gap", "match_no")
    )


def features() -> list[Column]:
    """Return numeric feature columns describing a candidate's format and context."""
    value = col("value")
    before = lower("before")
    after = col("after")
    group_lengths = transform(
        extract_matches(value, "[0-9A-Za-z]+"), lambda group: length(group)
    )
    format_features = [
        *[col("kind") == kind for kind in PII_KINDS],
        col("generator"),
        length(value),
        length(_extract_digits(value)),
        size(group_lengths),
        get(group_lengths, 0),
        try_element_at(group_lengths, lit(-1)),
        array_min(group_lengths),
        array_max(group_lengths),
        *[
            regexp_count(value, lit(separator))
            for separator in (" ", "-", r"\.", "::", r"[\[({]")
        ],
        _is_card(value),
        # Number prefixes of the major card issuers.
        value.rlike("^(4|5[1-5]|3[47]|6011)"),
        value.rlike(r"^[+(]?0|^\+"),
        value.rlike(r"^(19|20)\d\d\D|\D(19|20)\d\d$"),
        value.rlike("[^A-Za-z][a-z]{2,3}$"),
    ]
    context_features = [
        *[
            before.rlike(rf"\b({'|'.join(keywords)})\b\W*(\w+\W+)?$")
            for keywords in CONTEXT_KEYWORDS.values()
        ],
        before.rlike(r"\w$"),
        after.rlike(r"^\w"),
        before.rlike("[$€£#=]\\W?$"),
        after.rlike(r"^[ ).:/-]{0,2}\d"),
    ]
    return [
        zeroifnull(feature.cast("double"))
        for feature in format_features + context_features
    ]
