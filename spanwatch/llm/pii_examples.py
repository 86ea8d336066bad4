"""Synthetic training examples for the PII classifier, for corpora without annotated spans.

Each example embeds a generated value, either PII or a hard negative, in text sampled from the
corpus, optionally preceded by a context keyword.
"""

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from spanwatch.llm.columns import uniform
from spanwatch.llm.pii_candidates import CONTEXT_KEYWORDS

DEFAULT_EXAMPLE_COUNT = 6000
_CONTEXT_COUNT = 300
# Template placeholders: # is any digit, % a digit from 1 to 9, ? a letter and ^ a hex digit.
_PLACEHOLDER_CHARS = {
    "#": digits,
    "%": digits[1:],
    "?": ascii_lowercase,
    "^": digits + "abcdef",
}
_PII_TEMPLATES = {
    "email": [
        "?????.##@????.com",
        "?????? [at] ????? [dot] org",
        "????(at)??????.de",
        "?????_?? @ ????.net",
        "???## {at} ????? dot com",
        "???.????? (at) ???.co.uk",
    ],
    "ip": [
        "%#.1##.%#.%",
        "2001:^^^:^^^^::^^^^",
        "2^^^:^^^^:^^^^:^^^:^^:^^^^:^^^^:^^^^",
        "fe80::^^^^:^^^",
    ],
    "card": [
        "4###############",
        "4### #### #### ####",
        "51##-####-####-####",
        "55##############",
        "4###.####.####.####",
        "37## ###### #####",
        "6011 #### #### ####",
    ],
    "phone": [
        "+1 (%##) ###-####",
        "+%# %# #### ####",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%## #######",
        "0%#/#######",
        "(0%#) #### ####",
    ],
}
# Templates that count as PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {"phone": ["%#########", "%## ### ####", "%## ### ###"]}
_NON_PII_TEMPLATES = [
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/1#/20##",
    "19##-20##",
    "1#:3#:0#",
    "20##-0%-2# 1#:4#:1#",
    "%.#",
    "%.#.##",
    "%#.#.%###.%###",
    "%##.9##.7##.8##",
    "%#",
    "%###",
    "%#####",
    "%#######",
    "% ### ###",
    "%#.######",
    "%###.##",
    "978-#-###-#####-#",
    "978##########",
    "17###########",
    "%# %# %# %#",
    "9###############",
    "1### #### #### ####",
    "%#####################",
    "(19##) %#-%##",
    "%#-%#",
    "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
    "%###-%###",
    "??4###############?",
    "???=0#########^^^^?",
    "???::???",
    "????? @ %.##",
    "%# @ %#.#",
]


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate `num_examples` rows of `key`, `text` and `spans` (array of `kind`, `start`, `end`)."""
    text_prefix = regexp_extract("text", r"^[\p{L} ,.]{20,60} ", 0).alias("opening")
    sample = (
        docs.select(text_prefix)
        .filter("opening != ''")
        .orderBy(uniform("opening"), "opening")
    )
    contexts = ["", *[row.opening for row in sample.limit(_CONTEXT_COUNT).collect()]]

    def sample_element(choices: Column, salt: str, *seeds: Column) -> Column:
        return choices[
            floor(uniform("id", lit(salt), *seeds) * size(choices)).cast("int")
        ]

    def sample_string(choices: list[str], salt: str, *seeds: Column) -> Column:
        return sample_element(split(lit("\t".join(choices)), "\t"), salt, *seeds)

    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = [
            when(char == p, sample_string(list(chars), "fill", position))
            for p, chars in _PLACEHOLDER_CHARS.items()
        ]
        return coalesce(*replacements, char)

    # Each case is a kind (empty for non-PII), the keywords that may precede the value, and a template.
    cases = [
        (kind, [*CONTEXT_KEYWORDS[kind], *[""] * 7], t)
        for kind, templates in _PII_TEMPLATES.items()
        for t in templates
    ]
    cases += [
        (kind, CONTEXT_KEYWORDS[kind], t)
        for kind, templates in _AMBIGUOUS_TEMPLATES.items()
        for t in templates
    ]
    cases += [
        ("", [*CONTEXT_KEYWORDS["other"], *[""] * 20], t)
        for t in _NON_PII_TEMPLATES + _AMBIGUOUS_TEMPLATES["phone"]
    ]
    cases += [
        ("", CONTEXT_KEYWORDS["other"], t) for t in ("4###############", "%##-###-####")
    ]
    encoded_cases = [
        f"{kind}|{','.join(keywords)}|{template}" for kind, keywords, template in cases
    ]
    case = split(sample_string(encoded_cases, "case"), r"\|")
    keyword = nullif(sample_element(split(col("case")[1], ","), "cue"), lit(""))
    keyword_prefix = concat(
        keyword, sample_string([" ", ": ", " is ", " no. "], "link")
    )
    terminator = sample_string([" ", ". ", ", ", "\n"], "end")
    parts = (
        docs.sparkSession.range(num_examples, numPartitions=4)
        .withColumn("case", case)
        .select(
            col("id").alias("key"),
            col("case")[0].alias("kind"),
            concat_ws("", sample_string(contexts, "before"), keyword_prefix).alias(
                "before"
            ),
            array_join(
                transform(split(col("case")[2], ""), fill_placeholder), ""
            ).alias("value"),
            concat(terminator, sample_string(contexts, "after")).alias("after"),
        )
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        "key",
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda s: s["kind"] != "").alias("spans"),
    )
