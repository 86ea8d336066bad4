"""Test word deobfuscation and toxicity detection on both plain and obfuscated text.

The insults and their obfuscated forms are synthetic test data.
"""

import itertools
from collections import Counter

import pyarrow as pa
import pytest

from spanwatch.llm import deobfuscation, queries, toxicity
from tests.llm import corpus
from tests.llm.corpus import documents, create_df, prose

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(i, 30)} {'' if i % 3 else INSULTS[i % 5]} {prose(-i, 9)}"
        for i in range(600)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(600)] + [
        (0, 1),
        (None, 1),
        (601, None),
        (600, 0),
    ]
    docs = corpus.with_clashing_columns(
        documents(spark, corpus.with_edge_case_rows(texts)), "toxic"
    )
    return toxicity.train_toxicity(docs, create_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("you 1d10t!", "you idiot!"),
        ("10$3r", "loser"),
        ("W0RTHLE$$", "worthless"),
        ("so s t u p i d, really", "so stupid, really"),
        ("i.d.i.o.t", "idiot"),
        ("stu.pid", "stupid"),
        ("an id-iot.", "an idiot."),
        ("st_up_id", "stupid"),
        ("worth**less", "worthless"),
        ("looooser fooooool", "loser fool"),
        ("5 t u p 1 d", "stupid"),
        ("Plain words stay, 1984 too", "Plain words stay, 1984 too"),
    ],
)
def test_restores_obfuscated_words(model, disguised, restored):
    words = model.decoder.restore(pa.array(["a b", disguised, None]))
    actual = words.vocabulary.take(words.ids[words.offsets[1] : words.offsets[2]])
    assert " ".join(actual.to_pylist()) == restored


@pytest.mark.parametrize(
    "stretch", ["1d1.0t", "k4l0m1", "s-a-v-3-1", "o$$$t", "m i r e n 7 u"]
)
def test_viterbi_finds_highest_scoring_path(model, stretch):
    def score_path(path) -> float:
        candidates, costs = zip(*path)
        return sum(costs) + model.decoder.log_probability("".join(candidates))

    best_path = max(
        itertools.product(*deobfuscation.build_lattice(stretch)), key=score_path
    )
    assert model.decoder.decode(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_detects_obfuscated_insults_regardless_of_text_length(spark, model):
    toxic_texts = ["1d10t", f"{prose(1, 200_000)} l o s e r", f"{prose(700)} Stuuupid!"]
    toxic_texts.append("a " * 20_000 + "f00l")
    rows = corpus.with_edge_case_rows(
        [*toxic_texts, prose(1, 200_000), *map(prose, range(800, 830))]
    )
    docs = corpus.with_clashing_columns(documents(spark, rows), "score")

    scored = toxicity.score_toxicity(docs, model, with_text=True).collect()

    corpus.assert_columns_passed_through(scored)
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    assert all(
        0 < row.score < 1 and (row.score >= 0.5) == (row.text in toxic_texts)
        for row in scored
    )
    assert {row.restored_text for row in scored if row.text in (None, "1d10t")} == {
        "",
        "idiot",
    }


def test_detects_insults_with_embedded_separators(spark, model):
    words = ["stu.pid", "id-iot", "st_up_id", "kalo-miren", "veldor.tusa"]
    docs = documents(spark, enumerate(f"{prose(900, 30)} {word}" for word in words))
    scored = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in scored] == [True, True, True, False, False]


def test_preserves_rare_script_counts_in_large_ngram_vocabulary(spark):
    latin_text = " ".join(
        map("".join, itertools.product("abcdefghijklmnopqr", repeat=4))
    )
    texts = [latin_text, latin_text, "дурак"]

    ngram_counts = deobfuscation.count_char_ngrams(documents(spark, enumerate(texts)))

    padded = [f"   {word} " for text in texts for word in text.split()]
    expected = Counter(word[i : i + 4] for word in padded for i in range(len(word) - 3))
    assert len(ngram_counts) == len(expected) > 100_000
    assert ngram_counts == expected
    assert deobfuscation.Decoder(ngram_counts).decode("ду.рак") == "дурак"


def test_handles_single_class_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "x4y"), (2, "b")])
    empty_df = documents(spark, [])
    single_class_model = toxicity.train_toxicity(
        docs, create_df(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert toxicity.score_toxicity(
        docs, single_class_model
    ).first().score == pytest.approx(0.25)
    untrained_model = toxicity.train_toxicity(
        empty_df, create_df(spark, [], LABEL_SCHEMA)
    )
    assert toxicity.score_toxicity(
        docs, untrained_model
    ).first().score == pytest.approx(0.5)
    assert toxicity.score_toxicity(empty_df, untrained_model).collect() == []


def test_f1_score_on_held_out_sample_labels(spark, samples):
    # Some low-quality sample documents are labelled toxic even though no insult remains in the text.
    labels = spark.read.parquet(f"{samples}/sf0.1/labels.parquet").filter("quality = 1")
    scored = queries.score_toxicity(spark, f"{samples}/sf0.1").filter("held_out")
    confusion = Counter(
        scored.join(labels, "doc_id").select("toxic", "predicted").collect()
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.95
    )
