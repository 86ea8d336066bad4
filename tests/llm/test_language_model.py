"""Test the language model's causality, normalization and training, and its unigram baseline."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from spanwatch.llm import attention, language_model, vocabulary
from spanwatch.llm.spelling import Spelling
from spanwatch.llm.subwords import SubwordTokenizer, read_ranks
from spanwatch.session import write_out
from tests.llm import corpus
from tests.llm.corpus import documents, create_df, split_lowercase_words, prose

END_TOKEN_ID = 199


@pytest.fixture(scope="module")
def network():
    lexicon = attention.Lexicon.of(
        np.arange(END_TOKEN_ID + 1) ** 2, np.arange(END_TOKEN_ID + 1) % 3 == 0
    )
    return attention.Network(
        lexicon, 3 * attention.initialize_weights().astype(np.float64)
    )


def score_tokens(network, token_ids):
    windows, targets, _ = attention.build_windows(
        np.array(token_ids), np.array([len(token_ids)]), END_TOKEN_ID
    )
    class_log_probs = network.log_probabilities(windows, targets).ravel()[
        : len(token_ids) + 1
    ]
    return class_log_probs + network.lexicon.log_shares[[*token_ids, END_TOKEN_ID]]


def train_and_score(
    train_df, docs_df, broadcast_words=vocabulary.BROADCAST_WORDS, **train_options
):
    counts_df = vocabulary.count_words(train_df)
    vocab = vocabulary.fit_vocabulary(counts_df, broadcast_words=broadcast_words)
    encoded_train_df, encoded_docs_df = (
        vocabulary.encode_documents(df, vocab) for df in (train_df, docs_df)
    )
    model = language_model.train_language_model(
        encoded_train_df, vocab.lexicon, **train_options
    )
    return language_model.score_documents(
        docs_df, encoded_docs_df, model, counts_df, vocab
    )


def compute_log_probs(spark, spelling, tokenized_words):
    words_df = create_df(
        spark, enumerate(tokenized_words), "no int, subwords array<int>"
    )
    return np.array(
        [row.log_share for row in sorted(spelling.with_log_share(words_df).collect())]
    )


def test_overlapping_windows_score_each_subword_once():
    lengths = np.array([0, 1, 23, 24, 25, 100])
    token_ids = np.arange(lengths.sum())
    windows, targets, doc_indices = attention.build_windows(
        token_ids, lengths, END_TOKEN_ID
    )
    for doc_index, doc_token_ids in enumerate(
        np.split(token_ids, np.cumsum(lengths)[:-1])
    ):
        rows = zip(windows[doc_indices == doc_index], targets[doc_indices == doc_index])
        assert [i for row, count in rows for i in row[-attention.STRIDE :][:count]] == [
            *doc_token_ids,
            END_TOKEN_ID,
        ]
    assert list(windows[-1][:9]) == list(windows[-2][-9:])


def test_probabilities_sum_to_one_and_are_causal(network):
    prefix = list(range(100, 130))
    probs = [
        math.exp(score_tokens(network, [*prefix, token_id])[30])
        for token_id in range(END_TOKEN_ID + 1)
    ]
    assert sum(probs) == pytest.approx(1)
    scores_a = score_tokens(network, [*prefix, 1, 2])
    scores_b = score_tokens(network, [*prefix, 7, 8, 9])
    assert scores_a[:30] == pytest.approx(scores_b[:30])
    assert score_tokens(network, [198, *prefix[1:]])[2:30] != pytest.approx(
        scores_a[2:30]
    )


def test_gradient_matches_finite_differences(network):
    windows, targets, _ = attention.build_windows(
        np.arange(150, 190), np.array([30, 10]), END_TOKEN_ID
    )
    gradient = network.gradient(windows, targets)

    def compute_loss(weights):
        perturbed_network = attention.Network(network.lexicon, weights)
        return (
            -perturbed_network.log_probabilities(windows, targets).sum() / targets.sum()
        )

    for seed in range(5):
        step = 1e-7 * np.random.default_rng(seed + 1).standard_normal(len(gradient))
        central_difference = (
            compute_loss(network.weights + step) - compute_loss(network.weights - step)
        ) / 2
        assert central_difference == pytest.approx(gradient @ step, rel=1e-4)


def test_tokenization_is_independent_of_other_words_in_batch():
    tokenizer = SubwordTokenizer(read_ranks())
    words = ["harbour", "x ", "", "<|endoftext|>", "😀é", "a" * 1000, "1,5", "\x00"]
    expected = [tokenizer.encode(pa.array([word]))[0].as_py() for word in words]
    for start in (5, 0, 2):
        assert tokenizer.encode(pa.array(words[start:])).to_pylist() == expected[start:]


def test_frequent_and_rare_words_are_encoded_consistently(spark):
    counts_df = vocabulary.count_words(
        documents(spark, [(1, "harbourmasters drawbridges")])
    )
    vocab = vocabulary.fit_vocabulary(counts_df)
    words = ["drawbridges", "😀é", "harbourmasters"]
    docs_df = documents(spark, [(2, " " + "\n".join(words))])

    encoded_df = vocabulary.encode_documents(docs_df, vocab)
    encoded_table, (rare_row,) = (
        encoded_df.toArrow(),
        vocabulary.compute_rare_word_shares(encoded_df, vocab).collect(),
    )

    tokenized_words = SubwordTokenizer(read_ranks()).encode(pa.array(words))
    token_ids, _ = vocabulary.unpack_subwords(encoded_table["subwords"], vocab.lexicon)
    assert token_ids.tolist() == tokenized_words.flatten().to_pylist()
    log_probs = compute_log_probs(spark, vocab.spelling, tokenized_words.to_pylist())
    assert encoded_table["log_shares"][0].as_py() + rare_row.log_share == pytest.approx(
        sum(log_probs)
    )
    assert encoded_table["rare"].to_pylist() == [["😀é"]]


@pytest.mark.parametrize("beginning", [[3], [3, 4], [6], [9, 4]])
def test_within_class_probabilities_sum_to_one_for_any_prefix(
    spark, network, beginning
):
    word_counts = zip([[3, 4, 5], [3, 4, 7], [3, 1], [3, 190], [6]], [9, 1, 2, 1, 5])
    spelling = Spelling.of(
        network.lexicon,
        create_df(spark, word_counts, "subwords array<int>, count long"),
    )

    log_probs = compute_log_probs(
        spark,
        spelling,
        [beginning] + [[*beginning, i] for i in range(END_TOKEN_ID + 1)],
    )

    probs = np.exp(log_probs[1:] - log_probs[0])
    classes = network.lexicon.classes
    assert np.bincount(classes, probs)[classes] == pytest.approx(1)
    assert (probs[5] > 0.8) == (beginning == [3, 4])


def test_rare_and_long_words_contribute_to_subword_probabilities(spark):
    train_words = [*prose(1, 300).split(), "drawbridge" * 5]
    counts_df = vocabulary.count_words(documents(spark, [(1, " ".join(train_words))]))
    vocab = vocabulary.fit_vocabulary(counts_df, broadcast_words=0)
    tokenizer = SubwordTokenizer(read_ranks())
    lexicon = vocab.lexicon
    counts_by_context = defaultdict(Counter)
    for ids in tokenizer.encode(pa.array(train_words)).to_pylist():
        for position in range(1, len(ids)):
            counts_by_context[*ids[:position], lexicon.classes[ids[position]]][
                ids[position]
            ] += 1

    def reference_log_prob(prefix, subword):
        next_counts = counts_by_context[*prefix, lexicon.classes[subword]]
        base_log_prob = lexicon.log_shares[subword]
        discounted = max(next_counts[subword] - 0.75, 0)
        backoff = 0.75 * len(next_counts) * math.exp(base_log_prob)
        return (
            math.log((discounted + backoff) / next_counts.total())
            if next_counts
            else base_log_prob
        )

    tokenized_words = tokenizer.encode(
        pa.array(train_words + prose(2).split())
    ).to_pylist()
    expected = [
        sum(reference_log_prob(ids[:position], i) for position, i in enumerate(ids))
        for ids in tokenized_words
    ]
    assert compute_log_probs(spark, vocab.spelling, tokenized_words) == pytest.approx(
        expected
    )


def test_scores_are_independent_of_broadcast_size(spark):
    rows = corpus.with_edge_case_rows([*map(prose, range(20)), "drawbridge" * 5])
    train_df = documents(spark, rows[3:]).coalesce(1)
    docs_df = documents(spark, rows)

    def compute_scores(broadcast_words):
        scored_df = train_and_score(train_df, docs_df, broadcast_words, warm_up_steps=5)
        return [row.score for row in scored_df.orderBy("doc_id", "text").collect()]

    no_broadcast, partial_broadcast, full_broadcast = map(
        compute_scores, [0, 300, 100_000]
    )
    assert no_broadcast == pytest.approx(
        full_broadcast
    ) and partial_broadcast == pytest.approx(full_broadcast)


def test_each_task_uses_only_one_python_worker(spark, monkeypatch, capsys):
    python_operators = []

    def explain_and_write(df):
        df.explain()
        python_operators.append(
            re.findall(r"MapInArrow|\w+EvalPython", capsys.readouterr().out)
        )
        return write_out(df)

    for module in ("vocabulary", "spelling"):
        monkeypatch.setattr(f"spanwatch.llm.{module}.write_out", explain_and_write)
    docs_df = documents(spark, [(1, "harbourmasters drawbridges")])

    vocab = vocabulary.fit_vocabulary(
        vocabulary.count_words(docs_df), broadcast_words=0
    )
    vocabulary.compute_rare_word_shares(
        vocabulary.encode_documents(docs_df, vocab), vocab
    )

    assert {tuple(operators) for operators in python_operators if operators} == {
        ("MapInArrow",)
    }


def test_subword_scoring_joins_counts_once_without_shuffling_subword_arrays(
    spark, network, capsys
):
    words_df = create_df(
        spark, [([3, 4, 5], 9), ([3, 4, 7], 1)], "subwords array<int>, count long"
    )

    Spelling.of(network.lexicon, words_df).with_log_share(words_df).drop(
        "subwords"
    ).explain("formatted")

    plan = capsys.readouterr().out
    assert len(re.findall(r"hashpartitioning\(fork#", plan)) == 2
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "subwords#" in columns for columns in shuffle_inputs
    )


def test_subword_in_singleton_class_needs_no_counts(spark):
    lexicon = attention.Lexicon(
        np.arange(4), np.array([0, 1, 2, 2]), np.log([1, 1, 0.5, 0.5])
    )
    words_df = create_df(spark, [([0, 1, 1, 2], 3)], "subwords array<int>, count long")

    spelling = Spelling.of(lexicon, words_df)

    assert spelling.forks.count() == 1
    log_probs = compute_log_probs(
        spark, spelling, [[0, 1, 1], [0, 1, 1, 2], [0, 1, 1, 3], [0, 1, 2]]
    )
    assert np.exp(log_probs) == pytest.approx([1, 0.875, 0.125, 0.5])


def sentences(seed: int) -> str:
    """Generate synthetic text in which each sentence's first word determines its last."""
    pairs = [("red", "cat"), ("blue", "dog"), ("green", "fish"), ("black", "bird")]
    return " ".join(
        f"{a} is the {b}" for a, b in random.Random(seed).choices(pairs, k=20)
    )


def test_model_uses_long_range_context_to_beat_unigram_baseline_on_held_out_text(spark):
    train_df = documents(spark, enumerate(map(sentences, range(300))))
    valid_text = sentences(1000)
    corrupted_text = (
        valid_text.replace("cat", "?").replace("dog", "cat").replace("?", "dog")
    )
    held_out_df = documents(spark, [(1, valid_text), (2, corrupted_text)])
    valid_row, corrupted_row = (
        train_and_score(train_df, held_out_df).orderBy("doc_id").collect()
    )
    assert valid_row.score > valid_row.base_score / 3
    assert corrupted_row.score < valid_row.score - 10


@pytest.mark.parametrize("broadcast_words", [0, 300, 100_000])
def test_baseline_matches_reference_unigram_model(spark, broadcast_words):
    rows = corpus.with_edge_case_rows(
        [prose(i).title() for i in range(20)] + [prose(20, 100_000)]
    )
    train_rows = rows[3:20] + rows[22:]
    docs_df = corpus.with_clashing_columns(documents(spark, rows), "score", "n_tokens")

    train_df = documents(spark, train_rows)
    results = train_and_score(
        train_df, docs_df, broadcast_words, warm_up_steps=5
    ).collect()

    corpus.assert_columns_passed_through(results)
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    unigram_counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    for row in results:
        token_counts = [
            unigram_counts[token] for token in [*split_lowercase_words(row.text), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert row.train_tokens == unigram_counts.total() and -math.inf < row.score < 0


def test_encoded_documents_compress_better_than_with_default_codec(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, prose(doc_id, 5000)) for doc_id in range(20)]
    ).coalesce(1)
    vocab = vocabulary.fit_vocabulary(vocabulary.count_words(docs_df))
    encoded_df = vocabulary.encode_documents(docs_df, vocab)
    copy_path = str(tmp_path / "copy")
    encoded_df.write.parquet(copy_path)
    stored_bytes, default_codec_bytes = (
        sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())
        for df in (encoded_df, spark.read.parquet(copy_path))
    )
    assert stored_bytes < 0.85 * default_codec_bytes


def test_empty_training_and_scoring_inputs(spark):
    empty_df = documents(spark, [])
    assert train_and_score(empty_df, empty_df).collect() == []
    (row,) = train_and_score(empty_df, documents(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score < 0
