"""Deobfuscate words like `1d10t`, `id-iot`, `f o o l` and `looooser` with a noisy channel model.

Each character in a suspicious span may be a literal, a substitute for a similar-looking letter, or
an insertion. These candidates form a lattice, and the Viterbi algorithm finds the most likely
decoding under the channel costs and a character-level language model of the corpus.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwatch.llm.batches import SLICE_BYTES, Words, concat_texts, ranges, slice_texts
from spanwatch.session import distribute_package

# Maps leetspeak digits and symbols to the letters they can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
_SEPARATORS = " .-_*"
# Natural log probabilities of a substitution, an insertion and a literal non-letter in a word.
_SUBSTITUTED = -1.0
_INSERTED = -0.5
_LITERAL = -9.0
_NGRAM_ORDER = 4
_LOOK_ALIKE_PATTERN = r"[0-9@$!|+]"
_OBFUSCATION_PATTERN = "|".join(
    [rf"{_LOOK_ALIKE_PATTERN}\pL", r"\pL[0-9@$]", r"\pL[-._*]+\pL"]
    + [letter * 3 for letter in "abcdefghijklmnopqrstuvwxyzàáâäçèéêíîñóôöúüß"]
)
_SINGLE_CHAR_PATTERN = rf"^(\pL|{_LOOK_ALIKE_PATTERN})[.,;:!?]*$"
_MIN_SPACED_RUN_LENGTH = 3
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


def count_char_ngrams(docs: DataFrame) -> dict[str, int]:
    """Count character 4-grams across all alphabetic words, padding each word with spaces."""
    distribute_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], 2 * SLICE_BYTES):
                yield _count_batch_ngrams(Words.of(batch["text"][chunk]).bare())

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "gram string, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    return dict(zip(*totals.toArrow().to_pydict().values(), strict=True))


class Decoder:
    """Viterbi decoder using a Witten-Bell smoothed model built from `count_char_ngrams` output."""

    def __init__(self, ngram_counts: Mapping[str, int]):
        self._grams = ngram_counts
        self._counts = Counter()
        for ngram, count in ngram_counts.items():
            for start in range(_NGRAM_ORDER):
                self._counts[ngram[start:]] += count
        self._totals, self._kinds = Counter(), Counter()
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._kinds[ngram[:-1]] += 1
        self._advance = lru_cache(maxsize=100_000)(self._advance)
        self.decode = lru_cache(maxsize=100_000)(self.decode)

    def __reduce__(self):
        return Decoder, (self._grams,)

    def restore(self, texts: pa.Array) -> Words:
        """Tokenize the texts, replacing each suspicious span with its most likely decoding."""
        words = Words.of(texts)
        is_suspicious = pc.match_substring_regex(
            pc.utf8_lower(words.vocabulary), _OBFUSCATION_PATTERN
        )
        decoded = [
            self.decode(word)
            for word in words.vocabulary.filter(is_suspicious).to_pylist()
        ]
        dtype = words.vocabulary.type
        vocabulary = pc.replace_with_mask(
            words.vocabulary, is_suspicious, pa.array(decoded, dtype)
        )

        starts, lengths = _find_spaced_runs(words)
        run_positions = ranges(starts, lengths)
        letters = iter(words.vocabulary.take(words.ids[run_positions]).to_pylist())
        runs = [" ".join(next(letters) for _ in range(length)) for length in lengths]
        decoded_runs = Words.of(pa.array([self.decode(run) for run in runs], dtype))
        # Decoding never adds words, so each result fits in the positions of its original run.
        ids = words.ids.copy()
        filled_positions = ranges(starts, decoded_runs.lengths)
        ids[filled_positions] = decoded_runs.ids + len(vocabulary)
        unused_positions = np.setdiff1d(run_positions, filled_positions)
        return Words(
            pa.concat_arrays([vocabulary, decoded_runs.vocabulary]),
            np.delete(ids, unused_positions),
            words.offsets - np.searchsorted(unused_positions, words.offsets),
        )

    def decode(self, span: str) -> str:
        """Return the most likely lowercase decoding, or `span` unchanged if it has no letters."""
        if not _LETTER_PATTERN.search(span):
            return span
        # Maps each state (the last characters decoded) to its best path's (score, backpointer).
        paths = {" " * (_NGRAM_ORDER - 1): (0.0, None)}
        for candidates in [*build_lattice(span.lower()), [(" ", 0.0)]]:
            next_paths = {}
            for state, (score, backpointer) in paths.items():
                for segment, cost in candidates:
                    next_state, log_prob = self._advance(state, segment)
                    if (
                        next_state not in next_paths
                        or score + cost + log_prob > next_paths[next_state][0]
                    ):
                        next_paths[next_state] = (
                            score + cost + log_prob,
                            (backpointer, segment),
                        )
            paths = next_paths
        ((_, backpointer),) = paths.values()
        segments = []
        while backpointer:
            backpointer, segment = backpointer
            segments.append(segment)
        return "".join(reversed(segments[1:]))

    def log_probability(self, text: str) -> float:
        """Return the log probability of `text` under the language model."""
        return self._advance(" " * (_NGRAM_ORDER - 1), text + " ")[1]

    def _advance(self, state: str, segment: str) -> tuple[str, float]:
        """Return the next state and the log probability of `segment`. Non-letters end the word."""
        log_prob = 0.0
        for char in segment:
            if char.isalpha():
                log_prob += math.log(self._probability(state, char))
                state = state[1:] + char
            else:
                log_prob += (
                    math.log(self._probability(state, " ")) if state.strip() else 0
                )
                log_prob += _LITERAL if char in LOOK_ALIKES else 0
                state = " " * (_NGRAM_ORDER - 1)
        return state, log_prob

    def _probability(self, state: str, char: str) -> float:
        prob = 1 / (self._kinds[""] + 100)
        for start in range(len(state), -1, -1):
            if n_types := self._kinds[context := state[start:]]:
                count = self._counts[context + char]
                prob = (count + n_types * prob) / (self._totals[context] + n_types)
        return prob


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel log odds for each position in `span`."""
    body = span.rstrip("!")
    for char, run in groupby(body):
        count = len(list(run))
        if char.isalpha() and count >= 3:
            yield [(char, _INSERTED), (char * 2, _INSERTED), (char * count, 0.0)]
            continue
        candidates = [
            (char, 0.0),
            *((c, _SUBSTITUTED) for c in LOOK_ALIKES.get(char, "")),
        ]
        yield candidates + [("", _INSERTED)] * (char in _SEPARATORS)
        for _ in range(count - 1):
            yield candidates + [("", _INSERTED)] * (char in _SEPARATORS or count >= 3)
    yield [(span[len(body) :], 0.0)]


def _find_spaced_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of runs of single-character words within each text."""
    is_single_char = pc.match_substring_regex(
        words.vocabulary, _SINGLE_CHAR_PATTERN
    ).to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(is_single_char[words.ids])
    run_starts = np.flatnonzero(
        np.diff(positions + words.owners(positions), prepend=-2) > 1
    )
    lengths = np.diff(run_starts, append=len(positions))
    return (
        positions[run_starts[lengths >= _MIN_SPACED_RUN_LENGTH]],
        lengths[lengths >= _MIN_SPACED_RUN_LENGTH],
    )


def _count_batch_ngrams(words: Words) -> pa.RecordBatch:
    counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
    vocabulary = words.vocabulary.filter(is_alpha)
    padding = " " * (_NGRAM_ORDER - 1)
    text = padding + concat_texts(vocabulary, padding) + padding
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    starts = ranges(np.cumsum(sizes + len(padding)) - sizes - len(padding), sizes + 1)
    # Encode each character as its 16-bit dense rank so that an n-gram packs into one uint64.
    ranks = np.cumsum(np.bincount(code_points.view(np.int64)) > 0, dtype=np.uint64)[
        code_points
    ]
    codes = sum(ranks[starts + i] << np.uint64(16 * i) for i in range(_NGRAM_ORDER))
    ngrams = pa.table(
        {
            "code": codes,
            "start": starts,
            "count": np.repeat(counts[is_alpha], sizes + 1),
        }
    )
    by_code = ngrams.group_by("code", use_threads=False)
    totals = by_code.aggregate([("start", "min"), ("count", "sum")])
    ngram_texts = [
        text[start : start + _NGRAM_ORDER]
        for start in totals["start_min"].to_numpy().tolist()
    ]
    return pa.record_batch(
        {
            "gram": pa.array(ngram_texts, pa.string()),
            "count": totals["count_sum"].combine_chunks(),
        }
    )
