"""Dense feature extraction and lexicon learning for the toxicity model."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundloom.llm import arrays
from fundloom.llm.arrays import RaggedArray

# Common English insults, which provide a signal even with few labelled examples.
INSULTS = (
    "asshole bastard bitch creep disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron morons"
    " pathetic scum stupid ugly worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself du dich dir dein deine tu toi vous votre tú tus usted ustedes".split()

# Character substitutions used to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A lexicon term is a whole word or a word prefix with one of these lengths.
STEM_LENGTHS = range(3, 10)
MAX_TERMS = 20_000

# Long texts contain many terms by chance, so an occurrence in n words counts as 100 / (100 + n) of an example,
# capped at one per term and text. Counts are fixed-point thousandths, so sums are exact and order-independent.
TYPICAL_WORDS = 100
EXAMPLE_COUNT_SCALE = 1000

# A term's weight is the toxic fraction of its count, smoothed by adding one non-toxic example.
WEAK, MEDIUM, STRONG = 0.4, 0.5, 0.7
PROXIMITY_WINDOW = 5

FEATURES = (
    "insult_density",
    "weak_density",
    "medium_density",
    "strong_density",
    "top_weight",
    "second_weight",
    "third_weight",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)


class Tokens(NamedTuple):
    """Texts encoded as indices into `distinct` tokens, which `word_of` maps to distinct normalized `words`."""

    texts: RaggedArray
    distinct: pa.Array
    word_of: np.ndarray
    words: pa.Array


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with their counts in toxic examples and in all examples."""

    terms: pa.Array
    toxic: np.ndarray
    examples: np.ndarray

    def weights(self, tokens: Tokens, own_labels: pa.Array) -> np.ndarray:
        """Return the maximum weight among each token's matching terms.

        Training examples use leave-one-out counts to prevent target leakage into the trees.
        """
        text_ids = tokens.texts.owners
        word_ids = tokens.word_of[tokens.texts.values]
        labels = own_labels.fill_null(-1).to_numpy()
        weights = np.zeros(len(word_ids))
        for terms in _extract_terms(tokens.words):
            term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()[word_ids]
            matched = np.flatnonzero(term_ids >= 0)
            pair_text_ids, pair_term_ids, pair_counts, inverse = (
                _count_term_occurrences(
                    text_ids[matched], term_ids[matched], tokens.texts.lengths
                )
            )
            toxic_counts = self.toxic[pair_term_ids] - pair_counts * (
                labels[pair_text_ids] == 1
            )
            toxic_share = toxic_counts / (
                self.examples[pair_term_ids]
                - pair_counts * (labels[pair_text_ids] >= 0)
                + EXAMPLE_COUNT_SCALE
            )
            pair_weights = np.where(
                (toxic_counts > EXAMPLE_COUNT_SCALE) & (toxic_share >= WEAK),
                toxic_share,
                0,
            )
            weights[matched] = np.maximum(weights[matched], pair_weights[inverse])
        return weights


def learn_lexicon(examples: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Select the `max_terms` terms in `examples` (`text`, `label`) that are most predictive of label 1."""
    counts = examples.select("text", "label").mapInArrow(
        _count_terms, "term string, toxic long, examples long"
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples")
    )
    # This also keeps terms that only reach the weight threshold when a non-toxic example is left out.
    candidates = totals.filter(
        (col("toxic") > EXAMPLE_COUNT_SCALE) & (col("toxic") >= WEAK * col("examples"))
    )
    weight = col("toxic") / (col("examples") + EXAMPLE_COUNT_SCALE)
    top_terms = candidates.orderBy(weight.desc(), "term").limit(max_terms).toArrow()
    return Lexicon(
        top_terms["term"].combine_chunks(),
        top_terms["toxic"].to_numpy(),
        top_terms["examples"].to_numpy(),
    )


def extract_features(
    texts: pa.Array, own_labels: pa.Array, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of `FEATURES` per text. `own_labels` is null except for texts used to learn the lexicon."""
    tokens = _tokenize(texts)
    text_ids = tokens.texts.owners
    n_words = tokens.texts.lengths
    word_ids = tokens.word_of[tokens.texts.values]

    def rate(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(n_words, 1)

    def token_rate(token_mask: pa.Array) -> np.ndarray:
        return rate(token_mask.to_numpy(zero_copy_only=False)[tokens.texts.values])

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(tokens.words, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )[word_ids]

    weights = lexicon.weights(tokens, own_labels)
    is_insult = is_in(INSULTS)
    is_second_person = is_in(SECOND_PERSON_PRONOUNS)
    return np.column_stack(
        (
            rate(is_insult),
            *(rate(weights >= threshold) for threshold in (WEAK, MEDIUM, STRONG)),
            _top_weights(text_ids, word_ids, weights, len(texts)),
            rate(is_second_person),
            rate(
                (is_insult | (weights >= MEDIUM))
                & _is_near_flagged_word(is_second_person, text_ids)
            ),
            token_rate(pc.utf8_is_upper(tokens.distinct)),
            token_rate(pc.match_substring_regex(tokens.distinct, "[!?]")),
            token_rate(
                pc.match_substring_regex(tokens.distinct, r"\pL[0-9@$*!#_.]+\pL")
            ),
            np.log1p(n_words),
        )
    )


def _tokenize(texts: pa.Array) -> Tokens:
    token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts.fill_null("")))
    tokens = token_lists.flatten().dictionary_encode()
    normalized = pc.utf8_rtrim(pc.utf8_lower(tokens.dictionary), string.punctuation)
    for leet_char, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, leet_char, letter)
    words = pc.replace_substring_regex(
        normalized, r"[^\pL\pM]+", ""
    ).dictionary_encode()
    token_ids = RaggedArray(tokens.indices.to_numpy(), token_lists.offsets.to_numpy())
    return Tokens(
        token_ids, tokens.dictionary, words.indices.to_numpy(), words.dictionary
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return whole words (marked by a trailing space) and their prefixes (null if the word is too short)."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
        for length in STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(words, "", " "), *stems]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        tokens, labels = _tokenize(batch["text"]), batch["label"].to_numpy()
        text_ids = tokens.texts.owners
        word_ids = tokens.word_of[tokens.texts.values]
        for terms in _extract_terms(tokens.words):
            encoded = terms.dictionary_encode(null_encoding="encode")
            pair_text_ids, pair_term_ids, pair_counts, _ = _count_term_occurrences(
                text_ids, encoded.indices.to_numpy()[word_ids], tokens.texts.lengths
            )
            toxic_counts, total_counts = (
                np.bincount(pair_term_ids, counts).astype(np.int64)
                for counts in (pair_counts * labels[pair_text_ids], pair_counts)
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "examples": total_counts,
                }
            ).drop_null()


def _count_term_occurrences(
    text_ids: np.ndarray, term_ids: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text ID, term ID and length-normalized count of each distinct pair, plus inverse indices."""
    pairs, inverse, occurrences = np.unique(
        text_ids.astype(np.int64) << 32 | term_ids,
        return_inverse=True,
        return_counts=True,
    )
    counts = (
        EXAMPLE_COUNT_SCALE
        * TYPICAL_WORDS
        * occurrences
        // (TYPICAL_WORDS + n_words[pairs >> 32])
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.minimum(counts, EXAMPLE_COUNT_SCALE),
        inverse,
    )


def _top_weights(
    text_ids: np.ndarray, word_ids: np.ndarray, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the three highest weights among each text's distinct words."""
    matched = np.flatnonzero(weights)
    matched = matched[
        np.lexsort((word_ids[matched], -weights[matched], text_ids[matched]))
    ]
    matched = matched[arrays.run_start_mask(text_ids[matched], word_ids[matched])]
    ranks = np.arange(len(matched)) - np.searchsorted(
        text_ids[matched], text_ids[matched]
    )
    top = np.zeros((n_texts, 3))
    top[text_ids[matched[ranks < 3]], ranks[ranks < 3]] = weights[matched[ranks < 3]]
    return top


def _is_near_flagged_word(flags: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of tokens within `PROXIMITY_WINDOW` words of a flagged word in the same text."""
    flagged = np.flatnonzero(flags)[:, None]
    window_indices = np.clip(
        flagged + np.arange(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1),
        0,
        max(len(flags) - 1, 0),
    )
    is_near = np.zeros(len(flags), bool)
    is_near[window_indices[text_ids[window_indices] == text_ids[flagged]]] = True
    return is_near
