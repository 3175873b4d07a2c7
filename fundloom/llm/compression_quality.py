"""Compression-based quality classifier: text compresses best with the dictionary of the most similar class.

One Zstandard dictionary is trained on good text and one on bad. A document's *margin* is the number
of extra bytes it needs with the bad dictionary, per byte of text. Platt scaling, fitted on a
held-out calibration set, converts the margin to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from fundloom.llm.examples import MAX_EXAMPLES, build_training_examples
from fundloom.sources.scratch import ScratchDir

# Large enough that boilerplate common to both classes ends up in both dictionaries and does not bias the score.
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

# Compress in snippets, because back-references in a long text would soon point to the text instead of the dictionary.
SNIPPET_BYTES = 256
MAX_SNIPPETS = 8192

# Weight of the prior, in bytes. Margins are smoothed towards the median because very short texts are noisy.
PRIOR_BYTES = 64

# L2 regularization keeps the slope finite when the classes are perfectly separable.
RIDGE = 1e-5


@dataclass(frozen=True)
class CompressionClassifier:
    """A trained model: one dictionary per class, the median margin and the Platt scaling coefficients."""

    bad: bytes
    good: bytes
    typical_margin: float
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the probability that each `text` is good.

        The score depends only on the text, so ids may be null or duplicated. Null and empty texts get
        the median margin, and long texts are not truncated. Empty input returns an empty DataFrame.
        """
        margin = _smoothed_margin(
            _bytes_saved(self.bad, self.good),
            zeroifnull(octet_length("text")),
            self.typical_margin,
        )
        logit = self.slope * margin + self.intercept
        return docs.withColumn("score", 1 / (1 + exp(-logit)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_snippets: int = MAX_SNIPPETS,
) -> CompressionClassifier:
    """Train a classifier on `labels` (`doc_id`, `label`), where 1 is good and 0 is bad.

    Uses at most `max_examples` documents, and at most `max_snippets` snippets per dictionary.
    Null labels and ids are ignored, and examples are deduplicated. If the calibration set is missing
    a class, every score is its smoothed fraction of good examples (0.5 if the set is empty).
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples = build_training_examples(docs, labels, max_examples, scratch)
        train_examples = examples.filter(~col("for_calibration"))
        bad_dict, good_dict = (
            _train_dictionary(
                train_examples.filter(col("label") == label), max_snippets
            )
            for label in (0, 1)
        )
        calibration_cols = (
            _bytes_saved(bad_dict, good_dict).alias("saved"),
            octet_length("text").alias("size"),
            "label",
        )
        calibration = (
            examples.filter("for_calibration").select(*calibration_cols).toArrow()
        )
    sorted_calibration = calibration.sort_by(
        [(name, "ascending") for name in calibration.column_names]
    )
    bytes_saved, sizes, classes = (
        column.to_numpy() for column in sorted_calibration.columns
    )
    median = (
        float(np.median(bytes_saved / np.maximum(sizes, 1)))
        if len(bytes_saved)
        else 0.0
    )
    return CompressionClassifier(
        bad_dict,
        good_dict,
        median,
        *_fit_platt_scaling(_smoothed_margin(bytes_saved, sizes, median), classes)
    )


def _train_dictionary(examples: DataFrame, max_snippets: int) -> bytes:
    texts = examples.select(col("text").cast("binary")).filter(length("text") > 0)
    starts = texts.withColumn(
        "start", explode(sequence(lit(1), length("text"), lit(SNIPPET_BYTES)))
    )
    snippets = starts.select(
        substring("text", col("start"), SNIPPET_BYTES).alias("snippet")
    )
    samples = [
        bytes(row.snippet)
        for row in snippets.orderBy(xxhash64("snippet")).limit(max_snippets).collect()
    ]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 2)
    try:
        return zstandard.train_dictionary(
            size, samples, k=32, d=8, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw content dictionary.
        return b"".join(samples)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstd_dict, write_dict_id=False
    )


def _bytes_saved(bad_dict: bytes, good_dict: bytes) -> Column:
    """Return the total bytes saved by compressing `text` with the good dictionary instead of the bad one."""

    @arrow_udf("long")
    def bytes_saved_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_bad = _build_compressor(bad_dict).compress
        compress_good = _build_compressor(good_dict).compress

        def count_bytes_saved(text: bytes) -> int:
            snippets = (
                text[start : start + SNIPPET_BYTES]
                for start in range(0, len(text), SNIPPET_BYTES)
            )
            return sum(
                len(compress_bad(snippet)) - len(compress_good(snippet))
                for snippet in snippets
            )

        for texts in batches:
            yield pa.array(
                (count_bytes_saved(text.as_py() or b"") for text in texts), pa.int64()
            )

    return bytes_saved_udf(col("text").cast("binary"))


def _smoothed_margin(
    bytes_saved: Column | np.ndarray, size: Column | np.ndarray, prior_margin: float
) -> Column | np.ndarray:
    return (bytes_saved + PRIOR_BYTES * prior_margin) / (size + PRIOR_BYTES)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps and return its slope and intercept."""
    n_good = int(labels.sum())
    n_bad = int((labels == 0).sum())
    if not (n_good and n_bad):
        return 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    features = np.column_stack((margins, np.ones_like(margins)))
    coefs = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + RIDGE * np.eye(2)
        coefs += (
            np.linalg.solve(hessian, features.T @ (labels - probs) - RIDGE * coefs) / 2
        )
    return float(coefs[0]), float(coefs[1])
