"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features (`toxicity_features`) are the densities of learned lexicon terms and known insults, their
proximity to second-person pronouns, and the rates of uppercase, punctuation and obfuscated spellings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_distinct,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fundloom.llm.arrays import split_batches
from fundloom.llm.columns import columns_except
from fundloom.llm.examples import MAX_EXAMPLES, build_training_examples
from fundloom.llm.staging import materialize
from fundloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_features,
    learn_lexicon,
)
from fundloom.sources.scratch import ScratchDir

TREES = 20
DEPTH = 3
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityClassifier:
    """The toxic class prior and, if there was enough training data, the fitted model components."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `score` column with the probability that each `text` is toxic.

        Scores depend only on the text, so IDs may be null or duplicated. Null text is treated as empty
        and has no toxic features. Texts are never truncated. Empty input produces empty output.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.toxic_share))
        row = struct(*columns_except(docs, "score")).alias("row")
        featurized = docs.select(
            row, _build_feature_vector(self.lexicon, own_label=lit(None))
        )
        return self.calibration.transform(self.trees.transform(featurized)).select(
            "row.*", "score"
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = TREES,
) -> ToxicityClassifier:
    """Train on at most `max_examples` rows of `labels` (`doc_id`, `label`), where 1 is toxic and 0 is not.

    The lexicon is learned from all examples, each of which then gets leave-one-out features. The trees
    are fitted on 75% of the examples and calibrated on the rest. Null labels and IDs are ignored, and
    examples are deduplicated. Unless both splits contain both classes, every score falls back to the
    fraction of toxic examples, or 0 if there are none.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples = build_training_examples(
            docs, labels, max_examples, scratch
        ).withColumn("text", make_valid_utf8("text"))
        n_split_label_pairs, toxic_share = examples.agg(
            count_distinct("for_calibration", "label"), avg("label")
        ).first()
        if n_split_label_pairs < 4:
            return ToxicityClassifier(toxic_share or 0.0)
        lexicon = learn_lexicon(examples)
        features = _build_feature_vector(lexicon, own_label=col("label"))
        sort_key = xxhash64("text").alias("draw")
        featurized = materialize(
            examples.select(features, "label", "for_calibration", sort_key), scratch
        )

        # The sample is bounded, so use one sorted partition to make training reproducible on any cluster.
        ordered = featurized.coalesce(1).sortWithinPartitions("draw", "label")
        gbt = GBTClassifier(
            maxIter=n_trees, maxDepth=DEPTH, stepSize=LEARNING_RATE, maxBins=128, seed=0
        )
        gbt_model = gbt.fit(ordered.filter(~col("for_calibration")))
        isotonic = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
        )
        calibration = isotonic.fit(
            gbt_model.transform(ordered.filter("for_calibration"))
        )
    return ToxicityClassifier(toxic_share, lexicon, gbt_model, calibration)


def _build_feature_vector(lexicon: Lexicon, own_label: Column) -> Column:
    @arrow_udf("array<double>")
    def featurize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts, "label": labels})
            for texts, labels in batches
        ):
            values = extract_features(batch["text"], batch["label"], lexicon).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, len(FEATURES)), values
            )

    return array_to_vector(
        featurize(make_valid_utf8("text"), own_label.cast("int"))
    ).alias("features")
