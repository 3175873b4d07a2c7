"""Sample a bounded set of labelled documents for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from fundloom.llm.staging import materialize
from fundloom.sources.scratch import ScratchDir

MAX_EXAMPLES = 20_000


def sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` rows (`doc_id`, `label`) by id hash, keeping only ids present in `docs`.

    Labels other than 0 and 1 are ignored. An id with both labels resolves to 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    return doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)


def build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, scratch: ScratchDir
) -> DataFrame:
    """Return distinct (`text`, `label`) rows for the sampled labels, with about 25% flagged `for_calibration`."""
    sampled_labels = broadcast(sample_labels(docs, labels, max_examples))
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = texts.select("text", "label").distinct()
    return materialize(
        examples.withColumn("for_calibration", pmod(xxhash64("text"), lit(4)) == 0),
        scratch,
    )
