"""URL filtering with allow/block rules and a learned model, using only Spark expressions.

URLs that match no rule are classified by logistic regression on hashed character n-grams of the host
and path. The model generalizes from a small table of labelled URLs to unlisted sites.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundloom.llm.columns import (
    array_literal,
    let,
    total,
    url_host,
    url_path,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 1 << 15
MAX_EXAMPLES = 100_000
L2_PENALTY = 0.002


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights (one per n-gram hash bucket) and intercept for the log odds of blocking a URL."""

    weights: tuple[float, ...]
    intercept: float

    def block_chance(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = array_literal(self.weights)
        logit = total(
            _ngram_buckets(host, path, len(self.weights)),
            lambda bucket: weights[bucket],
            "double",
        )
        return 1 / (1 + exp(-logit - self.intercept))


def load_seed_examples(spark: SparkSession) -> DataFrame:
    """Load hand-written synthetic examples (`url`, `blocked`) to use until you have your own labelled data.

    Blocked examples cover gambling, drug sales, pornography, spam, tracking, piracy and fraud.
    """
    content = (
        files(__package__)
        .joinpath("starter_urls.txt")
        .read_text(encoding="utf-8")
        .strip()
    )
    lines = spark.range(1, numPartitions=1).select(
        explode(split(lit(content), "\n")).alias("line")
    )
    verdict, url = (split("line", " ")[index] for index in range(2))
    return lines.select(url.alias("url"), (verdict == BLOCK).alias("blocked"))


def train(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, n_buckets: int = NUM_BUCKETS
) -> UrlModel:
    """Fit the model on at most `max_examples` rows (`url`, `blocked`).

    Rows with nulls and duplicate rows are dropped. With only one class, the model always predicts that
    class. With no examples, it allows every URL.
    """
    valid_examples = (
        examples.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    ngrams = (
        _ngram_buckets(url_host(col("url")), url_path(col("url")), n_buckets)
        .cast("array<string>")
        .alias("grams")
    )
    sample = (
        valid_examples.orderBy(xxhash64("url"), "url", "label")
        .limit(max_examples)
        .select(ngrams, "label")
    )
    labels = {row.label for row in sample.select("label").distinct().collect()}
    if len(labels) < 2:
        return UrlModel((0.0,), 1.0 if 1 in labels else -1.0)

    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=n_buckets
    ).fit(sample)
    lr_model = LogisticRegression(
        regParam=L2_PENALTY, standardization=False, maxIter=25
    ).fit(vectorizer.transform(sample))
    weights = dict(
        zip(
            map(int, vectorizer.vocabulary),
            lr_model.coefficients.toArray().round(4).tolist(),
            strict=True,
        )
    )
    return UrlModel(
        tuple(weights.get(bucket, 0.0) for bucket in range(n_buckets)),
        round(lr_model.intercept, 4),
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Classify each `url`, adding or overwriting `host`, `path`, `rule`, `block_chance` and `verdict`.

    `rules` maps a host and path prefix, such as `example.net/en/`, to "allow" or "block". A rule
    matches its host and all subdomains. The longest match takes precedence, with ties broken by the
    longer host. If none matches, `rule` is null and the URL is blocked when `block_chance` exceeds 0.5.

    A null URL or one without `://` has an empty host and path and is classified by the model. URLs are
    never truncated. Each result depends only on the row's URL. Empty input produces empty output.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")

    def match_rule(host: Column, path: Column) -> Column:
        rule_match = when(
            lit(False), lit(None).cast("struct<rule: string, verdict: string>")
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule), len(rule.partition("/")[0])),
            reverse=True,
        ):
            domain, slash, path_prefix = rule.partition("/")
            is_match = concat(lit("."), host).endswith(
                f".{domain.lower()}"
            ) & path.startswith(slash + path_prefix)
            rule_match = rule_match.when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        return rule_match

    def evaluate_url(url: Column) -> Column:
        rule_match = match_rule(url.host, url.path)
        probability = model.block_chance(url.host, url.path)
        return (
            url.withField("rule", rule_match.rule)
            .withField("block_chance", probability)
            .withField("verdict", rule_match.verdict)
        )

    def resolve_verdict(result: Column) -> Column:
        model_verdict = when(result.block_chance > 0.5, BLOCK).otherwise(ALLOW)
        return result.withField("verdict", coalesce(result.verdict, model_verdict))

    url_parts = struct(
        url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    return with_struct_fields(pages, let(let(url_parts, evaluate_url), resolve_verdict))


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return distinct n-gram hash buckets, normalizing separators so words hash the same in host and path."""
    normalized = regexp_replace(
        lower(concat(lit("."), host, path, lit("."))), r"[-_./+]+", "."
    )
    ngrams = concat(
        *(
            regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{length}}}))"))
            for length in NGRAM_LENGTHS
        )
    )
    return array_distinct(
        transform(ngrams, lambda ngram: pmod(xxhash64(ngram), lit(n_buckets)))
    )
