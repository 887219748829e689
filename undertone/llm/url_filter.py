"""URL filtering with explicit rules, falling back to logistic regression on hashed character n-grams.

Classification is a single projection of built-in expressions, with no shuffle or Python UDFs.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.sources.scratch import materialize

N_BUCKETS = 2**16
NGRAM_SIZES = (3, 4, 5)
MAX_EXAMPLES = 200_000
# URLs unlike any training example score up to about 0.5 and shouldn't be blocked for that alone.
BLOCK_THRESHOLD = 0.7
_FIELDS = ("host", "path")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Weights per hash bucket for host and path n-grams. Positive weights increase the block probability."""

    intercept: float
    host_weights: Sequence[float]
    path_weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        margin = (
            self.intercept
            + _score_ngrams(host, self.host_weights)
            + _score_ngrams(path, self.path_weights)
        )
        return 1 / (1 + F.exp(-margin))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _ngram_buckets(field: Column) -> Column:
    """Return the distinct hash buckets of a field's n-grams. Boundary markers ensure there is at least one."""
    padded = F.concat(F.lit("^^"), field, F.lit("$"))
    ngrams = F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in NGRAM_SIZES
        )
    )
    return F.array_distinct(
        F.transform(ngrams, lambda ngram: F.pmod(F.hash(ngram), N_BUCKETS))
    )


def _score_ngrams(field: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of the weights and a field's L2-normalized bucket vector."""
    initial = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"))

    def compute_score(weight_array: Column) -> Column:
        def add_weight(acc: Column, bucket: Column) -> Column:
            return F.struct(
                (acc["sum"] + weight_array[bucket]).alias("sum"),
                (acc["n"] + 1).alias("n"),
            )

        return F.aggregate(
            _ngram_buckets(field),
            initial,
            add_weight,
            lambda acc: acc["sum"] / F.sqrt(acc["n"]),
        )

    # Spark constant-folds this JSON at planning time, except over local relations. In that case,
    # binding it to a lambda variable at least avoids parsing it for every n-gram.
    parsed = F.from_json(
        F.lit(json.dumps([weights], separators=",:")), "array<array<double>>"
    )
    return F.transform(parsed, compute_score)[0]


def train_url_model(
    labelled: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    max_examples: int = MAX_EXAMPLES,
    regularization: float = 1e-4,
) -> UrlModel:
    """Fit the model to a small table of URLs, each labelled true (block) or false (allow).

    Rows with a null URL or label are ignored. Examples are deduplicated and sampled by hash down to
    at most ``max_examples``. Host and path features are normalized separately so that a long path
    can't dominate the host. With only one class, the model always predicts that class; with no
    examples, it allows everything.
    """
    url = F.col(url_column)
    label = F.col(label_column).cast("boolean").cast("double")
    examples = materialize(
        labelled.filter(url.isNotNull() & label.isNotNull())
        .select(
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            label.alias("label"),
        )
        .distinct()
        .orderBy(F.xxhash64("host", "path", "label"))
        .limit(max_examples)
        .withColumns(
            {
                field: _ngram_buckets(F.col(field)).cast("array<string>")
                for field in _FIELDS
            }
        )
    )
    block_rate = examples.agg(F.avg("label")).first()[0]
    if block_rate in (None, 0, 1):
        return UrlModel(
            float("inf") if block_rate else float("-inf"),
            [0] * N_BUCKETS,
            [0] * N_BUCKETS,
        )

    stages = [
        *(
            CountVectorizer(inputCol=field, outputCol=f"{field}_counts")
            for field in _FIELDS
        ),
        *(
            Normalizer(inputCol=f"{field}_counts", outputCol=f"{field}_unit")
            for field in _FIELDS
        ),
        VectorAssembler(
            inputCols=[f"{field}_unit" for field in _FIELDS], outputCol="features"
        ),
        LogisticRegression(regParam=regularization, standardization=False, tol=1e-3),
    ]
    fitted = Pipeline(stages=stages).fit(examples).stages
    coefficients = iter(fitted[-1].coefficients.toArray().round(6).tolist())
    weights = []
    for vectorizer in fitted[: len(_FIELDS)]:
        weight_by_bucket = {
            int(bucket): next(coefficients) for bucket in vectorizer.vocabulary
        }
        weights.append([weight_by_bucket.get(bucket, 0) for bucket in range(N_BUCKETS)])
    return UrlModel(fitted[-1].intercept, *weights)


def judge_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = BLOCK_THRESHOLD,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` (allow or block).

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability is at least ``threshold``. A null URL,
    or one without ``://``, is treated as having an empty host and path. All rows are preserved;
    existing columns with the output names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    rule_names = (F.when(rule.fits(host, path), rule.name) for rule in sorted_rules)
    rule_verdicts = (
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    )
    return (
        df.withColumns(
            {"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))}
        )
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )
