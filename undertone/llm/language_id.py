"""Language identification using a nearest-centroid classifier on TF-IDF character n-gram vectors.

Each language has several centroids to cover its scripts and registers. A text that is much further
from its nearest centroid than training texts of similar length is rejected as an unknown language or
non-linguistic content. Model size depends only on the number of languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.llm.frames import broadcast_if_small, sanitize_utf8, with_struct_fields
from undertone.llm.texts import TextNormalizer, iter_texts, release_memory
from undertone.operators.numbering import number_rows
from undertone.operators.selection import first_per_key
from undertone.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
CENTROIDS_PER_LANGUAGE = 4
TEXTS_PER_LANGUAGE = 1000
# Caps the centroid matrix sent to tasks at 256 MiB.
MAX_CENTROIDS = 1024
_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS
_N_BANDS = 2 * _BUCKET_BITS + 1
_MIN_TEXTS_IN_BAND = 20
_MIN_COSINE = 0.02
_MAX_KMEANS_STEPS = 10
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A nearest-centroid language classifier.

    ``centroids`` has one L2-normalized column for each entry of ``languages``.
    ``min_cosine`` maps each language to its rejection thresholds, indexed by length band.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    min_cosine: dict[str, np.ndarray]


def _ngram_counts(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a normalized text's n-gram hash buckets and their counts. A single space has no n-grams."""
    hashes = [
        (code_points if len(code_points) > 1 else code_points[:0]) * _GOLDEN_RATIO
    ]
    for offset in range(1, MAX_NGRAM_SIZE):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _GOLDEN_RATIO)
    return np.unique(np.concatenate(hashes) >> 32 - _BUCKET_BITS, return_counts=True)


def _tfidf_vector(
    code_points: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and their L2-normalized TF-IDF weights. Sublinear TF scaling dampens repetition."""
    buckets, counts = _ngram_counts(code_points)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.sqrt(weights @ weights)


def train_language_model(
    documents: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    tolerance: float = 0.5,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on rows with a language label and text containing a letter. Other columns are ignored.

    Document frequencies and rejection thresholds are computed from all such rows. Centroids are
    fitted to at most ``texts_per_language`` distinct texts per language, sampled by hash. A text is
    rejected if its cosine similarity is below ``1 - tolerance`` times the 10th percentile for training
    texts of the same predicted language and length band. Empty input yields a model with no languages.
    """
    language = F.col(language_column).cast("string")
    training = documents.select(
        language.alias("language"), sanitize_utf8(text_column).alias("text")
    )
    training = training.filter(F.col("language").isNotNull())
    idf = _inverse_document_frequencies(training)
    clusters = materialize(
        _fit_centroids(
            _sample_texts(training, texts_per_language), idf, centroids_per_language
        )
    )
    if clusters.count() > MAX_CENTROIDS:
        raise ValueError(
            f"a model has at most {MAX_CENTROIDS} centroids; ask for fewer per language"
        )
    centroid_table = clusters.toArrow().sort_by(
        [("language", "ascending"), ("number", "ascending")]
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_BUCKETS)
    )
    languages = centroid_table["language"].to_pylist()
    default_thresholds = {name: np.full(_N_BANDS, _MIN_COSINE) for name in languages}
    model = LanguageModel(
        idf, languages, np.ascontiguousarray(centroids.T), default_thresholds
    )
    return replace(
        model, min_cosine=_compute_rejection_thresholds(training, model, tolerance)
    )


def _inverse_document_frequencies(training: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count document frequencies in one partition. An extra last bucket holds the document count."""
        normalizer = TextNormalizer(keep_digits=False)
        doc_freqs = np.zeros(_N_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                buckets, _ = _ngram_counts(normalizer.code_points(text))
                doc_freqs[buckets] += 1
                doc_freqs[-1] += len(buckets) > 0
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = training.select("text").mapInArrow(
        count_doc_freqs, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    smoothed = np.ones(_N_BUCKETS + 1)
    smoothed[totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    return (1 + np.log(smoothed[-1] / smoothed[:-1])).astype(np.float32)


def _sample_texts(training: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample distinct texts per language by hash, so only the sampled texts are shuffled.

    Hashes are ranked in balanced partitions. A top-k would send k rows from every partition to a
    single task per language.
    """
    keys = ["language", "digest"]
    hashed = training.withColumn("digest", F.xxhash64("text"))
    ranked = number_rows(hashed.select(*keys).distinct(), ["language"], ["digest"])
    sampled = ranked.filter(F.col("row_index") <= texts_per_language).select(*keys)
    return first_per_key(
        hashed.join(broadcast_if_small(materialize(sampled)), keys, "left_semi"),
        keys,
        ["digest"],
    )


def _fit_centroids(sample: DataFrame, idf: np.ndarray, n_centroids: int) -> DataFrame:
    schema = pa.schema(
        {
            "language": pa.string(),
            "number": pa.int32(),
            "centroid": pa.list_(pa.float32()),
        }
    )

    def fit(group: pa.Table) -> pa.Table:
        normalizer = TextNormalizer(keep_digits=False)
        sorted_texts = group.sort_by("digest")["text"]
        vectors = [
            _tfidf_vector(normalizer.code_points(text), idf)
            for text in iter_texts(sorted_texts)
        ]
        vectors = [(buckets, weights) for buckets, weights in vectors if len(buckets)]
        centroids = list(_spherical_kmeans(vectors, n_centroids)) if vectors else []
        return pa.table(
            [group["language"][: len(centroids)], range(len(centroids)), centroids],
            schema=schema,
        )

    return sample.groupBy("language").applyInArrow(
        fit, "language string, number int, centroid array<float>"
    )


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], n_centroids: int
) -> np.ndarray:
    """Return unit centroids for sparse unit vectors given in random order. Empty clusters are dropped."""
    assignments = np.arange(len(vectors)) % n_centroids
    for _ in range(_MAX_KMEANS_STEPS):
        sums = np.zeros((n_centroids, _N_BUCKETS), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[cluster, buckets] += weights
        non_empty_sums = sums[np.unique(assignments)]
        centroids = non_empty_sums / np.linalg.norm(
            non_empty_sums, axis=1, keepdims=True
        )
        new_assignments = np.array(
            [(centroids[:, buckets] @ weights).argmax() for buckets, weights in vectors]
        )
        if np.array_equal(new_assignments, assignments):
            break
        assignments = new_assignments
    return centroids


def _compute_rejection_thresholds(
    training: DataFrame, model: LanguageModel, tolerance: float
) -> dict[str, np.ndarray]:
    """Compute thresholds from a histogram of training scores. Bands with few texts inherit the previous threshold."""
    predictions = training.select(
        _predict_nearest_language(model, F.col("text")).alias("it")
    ).select("it.*")
    over_band = "OVER (PARTITION BY lang_pred, band"
    p10_scores = (
        predictions.groupBy(
            "lang_pred", "band", F.expr("floor(100 * lang_score) AS percent")
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) {over_band} ORDER BY percent) AS up_to",
            f"sum(count) {over_band}) AS total",
        )
        .filter(
            f"total >= {_MIN_TEXTS_IN_BAND} AND 10 * up_to >= total AND band IS NOT NULL"
        )
        .groupBy("lang_pred", "band")
        .agg(F.min("percent") / 100)
    )
    thresholds = {
        language: defaults.copy() for language, defaults in model.min_cosine.items()
    }
    for language, band, cosine in sorted(p10_scores.collect()):
        thresholds[language][band:] = max((1 - tolerance) * cosine, _MIN_COSINE)
    return thresholds


def _predict_nearest_language(model: LanguageModel, text: Column) -> Column:
    """Return a struct column with the predicted language, score, rejection flag and length band.

    ``band`` is floor(2 * log2(n)) for a text with n distinct n-grams; cosine similarity grows with n.
    """
    fields = {
        "lang_pred": pa.string(),
        "lang_score": pa.float64(),
        "rejected": pa.bool_(),
        "band": pa.int32(),
    }

    def predict(code_points: np.ndarray) -> tuple[str, float, bool, int | None]:
        buckets, weights = _tfidf_vector(code_points, model.idf)
        if not len(buckets) or not model.languages:
            return UNDETERMINED, 0.0, True, None
        cosines = weights @ model.centroids.take(buckets, axis=0)
        band = (len(buckets) ** 2).bit_length() - 1
        language = model.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return language, cosine, bool(cosine < model.min_cosine[language][band]), band

    @F.arrow_udf(
        "struct<lang_pred: string, lang_score: double, rejected: boolean, band: int>"
    )
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = TextNormalizer(keep_digits=False)
        for texts in batches:
            yield pa.array(
                [predict(normalizer.code_points(text)) for text in iter_texts(texts)],
                pa.struct(fields),
            )
        release_memory()

    return predict_udf(text)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (nearest language), ``lang_score`` (cosine similarity from 0 to 1) and ``rejected``.

    Prediction uses the full text and no other columns. Text that is null or has no letters is labelled
    ``und``, scored 0 and rejected, as is all text if the model has no languages. Ties are broken by
    language name, ascending. All rows are preserved; existing columns with the same names are replaced.
    """
    return with_struct_fields(
        documents,
        _predict_nearest_language(model, sanitize_utf8(text_column)).dropFields("band"),
    )


def drop_rejected(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that ``identify_languages`` would reject, leaving the rest unchanged."""
    return documents.filter(
        ~_predict_nearest_language(model, sanitize_utf8(text_column))["rejected"]
    )
