"""Pipeline from raw documents to packed training sequences, built on the ``undertone.llm`` operators.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Null values, duplicate rows, extra columns and empty tables are all supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.llm.decontamination import drop_contaminated
from undertone.llm.language_id import drop_rejected, train_language_model
from undertone.llm.line_dedup import remove_repeated_lines
from undertone.llm.queries import packing_plan, read_table
from undertone.llm.simhash import drop_near_duplicates
from undertone.sources.scratch import scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop texts that match no known language.

    Null texts and texts with no letters are dropped. Rows with a null ``lang`` are still classified.
    """
    return drop_rejected(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines and recompute ``n_chars``. No rows are dropped.

    A fully duplicated document becomes empty, and a null text stays null.
    """
    deduplicated = remove_repeated_lines(docs, runs_column=None)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
