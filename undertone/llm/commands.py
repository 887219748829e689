"""CLI commands for corpus preparation. Each reads Parquet, so commands can be chained through ``--output``."""

from pyspark.sql import DataFrame, SparkSession

from undertone.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    line_dedup,
    packing,
    simhash,
    tokenizing,
    toxicity,
    url_filter,
)
from undertone.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS


def judge_urls(
    spark: SparkSession,
    pages: str,
    labelled: str,
    threshold: float = url_filter.BLOCK_THRESHOLD,
) -> DataFrame:
    """Classify each row's URL using a model trained on (url, blocked) rows."""
    model = url_filter.train_url_model(spark.read.parquet(labelled))
    return url_filter.judge_urls(spark.read.parquet(pages), model, threshold=threshold)


def extract_texts(spark: SparkSession, pages: str) -> DataFrame:
    """Extract article text from (page_id, url, html) rows into (doc_id, url, text) documents."""
    return html_extraction.extract_main_text(
        spark.read.parquet(pages)
    ).withColumnRenamed("page_id", "doc_id")


def identify_languages(spark: SparkSession, documents: str, labelled: str) -> DataFrame:
    """Add each document's language and a rejection flag using a model trained on (text, lang) rows."""
    model = language_id.train_language_model(spark.read.parquet(labelled))
    return language_id.identify_languages(spark.read.parquet(documents), model)


def score_toxicity(spark: SparkSession, documents: str, labelled: str) -> DataFrame:
    """Add each document's toxicity score using a model trained on (text, toxic) rows."""
    model = toxicity.train_toxicity_model(spark.read.parquet(labelled))
    return toxicity.score_toxicity(spark.read.parquet(documents), model)


def remove_repeated_lines(
    spark: SparkSession, documents: str, min_chars: int = line_dedup.MIN_RUN_CHARS
) -> DataFrame:
    """Deduplicate repeated runs of lines in the documents, keeping the first occurrence."""
    return line_dedup.remove_repeated_lines(spark.read.parquet(documents), min_chars)


def drop_near_duplicates(
    spark: SparkSession, documents: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_distance=max_distance
    )


def drop_contaminated(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    error_rate: float = decontamination.LeakSearch.error_rate,
) -> DataFrame:
    """Drop documents that contain any item from a benchmark table of (item_id, text) rows."""
    search_config = decontamination.LeakSearch(error_rate)
    return decontamination.drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), search_config
    )


def group_embeddings(
    spark: SparkSession,
    embeddings: str,
    threshold: float = embedding_dedup.COSINE_THRESHOLD,
    label_column: str | None = None,
) -> DataFrame:
    """Group (vec_id, embedding) rows by cosine similarity and flag one row per group to keep."""
    embeddings_df = spark.read.parquet(embeddings)
    return embedding_dedup.group_similar_embeddings(
        embeddings_df, threshold, label_column=label_column
    )


def format_chats(spark: SparkSession, turns: str) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training text with a loss mask."""
    return chat_format.format_chats(spark.read.parquet(turns))


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences of token IDs."""
    chunks = tokenizing.cut_into_pieces(
        spark.read.parquet(documents), tokenizer_file, max_tokens, end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(chunks, max_tokens))


COMMANDS = {
    command.__name__: command
    for command in (
        *(
            judge_urls,
            extract_texts,
            identify_languages,
            score_toxicity,
            remove_repeated_lines,
        ),
        *(
            drop_near_duplicates,
            drop_contaminated,
            group_embeddings,
            format_chats,
            pack_sequences,
        ),
    )
}
