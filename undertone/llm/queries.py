"""Queries that run the corpus operators with production settings on full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.llm.chat_format import ChatTemplate, format_chats
from undertone.llm.decontamination import mark_contaminated
from undertone.llm.embedding_dedup import group_similar_embeddings
from undertone.llm.frames import broadcast_if_small
from undertone.llm.html_extraction import extract_main_text
from undertone.llm.language_id import identify_languages, train_language_model
from undertone.llm.line_dedup import remove_repeated_lines
from undertone.llm.packing import pack_pieces
from undertone.llm.simhash import group_near_duplicates
from undertone.llm.tokenizing import cut_into_pieces
from undertone.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report which lines were removed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.expr(
        "aggregate(removed_runs, 0L, (total, run) -> total + run.last - run.first + 1)"
    )
    return remove_repeated_lines(documents).withColumn("n_removed_lines", n_removed)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group, and whether it is retained."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def contamination_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and match score."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _is_held_out(3, 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    model = train_toxicity_model(documents.join(broadcast_if_small(labels), "doc_id"))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_toxic_windows",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", score, "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = cut_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chats, parse the output, and return per-conversation digests for round-trip validation.

    Partial digests can't be combined, so multi-part conversations have their text aggregated before
    hashing. Single-part conversations are hashed before aggregation.
    """
    parsed = format_chats(turns, template).withColumn(
        "turns", template.read_turns(F.col("formatted"))
    )
    texts = parsed.withColumns(
        {
            "transcript": F.expr(
                r"array_join(transform(turns, it -> it.role || '\n' || it.text || '\n'), '')"
            ),
            "loss_text": template.read_loss_text(
                F.col("formatted"), F.col("loss_spans")
            ),
        }
    )

    def compute_digest(column: str) -> Column:
        parts = f"sort_array(collect_list(struct(part, if(n_parts = 1, sha2({column}, 256), {column}) AS it))).it"
        return F.expr(
            f"if(max(n_parts) = 1, {parts}[0], sha2(array_join({parts}, ''), 256))"
        )

    return texts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("transcript").alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        compute_digest("loss_text").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("n_blocks").alias("n_blocks"),
    )
