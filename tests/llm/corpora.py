"""Test data helpers for the corpus operators. All generated texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """_work0 doc id digest salt root node fingerprint component_id place runs removed_runs lines row_index
    host path rule verdict lang_pred rejected band toxicity contaminated edit_distance item_id length offset
    part blocks count window language bucket kept""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(
        spark,
        "doc_id long, text string",
        list(rows.items() if isinstance(rows, dict) else rows),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns) or None
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def prose(
    seed: int, n_words: int, syllables: str = "ka ri to mu ne sa lo pi de va"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
