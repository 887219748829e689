"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import corpus_pipeline
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import prose, with_conflicting_columns
from undertone.sources.scratch import scratch_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(1000, 25)
FOOTER = prose(1001, 15)
LONG = prose(1002, 30_000)


def write_tables(spark, data_dir, rows) -> str:
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    texts = {doc_id: f"{prose(doc_id, 60)}\n{FOOTER}" for doc_id in range(40)}
    texts |= {
        40: None,
        41: "",
        42: "完全不同的文字",
        43: LONG,
        44: f"{LONG} kari",
        45: texts[0],
        46: texts[1],
    }
    texts |= {47: f"{prose(47, 30)} {ITEM} {prose(-48, 30)}", None: prose(49, 60)}
    rows = [
        (doc_id, text, "xx" if doc_id in range(41) else None, None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[5]])

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), [
        set(texts)
    ]
    for name, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, scratch_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes or name == "best_fit_packing"
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")}
        )
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{40, 41, 42}, set(), {44, 46}, {47}, set()]
    assert collect_sorted_rows(
        previous_df.filter("doc_id IN (0, 5)"), "doc_id", "text", "n_chars"
    ) == [
        (0, texts[0], len(texts[0])),
        (5, prose(5, 60), len(prose(5, 60))),
    ]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
