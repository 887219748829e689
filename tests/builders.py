"""Builders for small raw test tables. All videos, users and comments in the tests are synthetic."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.schemas import COUNTERS, RAW_TABLES

MARCH = datetime(2025, 3, 1, tzinfo=timezone.utc)
MAY = datetime(2025, 5, 1, tzinfo=timezone.utc)


def video_id(name: str) -> str:
    return "BV" + name.ljust(10, "0")


def video(fetch_id, bvid, views=100, counters=None, **fields) -> dict:
    stat = {**dict.fromkeys(COUNTERS, 1), "view_count": views, **(counters or {})}
    defaults = {
        "title": "a title",
        "category": "园艺",
        "stat": stat,
        "fetched_at": MARCH,
    }
    return {"fetch_id": fetch_id, "bvid": bvid, **defaults, **fields}


def comment(arrival_id, bvid, rpid, message, **fields) -> dict:
    ids = {"arrival_id": arrival_id, "bvid": bvid, "rpid": rpid, "uid": rpid}
    return {**ids, "message": message, "like_count": 1, "fetched_at": MARCH, **fields}


def answer(rpid, bvid, margin, model_name="v2", **fields) -> dict:
    defaults = {
        "like_count": 1,
        "logit_neg": 0.0,
        "logit_pos": margin,
        "scored_at": MARCH,
    }
    return {"rpid": rpid, "bvid": bvid, "model_name": model_name, **defaults, **fields}


def make_response(call_id, endpoint, data, code=0, **fields) -> dict:
    defaults = {"http_status": 200, "body": json.dumps({"code": code, "data": data})}
    return {
        "call_id": call_id,
        "endpoint": endpoint,
        "called_at": MARCH,
        **defaults,
        **fields,
    }


def make_request(request_id, **fields) -> dict:
    return {"request_id": request_id, "requested_at": MARCH, **fields}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLES[name]))


def make_raw_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def write_raw_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every raw table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


FIRST, SECOND, NEW = map(video_id, ("first", "second", "new"))


def small_site() -> dict[str, list[dict]]:
    """Build rows for two crawled videos and an on-demand video that shares a comment ID with the first."""
    comments = [(FIRST, 1, "讲得真好"), (FIRST, 2, "有点无聊"), (SECOND, 3, "画面很美")]
    comments += [(NEW, 4, "值得一看"), (NEW, 4, "值得一看再看"), (NEW, 1, "讲得真好")]
    return {
        "raw_videos": [video(1, FIRST, 1000), video(2, SECOND, 10)],
        "ondemand_videos": [video(1, NEW, 100)],
        "raw_comments": [
            comment(arrival_id, *row) for arrival_id, row in enumerate(comments)
        ],
        "model_outputs": [
            answer(rpid, bvid, -3.0 if rpid == 2 else 3.0)
            for bvid, rpid, _ in comments[:4]
        ],
        "analyze_requests": [
            make_request(1, user_input=FIRST),
            make_request(2, user_input=f"看看 {NEW}"),
        ],
    }
