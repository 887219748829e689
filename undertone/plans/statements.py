"""Run ad hoc SQL against a store's tables."""

from pyspark.sql import DataFrame

from undertone.sources.store import Store


def run_statement(
    store: Store, statement: str, params: dict | list, first_only: bool = False
) -> DataFrame:
    """Run a Spark SQL statement, registering the store tables it references as session temp views.

    ``params`` are bound to ``:name`` or ``?`` markers and are never interpolated into the SQL text.
    """
    for table in store.tables():
        if table.lower() in statement.lower():
            store.read(table).createOrReplaceTempView(f"`{table}`")
    result = store.spark.sql(statement, args=params)
    return result.limit(1) if first_only else result
