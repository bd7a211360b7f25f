"""SQL access to a layer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_view(df: DataFrame, name: str, sql: str | None = None) -> DataFrame:
    """Name ``df`` as a session view; with ``sql``, answer that query over it
    (``{view}`` in the text stands for the view name)."""
    df.createOrReplaceTempView(name)
    if sql is None:
        return df.sparkSession.table(name)
    return df.sparkSession.sql(sql.replace("{view}", name))
