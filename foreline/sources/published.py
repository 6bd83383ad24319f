"""Temporary views that expose a project to plain Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# View origins are stored in the session config so that they have the same lifetime as the views.
_ORIGIN_SETTING = "spark.foreline.published.{}"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping ``$`` to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def publish(
    spark: SparkSession, name: str, source: DataFrame | str, origin: str = ""
) -> None:
    """Create or replace a temp view. A SQL source re-resolves its tables and files on each read."""
    if isinstance(source, str):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {source}"
        )
    else:
        source.createOrReplaceTempView(quote_identifier(name))
    spark.conf.set(_ORIGIN_SETTING.format(name.lower()), origin)


def get_view_origin(spark: SparkSession, name: str) -> str | None:
    """Return a view's recorded origin, or None if it was not published in this session."""
    return spark.conf.get(_ORIGIN_SETTING.format(name.lower()), None)
