"""Import and export history tables as CSV database dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import parse_timestamp
from gainboard.schema import Table, to_ddl
from gainboard.sources.outputs import publish, read_report, write_report
from gainboard.sources.store import nan_as_null


def _timestamp_columns(table: Table) -> list[str]:
    return [
        name for name, sql_type in table.columns.items() if sql_type == "timestamp_ntz"
    ]


def export_text(df: DataFrame, table: Table, dump_path: str) -> None:
    """Write CSV with a header. Timestamps include six fractional digits only if the fraction is nonzero."""

    def format_timestamp(name: str) -> Column:
        cast_expr = f"CAST(`{name}` AS STRING)"
        return F.expr(
            f"if(contains({cast_expr}, '.'), rpad({cast_expr}, 26, '0'), {cast_expr})"
        )

    formatted_df = df.withColumns(
        {name: format_timestamp(name) for name in _timestamp_columns(table)}
    )
    write_report(formatted_df.select(*table.columns), dump_path, "csv")


def read_text(spark: SparkSession, dump_path: str, table: Table) -> DataFrame:
    """Read a CSV dump with the table's schema. A malformed number or timestamp fails the job that reads it."""
    timestamp_cols = _timestamp_columns(table)
    schema = to_ddl({**table.columns, **dict.fromkeys(timestamp_cols, "string")})
    raw_df = read_report(spark, dump_path, schema, "csv")
    return nan_as_null(
        raw_df.withColumns({name: parse_timestamp(name) for name in timestamp_cols}),
        table,
    )


def import_text(
    spark: SparkSession, dump_path: str, table: Table, output_path: str | None = None
) -> DataFrame:
    """Convert a CSV dump to a typed Parquet table and return it."""
    return publish(read_text(spark, dump_path, table), output_path)
