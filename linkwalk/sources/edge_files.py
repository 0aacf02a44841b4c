"""Read edge lists from CSV files, retaining each raw line so that every record can be audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwalk.operators.build import edge_rejection_reason

EDGE_FILE_SCHEMA = "src bigint, dst bigint, weight double, seen_at timestamp_ntz"


def read_edge_lines(
    spark: SparkSession, folder: str, schema: str = EDGE_FILE_SCHEMA
) -> DataFrame:
    """Return one row per data line, with the raw ``line``, its parsed fields and a ``status``.

    The status is the first match among ``malformed`` (a field does not match ``schema``, or the
    field count is wrong), ``no_end`` and ``bad_weight``, or ``ok`` if none applies. Header lines and
    blank lines are skipped.
    """
    column_names = StructType.fromDDL(schema).names
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    data_lines = lines.where(
        ~F.translate("line", '" \ufeff', "").isin("", ",".join(column_names))
    )
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}
    record = F.from_csv("line", f"{schema}, _damaged string", options)
    # Expanding the struct with a generator parses each line once, not once per field and filter.
    parsed_df = data_lines.select("line", F.inline(F.array(record)))
    malformed = F.when(F.col("_damaged").isNotNull(), "malformed")
    status = F.coalesce(malformed, edge_rejection_reason(parsed_df), F.lit("ok"))
    return parsed_df.select("line", *column_names, status.alias("status"))
