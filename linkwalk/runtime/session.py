"""SparkSession helpers and library configuration settings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Setting:
    """An integer threshold that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


#: Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.linkwalk.hotKeyRows", 50_000)
#: Number of rows (vertices plus edges) per task in each iteration step.
TASK_ROWS = Setting("spark.linkwalk.taskRows", 10_000_000)
#: Approximate maximum rows (vertices plus edges) per tile. Larger graphs are ranked in tiles.
TILE_ROWS = Setting("spark.linkwalk.tileRows", 3_300_000)
#: Work is split into multiple passes if its intermediate data would exceed this many bytes.
PASS_BYTES = Setting("spark.linkwalk.passBytes", 10 << 30)
#: Graphs in a collection with more rows (vertices plus edges) than this use distributed ranking.
SMALL_GRAPH_ROWS = Setting("spark.linkwalk.smallGraphRows", 1_000_000)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def local_session(cores: int | str = "*", memory: str = "4g") -> SparkSession:
    """Return a local-mode session tuned for the many short jobs that small graphs produce."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session("linkwalk", settings)


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create an isolated session with the configuration of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in [*inherited, *settings.items()]:
        session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session. The optimizer prunes the empty side of the union."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return session.range(0).select(*null_columns).limit(0).union(df)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of parameters or a trace, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
