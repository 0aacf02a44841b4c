"""Test that per-task memory for GML entries is independent of the number of documents in an input batch."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkwalk.sources.gml import read_entries, stream_entries
from linkwalk.sources.gml_text import ENTRIES_SCHEMA
from tests.samples import LEAGUE_GML


def test_stream_entries_yields_small_batches(spark):
    arrow_type = to_arrow_type(DataType.fromDDL(ENTRIES_SCHEMA))
    texts = pa.array([LEAGUE_GML + " " * 10_000, None, "", "graph ["] * 200)
    batches = list(stream_entries(iter([texts[:0], texts]), arrow_type))
    assert pa.concat_arrays(batches).equals(read_entries(texts, arrow_type))
    assert max(map(len, batches)) < len(texts) / 7
