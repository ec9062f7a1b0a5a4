"""Field extraction from the JSON text of ``events.props``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.records import extract_json_fields
from tessera.sources.tables import read_table


def extract_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer top-level field ``k`` of every event's props, null when absent or not an integer."""
    events = read_table(spark, tables_dir, "events").select("event_id", "props")
    return extract_json_fields(events, "props", {"k": "k"}).select("event_id", "k")


# --- DuckDB SQL stating what the analysis returns ----------------

EVENT_PROP_K_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
             AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT', 'INTEGER')
            THEN TRY_CAST(json_extract(props, '$.k') AS INTEGER) END AS k
FROM events
"""
