"""CSV exports for static reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.files import OutputDirectory

_PARTITION_COLUMN = "season"
# Use standard CSV quoting and disable whitespace trimming so that strings round-trip exactly.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A sentinel nullValue makes unquoted empty fields read as null and quoted empty fields as ''.
_READ_OPTIONS = {"nullValue": "\0", "multiLine": "true", "recursiveFileLookup": "true"}


def export_by_season(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite export `name` in `output_dir` with CSV partitioned by season, and read it back.

    `season_id` is kept as a data column, so each file is complete without its partition path.
    """
    path = OutputDirectory(df.sparkSession, output_dir, name).claim()
    (
        df.withColumn(_PARTITION_COLUMN, F.url_encode("season_id"))
        .hint("rebalance", _PARTITION_COLUMN)
        .write.options(**_CSV_OPTIONS, partitionOverwriteMode="static")
        .partitionBy(_PARTITION_COLUMN)
        .mode("overwrite")
        .csv(path)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(path)
    )
