"""The seed list as CSV: header ``anime_id,title,title_english``, declared types.

Fields may hold commas, doubled double quotes and line breaks inside quotes,
and lines may end in CRLF. The reader parses quoted fields across lines and
never infers the schema; an empty field reads as null. A line break inside a
quoted field is read as ``\n`` (the CSV parser normalises CRLF there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(schemas.SEED)
            .option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path))


def write_seed_csv(seed: DataFrame, path: str) -> None:
    """Write the seed as one CSV file with CRLF line ends, quoting only fields that need it
    (inner quotes doubled); null and '' are both written as an empty field."""
    (seed.select("anime_id", "title", "title_english").coalesce(1).write.mode("errorifexists")
     .option("header", "true").option("lineSep", "\r\n")
     .option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
