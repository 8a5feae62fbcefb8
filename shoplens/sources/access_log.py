"""Web-server access lines: ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url HTTP/1.1 status bytes
"referrer" "agent"``, fields separated by single spaces.

A line is valid when it has at least seven fields and field 3 is a real instant in the form
``dd/MM/yyyy:HH:mm:ss`` (read as UTC; the offset field is ignored).  Impossible dates such as
month 13 or hour 25 are rejected by the strict parser, never rolled over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def with_fields(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``fields``: every single-space separated field, empty fields kept."""
    return lines.withColumn("fields", F.split(F.col(col), " ", -1))


def tag_valid(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``fields``, the parsed ``ts`` and ``is_valid`` to every line."""
    d = with_fields(lines, col)
    ts = F.try_to_timestamp(F.try_element_at(F.col("fields"), F.lit(4)), F.lit(TIME_FORMAT))
    d = d.withColumn("ts", F.when(F.size("fields") >= 7, ts))
    return d.withColumn("is_valid", F.col("ts").isNotNull())


def parse_requests(lines: DataFrame, col: str = "line", keep_fields: bool = False) -> DataFrame:
    """Typed request rows ``(ip, user_name, ts, method, url)`` of the valid lines; with
    ``keep_fields`` the original line and its fields stay for later jobs."""
    d = tag_valid(lines, col).where(F.col("is_valid"))
    f = F.col("fields")
    cols = [f[0].alias("ip"), f[1].alias("user_name"), F.col("ts"), f[5].alias("method"), f[6].alias("url")]
    if keep_fields:
        cols += [F.col(col).alias("line"), f.alias("fields")]
    return d.select(*cols)


def quarantined(lines: DataFrame, col: str = "line") -> DataFrame:
    """The lines that do not parse, unchanged."""
    return tag_valid(lines, col).where(~F.col("is_valid")).select(col)
