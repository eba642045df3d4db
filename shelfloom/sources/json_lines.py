"""Read and write JSON Lines files as DataFrames with one ``value`` per line."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.sources.datasets import SUCCESS_MARKER_OPTIONS

# Only a line feed ends a record. JSON treats carriage returns as whitespace, so CRLF also works.
LINE_BREAK = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob pattern, decompressing files as needed."""
    return spark.read.text(path, lineSep=LINE_BREAK)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column unchanged to text files in a new directory."""
    lines.select("value").write.options(**SUCCESS_MARKER_OPTIONS).text(
        path, lineSep=LINE_BREAK
    )
