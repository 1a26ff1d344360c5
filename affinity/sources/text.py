"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.ranking import number_across_runs


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into ``file_name``, ``line_no`` (1-based) and ``line`` columns."""
    return number_lines(with_split_metadata(spark.read.text(path)))


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text source with its file and input split metadata.

    Lines that are not valid UTF-8 are decoded as Latin-1, the encoding used by older catalogues.
    """
    value = F.col("value")
    latin1_value = F.decode(value.cast("binary"), "ISO-8859-1")
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.when(F.is_valid_utf8(value), value).otherwise(latin1_value).alias("line"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers while keeping large files split. Lines are numbered within each
    input split, then offset by the line counts of the preceding splits."""
    numbered_df = number_across_runs(
        lines_df, ["file_path"], "file_block_start", "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")
