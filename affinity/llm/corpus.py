"""Readers for the tables of a text corpus, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables named ``<table>.parquet``, each a file or a directory of files.

    Spark sends Arrow batches of up to 64 MB to Python, and both the JVM and the worker hold several off-heap copies.
    To limit memory use, creating a corpus lowers the batch size unless the session already sets it.
    """

    spark: SparkSession
    data_dir: str

    def __post_init__(self):
        if self.spark.conf.get(_BATCH_SETTING, None) is None:
            self.spark.conf.set(_BATCH_SETTING, "4m")

    @property
    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    @property
    def pages(self) -> DataFrame:
        return self._read("pages", "page_id long, url string, html string")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings", "vec_id long, embedding array<double>")

    @property
    def labels(self) -> DataFrame:
        return self._read("labels", "doc_id long, quality long, toxic long")

    @property
    def training_labels(self) -> DataFrame:
        return self.labels.filter(~is_held_out())

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{str(self.data_dir).rstrip('/')}/{table}.parquet"
        )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
