"""DataFrame helpers for passing input columns through an operator and sampling training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.hashing import uniform
from affinity.runtime import materialize


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside the working ``columns`` to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, which replace any original columns of the same name."""
    original_cols = df.schema["row"].dataType.names
    replacements = {name.lower(): name for name in result_cols}
    columns = [
        replacements.pop(name.lower(), None) or F.col("row")[name].alias(name)
        for name in original_cols
    ]
    return df.select(*columns, *replacements.values())


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a random sample of at most ``size`` distinct rows that is deterministic regardless of partitioning.

    Rows are pre-filtered within each partition, so only about twice the sample size is shuffled.
    """
    sample_key = uniform(seed, *df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * size)
        .distinct()
        .orderBy(sample_key)
        .limit(size)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for at most ``size`` ids whose ``label_col`` in ``labels`` is 0 or 1.

    Only the sampled labels are broadcast, so the corpus is scanned but not shuffled. Conflicting labels for an id
    resolve to 1, and multiple texts resolve to the lexicographically greatest.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("mark"))
        .dropna()
        .filter(F.col("mark").isin(0, 1))
    )
    sampled_labels = F.broadcast(materialize(bounded_sample(valid_labels, size)))
    return (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), (F.max("mark") == 1).alias("label"))
    )
