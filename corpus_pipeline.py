"""From raw documents to packed training sequences.

Filters out toxic and low-quality documents, removes near duplicates, resamples to the target source weights, and
packs the result. Each stage writes Parquet for the next one to read, so no stage is recomputed and losing an
executor only reruns its in-flight tasks.

Every stage processes the full text, accepts nulls in any column, and returns empty output for empty input. All but
the last preserve the input columns, including any extra ones; the last reads only ``doc_id`` and ``text``.

    python corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from affinity.llm.corpus import Corpus
from affinity.llm.jobs import MIX_MAX_EPOCHS, MIX_SHARE, MIX_WEIGHTS, TRAINING_TOKENIZER
from affinity.llm.mixing import mix_by_words, repeating_weights
from affinity.llm.packing import pack_in_order, with_checksums
from affinity.llm.quality import drop_low_quality, learn_quality_rules
from affinity.llm.simhash import drop_near_duplicates
from affinity.llm.tokens import resolve_tokenizer_path
from affinity.llm.toxicity import drop_toxic, learn_lexicon
from affinity.session import build_session
from affinity.sources.storage import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a lexicon learned from the labelled data in ``sf_dir``.

    Null and empty texts are not toxic. Duplicate rows are either all kept or all dropped.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(docs, learn_lexicon(corpus.documents, corpus.training_labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and those learned from the labelled data in ``sf_dir``.

    Null and empty texts fail the minimum word count. Duplicate rows are either all kept or all dropped.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_low_quality(
        docs, learn_quality_rules(corpus.documents, corpus.training_labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the row with the lowest id in each near-duplicate cluster.

    Exact duplicates cluster together, as do all texts without words. Ties on id are broken by the text's hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the words. Null counts as its own source.

    Repeated documents keep their id. The document at a source's word limit is truncated and its ``n_chars`` updated.
    """
    return mix_by_words(
        docs,
        repeating_weights(MIX_WEIGHTS),
        MIX_SHARE,
        MIX_MAX_EPOCHS,
        length_column="n_chars",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences. Null or empty text yields only an EOS token."""
    return with_checksums(
        pack_in_order(docs, resolve_tokenizer_path(TRAINING_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the segments of the packed sequences.

    Each stage writes a new table under its name, in ``out_dir`` if set and otherwise on shared scratch storage.
    """
    out = resolve_output_folder(spark, out_dir)
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet((out / name).path, compression="zstd")
        docs = spark.read.schema(result.schema).parquet((out / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="folder to write each stage's table to")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.out_dir)
