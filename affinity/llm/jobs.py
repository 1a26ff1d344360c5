"""Job entry points that run each operator on its full input table in a data directory, with production defaults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import extraction, quality, toxicity
from affinity.llm.corpus import Corpus, is_held_out
from affinity.llm.embedding_dedup import find_near_duplicate_vectors
from affinity.llm.mixing import repeating_weights, with_allocations
from affinity.llm.packing import PackingConfig, pack_in_order, with_checksums
from affinity.llm.sharding import shuffle_into_shards
from affinity.llm.simhash import find_near_duplicate_groups
from affinity.llm.texts import word_count
from affinity.llm.token_files import read_token_files, write_token_files
from affinity.llm.tokens import resolve_tokenizer_path, with_token_counts
from affinity.runtime import materialize
from affinity.sources.storage import resolve_output_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2.0


def extract_main_text(
    spark: SparkSession, data_dir: str, *, sample_pages: int = extraction.SAMPLE_PAGES
) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages = Corpus(spark, data_dir).pages
    return extraction.with_main_text(
        pages, extraction.fit_labeller(pages, sample_pages)
    ).drop("html")


def group_similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.95,
    recall: float = 0.995,
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, keeping the first of each connected component."""
    return find_near_duplicate_vectors(
        Corpus(spark, data_dir).embeddings, threshold, recall
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = TRAINING_TOKENIZER,
    length: int = PackingConfig.length,
) -> DataFrame:
    """Pack documents, in order, into training sequences that end on a document or sentence boundary."""
    chunks = pack_in_order(
        Corpus(spark, data_dir).documents,
        resolve_tokenizer_path(tokenizer),
        PackingConfig(length),
    )
    return with_checksums(chunks).drop("ids")


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = TRAINING_TOKENIZER,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to random-access binary files, then read them back and return per-document metadata."""
    folder = (resolve_output_folder(spark, out_dir) / "tokens").path
    write_token_files(
        Corpus(spark, data_dir).documents, folder, resolve_tokenizer_path(tokenizer)
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, *, sample_size: int = toxicity.SAMPLE_SIZE
) -> DataFrame:
    """Score each document for insults and threats. Labels from the 25% held-out split are never used."""
    corpus = Corpus(spark, data_dir)
    lexicon = toxicity.learn_lexicon(
        corpus.documents, corpus.training_labels, sample_size
    )
    scored = toxicity.with_toxicity(corpus.documents, lexicon)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "kind",
        "clause",
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = MIX_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MIX_MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix. Weights cycle over the sources in name order."""
    documents = Corpus(spark, data_dir).documents
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = with_allocations(
        sizes, F.col("size"), repeating_weights(weights), share, max_epochs, seed
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size + extra AS taken",
        "source",
    )


def group_similar_texts(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute each document's SimHash fingerprint and group near-duplicates into connected components."""
    groups = find_near_duplicate_groups(
        Corpus(spark, data_dir).documents, shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def judge_quality(
    spark: SparkSession, data_dir: str, *, sample_size: int = quality.SAMPLE_SIZE
) -> DataFrame:
    """Compute quality metrics for each document and flag those that fail rules learned from the quality labels."""
    corpus = Corpus(spark, data_dir)
    rules = quality.learn_quality_rules(
        corpus.documents, corpus.training_labels, sample_size
    )
    return quality.with_quality(corpus.documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle documents uniformly into shards whose row counts differ by at most one.

    Changing the shard count recomputes all assignments, so ``grown_shard`` is always null.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        Corpus(spark, data_dir).documents.select("doc_id", "text"), shards, seed
    ).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context length ``limit``."""
    token_counts = with_token_counts(
        Corpus(spark, data_dir).documents, resolve_tokenizer_path(tokenizer)
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
