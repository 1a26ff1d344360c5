"""Document-level toxicity scoring based on the clauses matched by ``abuse_grammar``.

The grammar is fixed. Insults and their severity vary by language and community, so the lexicon is learned
from labelled documents. It stays small enough to review and edit by hand.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.llm.abuse_grammar import (
    SEED_INSULTS,
    STEM_LENGTHS,
    STEM_MARK,
    WORD_CLASSES,
    WORD_PATTERN,
    Scorer,
)
from affinity.llm.frames import bounded_sample
from affinity.llm.simhash import link_similar_fingerprints, fingerprint
from affinity.llm.texts import make_text_udf, sanitize_text
from affinity.operators.components import connected_components
from affinity.operators.joins import lookup_join
from affinity.runtime import materialize

THRESHOLD = 0.3
SAMPLE_SIZE = 20_000

# Minimums for a new term: fraction of its occurrences in toxic texts, and log-likelihood ratio against chance.
_MIN_PRECISION, _MIN_EVIDENCE = 0.7, 12.0
# Prior probability of a new term, and the weight of any prior (new or seed) as a document pseudocount.
_NEW_TERM_PRIOR, _PRIOR_DOCUMENTS = 0.2, 2
# Toxic texts often contain several insults, so they count fractionally towards each term. Clean texts count fully.
_ATTRIBUTION_THRESHOLD = 0.25
# Maximum Hamming distance between the fingerprints of near-duplicate texts.
_NEAR_DUPLICATE_DISTANCE = 3


def with_toxicity(
    documents: DataFrame,
    lexicon: Mapping[str, float] = SEED_INSULTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add each ``text``'s ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``, else 0), and the ``kind``
    and text of its most toxic ``clause``, which are null if none matched. Does not shuffle.

    Null or empty text scores 0, and long texts are not truncated. Ties go to the first passage.
    All rows are kept, including duplicates, and empty input gives empty output. Other columns do not
    affect the score and pass through unless an output column has the same name.
    """
    result = _score_text(lexicon)
    predicted = (result.score >= threshold).cast("int")
    return documents.withColumns(
        {
            "score": result.score,
            "predicted": predicted,
            "kind": result.kind,
            "clause": result.clause,
        }
    )


def drop_toxic(
    documents: DataFrame,
    lexicon: Mapping[str, float] = SEED_INSULTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``with_toxicity`` would classify as non-toxic, unchanged."""
    return documents.filter(_score_text(lexicon).score < threshold)


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> dict[str, float]:
    """Learn insults and their stems, each with the probability that it alone gets a text labelled ``toxic``.

    Terms are counted in at most ``sample_size`` labelled texts, and every significant term becomes a candidate.
    Each group of exact or near duplicates counts as one text per label, for both sampling and counting.

    Seed insults are reweighted by their counts. Other terms are added only for toxic texts that no higher-ranked term
    covers, which excludes the harmless words of a frequently quoted toxic passage. Without labels, returns the seeds.
    """
    words = F.regexp_extract_all(
        F.replace(F.lower(sanitize_text("text")), F.lit("’"), F.lit("'")),
        F.lit(WORD_PATTERN),
        0,
    )
    sample = _deduplicated_sample(documents, labels, sample_size)
    sample = materialize(
        sample.select("text_id", "label", F.array_distinct(words).alias("words"))
    )
    occurrences = sample.select("text_id", "label", F.explode("words").alias("word"))
    count_exprs = F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias(
        "clean"
    )
    n_toxic, n_clean = occurrences.agg(*count_exprs).first()

    term_counts = (
        occurrences.groupBy("word")
        .agg(*count_exprs)
        .filter(~F.col("word").isin(*WORD_CLASSES))
        .withColumn("term", _explode_terms("word"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    is_seed = F.col("term").isin(*SEED_INSULTS)
    llr = _log_likelihood_ratio((n_toxic + 1) / (n_toxic + n_clean + 2))
    is_significant = (llr >= _MIN_EVIDENCE) & (
        F.col("toxic") >= _MIN_PRECISION * (F.col("toxic") + F.col("clean"))
    )
    candidates = term_counts.filter(is_seed | is_significant)
    term_stats = (
        occurrences.withColumn("term", _explode_terms("word"))
        .join(F.broadcast(materialize(candidates)), "term")
        .groupBy("term", "toxic", "clean")
        .agg(
            F.collect_set(F.when(F.col("label"), F.col("text_id"))).alias(
                "toxic_texts"
            ),
            F.size(F.collect_set(F.when(~F.col("label"), F.col("text_id")))).alias(
                "clean_texts"
            ),
        )
    )
    # Stream terms to the driver one partition at a time, retaining only those added to the lexicon.
    ranked = (
        materialize(term_stats)
        .orderBy(is_seed.desc(), *_term_sort_order())
        .toLocalIterator()
    )
    return _select_covering_terms(
        _TermStats(*row[:3], frozenset(row.toxic_texts), row.clean_texts)
        for row in ranked
    )


def _deduplicated_sample(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample up to ``size`` rows of ``text_id``, boolean ``label`` and ``text``, one per duplicate group and label.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. Sampling is content-based, so adding
    exact duplicates does not change it, regardless of their ids. For unsampled texts, only hashes are shuffled.
    """
    label = F.col("toxic").cast("int")
    doc_labels = materialize(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("label"))
    )
    texts = documents.select("doc_id", "text")
    # Filter out unlabelled texts before hashing, unless that would require shuffling the corpus.
    if doc_labels.count() * limits.ROW_OVERHEAD_BYTES <= limits.BROADCAST_BYTES.of(
        documents.sparkSession
    ):
        texts = texts.join(F.broadcast(doc_labels), "doc_id", "left_semi")
    texts = texts.withColumn("text_id", F.xxhash64("text"))

    fingerprints = lookup_join(
        texts.select("doc_id", "text_id", fingerprint("text").alias("id")),
        doc_labels,
        "doc_id",
    )
    min_text_id = F.min("text_id").alias("text_id")
    distinct = materialize(fingerprints.groupBy("id", "label").agg(min_text_id))
    components = connected_components(
        link_similar_fingerprints(
            materialize(distinct.select("id").distinct()), _NEAR_DUPLICATE_DISTANCE
        )
    )
    groups = (
        distinct.join(components, "id", "left")
        .groupBy(F.coalesce("component", "id"), "label")
        .agg(min_text_id)
    )
    sampled = F.broadcast(
        materialize(
            bounded_sample(materialize(groups.select("text_id", "label")), size)
        )
    )
    return (
        texts.join(sampled, "text_id")
        .groupBy("text_id", "label")
        .agg(F.max("text").alias("text"))
    )


def _score_text(lexicon: Mapping[str, float]) -> Column:
    scorer = Scorer(lexicon)
    result_type = pa.struct(
        {"score": pa.float64(), "kind": pa.string(), "clause": pa.string()}
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.judge(text) for text in texts.to_pylist()], result_type)

    return make_text_udf(
        score_batch, "struct<score double, kind string, clause string>"
    )("text")


def _explode_terms(word: str) -> Column:
    """Explode a word column into one row for the word and one for each of its stems."""
    stems = [
        F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit(STEM_MARK)))
        for n in STEM_LENGTHS
    ]
    return F.explode(F.array_compact(F.array(word, *stems)))


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's counts against the base rates across all words."""
    total = F.col("toxic") + F.col("clean")
    base_rates = {"toxic": toxic_rate, "clean": 1 - toxic_rate}
    return sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total * rate))
        for name, rate in base_rates.items()
    )


def _term_sort_order() -> list[Column]:
    """Return sort keys that rank terms by toxic text count times precision, with the most specific first on ties."""
    term = F.col("term")
    n_toxic = F.size("toxic_texts").cast("long")
    score = n_toxic * n_toxic / (n_toxic + F.col("clean_texts"))
    return [score.desc(), term.endswith(STEM_MARK), F.length(term).desc(), term]


class _TermStats(NamedTuple):
    """A term's occurrence counts in toxic and clean texts, its toxic text ids, and its clean text count."""

    text: str
    toxic_uses: int
    clean_uses: int
    toxic_texts: frozenset[int]
    clean_texts: int

    @property
    def probability(self) -> float:
        toxic_weight = _ATTRIBUTION_THRESHOLD * len(self.toxic_texts)
        prior = SEED_INSULTS.get(self.text, _NEW_TERM_PRIOR)
        return (toxic_weight + _PRIOR_DOCUMENTS * prior) / (
            toxic_weight + self.clean_texts + _PRIOR_DOCUMENTS
        )


def _select_covering_terms(terms: Iterable[_TermStats]) -> dict[str, float]:
    lexicon = dict(SEED_INSULTS)
    covered_ids = set()
    seen_sets = set()
    for term in terms:
        if term.text not in SEED_INSULTS:
            uncovered_uses = (
                term.toxic_uses
                * len(term.toxic_texts - covered_ids)
                / len(term.toxic_texts)
            )
            redundant = term.toxic_texts in seen_sets or any(
                term.text[:n] + STEM_MARK in lexicon for n in STEM_LENGTHS
            )
            if redundant or uncovered_uses <= _MIN_PRECISION * (
                uncovered_uses + term.clean_uses
            ):
                continue
        lexicon[term.text] = term.probability
        seen_sets.add(term.toxic_texts)
        if term.probability >= THRESHOLD:
            covered_ids |= term.toxic_texts
    return lexicon
