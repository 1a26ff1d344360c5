"""Test that each pipeline stage's output feeds the next. All documents, including the toxic one, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from affinity.cli import main
from affinity.jobs import discover_jobs
from affinity.llm import jobs
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_injected_documents_are_dropped_at_expected_stage(
    spark, medium_dir, tmp_path, ids_of
):
    rows = stored(medium_dir, "documents")
    clean_ids = [
        row["doc_id"]
        for row in stored(medium_dir, "labels")
        if row["quality"] and not row["toxic"]
    ]
    base_doc = max(
        (row for row in rows if row["doc_id"] in clean_ids),
        key=lambda row: row["n_chars"],
    )
    injected_texts = {
        "toxicity": base_doc["text"] + " You worthless idiot.",
        "quality": generate_text(200).replace(" ", "### "),
        "near_duplicates": base_doc["text"] + " end",
    }
    rows += [
        base_doc | {"doc_id": 5000 + n, "text": text}
        for n, text in enumerate(injected_texts.values())
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{medium_dir}/labels.parquet")

    segments = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_outputs = {
        name: pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(table.column_names == COLUMNS for table in stage_outputs.values())
    ids_by_stage = [
        {row["doc_id"] for row in rows},
        *(set(table["doc_id"].to_pylist()) for table in stage_outputs.values()),
    ]
    for i in range(len(injected_texts)):
        assert (
            ids_by_stage[i + 1] < ids_by_stage[i]
            and 5000 + i in ids_by_stage[i] - ids_by_stage[i + 1]
        )
    assert (
        len(ids_by_stage[2] & set(clean_ids)) > 0.95 * len(clean_ids)
        and base_doc["doc_id"] in ids_by_stage[3]
    )

    deduplicated, mixed = (
        stage_outputs[name].to_pylist() for name in ("near_duplicates", "mixing")
    )
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in table)
        for table in (deduplicated, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 10
        and max(Counter(row["doc_id"] for row in mixed).values()) == 2
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    packed = Counter(
        (segment.doc_id, segment.doc_tokens)
        for segment in segments
        if segment.start == 0
    )
    assert packed == Counter((row["doc_id"], len(ids_of(row["text"]))) for row in mixed)


def test_stages_handle_edge_case_rows_and_extra_columns(spark, small_dir):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
        "lang", F.lit(None).cast("string")
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, df, small_dir)
        assert result_df.collect() and (
            result_df.columns == df.columns or name == "packing"
        )


def test_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_command_line(spark, small_dir, capsys):
    assert (
        main(
            ["count_tokens", small_dir, "--limit", "0", "--rows", "1"],
            {"Training data": discover_jobs(jobs)},
        )
        == 0
    )
    assert capsys.readouterr().out.split()[3::4] == ["over_limit", "True"]
