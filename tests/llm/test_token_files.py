"""Test that token IDs round-trip through token files, using both bulk reads and random access."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from affinity.llm import addressable_codes
from affinity.llm.jobs import export_token_ids
from affinity.llm.token_files import TokenFile, read_token_files, write_token_files
from affinity.llm.tokens import EncodedBatch
from tests.llm.samples import (
    documents,
    sort_by_id_and_text,
    make_edge_case_rows,
    stored,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 511, 512, 513, 5000])
@pytest.mark.parametrize("bits", [1, 8, 9, 16, 32])
def test_codes_round_trip_with_bulk_and_random_access(size, bits):
    rng = np.random.default_rng([size, bits])
    values = (
        rng.integers(2**bits, size=size) >> rng.integers(bits, size=size)
    ).astype(np.uint32)
    values[:1] = 2**bits - 1
    levels = addressable_codes.encode(values)
    positions = rng.permutation(size)
    assert addressable_codes.decode(levels).tolist() == values.tolist()
    assert (
        addressable_codes.values_at(levels, positions).tolist()
        == values[positions].tolist()
    )


def test_rejects_corrupt_files_and_out_of_range_positions():
    batch = EncodedBatch(
        np.arange(1000, dtype=np.uint32), np.array([1000]), np.array([])
    )
    content = TokenFile.of(pa.array([7]), [batch]).to_bytes()
    assert TokenFile.parse(content).tokens_at([999, 0]).tolist() == [999, 0]
    for corrupt_content in (b"", b"x" + content, content[:12], content[:-9]):
        with pytest.raises(ValueError):
            TokenFile.parse(corrupt_content)
    for position in (-1, 1000):
        with pytest.raises(IndexError):
            TokenFile.parse(content).tokens_at([position])


def test_edge_case_rows_round_trip(
    spark, tmp_path, tokenizer_path, ids_of, either_route
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        output_dir,
        tokenizer_path,
        range_bytes=20_000,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, ids_of(text))
        for doc_id, text, _ in sort_by_id_and_text(make_edge_case_rows())
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for _, ids in expected]
    ).tolist()

    paths = sorted(
        tmp_path.glob("tokens/*/*/part-*"),
        key=lambda path: int(path.parts[-3].partition("=")[2]),
    )
    files = [TokenFile.open(path) for path in paths]
    random_access_ids = np.concatenate(
        [file.tokens_at(np.arange(file.bounds[-1])) for file in files]
    )
    assert len(files) > 3 and random_access_ids.tolist() == [
        token for _, ids in expected for token in ids
    ]


def test_empty_table(spark, tmp_path, tokenizer_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), tokenizer_path)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_job_round_trips_using_under_two_bytes_per_token(
    spark, small_dir, tmp_path, ids_of
):
    actual = sorted(
        map(tuple, export_token_ids(spark, small_dir, out_dir=str(tmp_path)).collect())
    )
    expected, start = [], 0
    for row in sorted(stored(small_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert actual == expected
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("tokens/*/*/part-*"))
        < 1.6 * start
    )
