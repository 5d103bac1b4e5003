import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxclock.llm import queries, simple8b
from boxclock.llm.arrays import lengths_to_offsets
from boxclock.llm.byte_bpe import read_byte_bpe
from boxclock.llm.token_files import (
    read_token_files,
    read_token_slices,
    write_token_files,
)
from tests.llm.corpus import documents, edge_case_rows, random_words, sample_rows
from tests.support import collect_rows, sorted_rows

VALUES = st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1))
RUNS = st.tuples(VALUES, st.sampled_from([1, 1, 2, 7, 130]))
BLOCKS = st.lists(RUNS, max_size=12).map(
    lambda runs: [value for value, count in runs for _ in range(count)]
)


@given(st.lists(BLOCKS, max_size=5))
@settings(deadline=None, database=None, derandomize=True)
def test_simple8b_round_trips_full_stream_and_individual_blocks(blocks):
    values = [value for block in blocks for value in block]
    lengths = np.array([len(block) for block in blocks], int)
    words, offsets = simple8b.pack(
        np.array(values, np.uint64), lengths_to_offsets(lengths)
    )
    assert simple8b.unpack(words)[0].tolist() == values
    assert [
        simple8b.unpack(words[start:end])[0].tolist()
        for start, end in zip(offsets, offsets[1:])
    ] == blocks


@pytest.mark.parametrize(
    ("values", "words"),
    [
        ([0] * 120, [1 << 60]),
        ([1] * 60, [(3 << 60) - 1]),
        ([1, 2, 3, 32_767], [12 << 60 | 32_767 << 45 | 3 << 30 | 2 << 15 | 1]),
        ([1, 2, 3, 32_768], [13 << 60 | 3 << 40 | 2 << 20 | 1, 15 << 60 | 32_768]),
        ([9 << 60 | 5], [9, 15 << 60 | 5]),
    ],
)
def test_simple8b_uses_densest_selector_and_escapes_wide_values(values, words):
    assert (
        simple8b.pack(np.array(values, np.uint64), np.array([0, len(values)]))[
            0
        ].tolist()
        == words
    )


def test_token_files_store_full_text_token_ids_in_order(
    spark, as_on_a_cluster, tmp_path, whole_text_ids
):
    rng = random.Random(9)
    fragments = [*"ab1.é日🙂  \n\n\t  　\x85\x1c", "'s", "'ll", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    rows = [*zip(rng.sample(range(-2000, 2000), len(texts)), texts), *edge_case_rows()]
    write_token_files(documents(spark, rows, clashing=True), str(tmp_path), end_id=2)

    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = sorted_rows(
        (doc_id, [*whole_text_ids(text), 2]) for doc_id, text in rows
    )
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == expected
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert all(np.frombuffer(row.id_bytes, "<u4").tolist() == row.ids for row in stored)

    files = sorted(tmp_path.glob("shards/*.parquet"))
    shard_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and shard_doc_ids == [row.doc_id for row in stored] == [
        doc_id for doc_id, _ in expected
    ]


def test_reads_token_slices_within_and_across_blocks(spark, tmp_path, whole_text_ids):
    rows = [(length, " ".join(random_words(length, length))) for length in (0, 90, 600)]
    write_token_files(documents(spark, rows), str(tmp_path), end_id=50_256)
    for start, count in ((0, 3), (250, 300), (512, 256), (9000, 1), (256, 0)):
        expected = [
            (doc_id, [*whole_text_ids(text), 50_256][start : start + count])
            for doc_id, text in rows
        ]
        assert (
            collect_rows(read_token_slices(spark, str(tmp_path), start, count))
            == expected
        )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe("word_bpe_49k.json")


def test_token_file_checksums_on_sample_data(spark, sample, whole_text_ids):
    expected, start = [], 0
    for doc_id, text in sample_rows(spark, sample):
        ids = np.array([*whole_text_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_rows(queries.token_file_checksums(spark, sample)) == expected
