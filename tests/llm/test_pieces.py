import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from boxclock.llm import queries
from boxclock.llm.piece_model import PieceModel
from boxclock.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    encode_and_verify_pieces,
)
from boxclock.llm.word_cache import WordCache
from tests.llm.corpus import documents, edge_case_rows, sample_rows
from tests.support import collect_rows, sorted_rows


@pytest.fixture(scope="module")
def model_content(tokenizer_dir):
    return (tokenizer_dir / DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_content):
    return SentencePieceProcessor(model_proto=model_content)


def with_model_type(model_proto, model_type):
    """Override the model type by appending a trainer setting to the protobuf. Pieces and scores are unchanged."""
    return model_proto + bytes([0x12, 2, 0x18, model_type])


def random_texts(parts, count):
    rng = random.Random(6)
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


def test_ids_match_sentencepiece_and_round_trip(spark, library):
    parts = [*"aaeeinst  \n\t=-.1é日🙂𐍈", "the", "tion", "ing", "   ", "<s>", "<0x41>"]
    runs = [
        char * length + "x"
        for char in " a="
        for length in (*range(1, 40), 255, 256, 257, 1000)
    ]
    rows = [*enumerate(random_texts(parts, 3000) + runs), *edge_case_rows()]
    result = decode_pieces(encode_pieces(documents(spark, rows, clashing=True)))
    encoded = [
        (doc_id, text or "", library.encode(text or "")) for doc_id, text in rows
    ]
    expected = [(doc_id, ids, len(ids), text, "mine") for doc_id, text, ids in encoded]
    assert collect_rows(
        result, "doc_id", "piece_ids", "n_pieces", "decoded", "words"
    ) == sorted_rows(expected)


def test_literal_word_boundary_marker_is_encoded_as_space(spark, library):
    text = "a▁ b ▁▁c▁"
    result = encode_and_verify_pieces(documents(spark, [(1, text)]))
    assert collect_rows(result, "piece_ids", "round_trip") == [
        (library.encode(text), False)
    ]


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, tmp_path, model_content, library
):
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, 32_000)
    }

    def viterbi_score(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(
                max(
                    best[start] + scores[text[start:end]]
                    for start in range(end)
                    if text[start:end] in scores
                )
            )
        return best[-1]

    (tmp_path / "unigram.model").write_bytes(with_model_type(model_content, 1))
    texts = random_texts([*"aeinst.é", "the", "tion", " in", " re"], 300)
    for row in encode_pieces(
        documents(spark, list(enumerate(texts))), str(tmp_path / "unigram.model")
    ).collect():
        pieces = [library.id_to_piece(piece_id) for piece_id in row.piece_ids]
        normalized = library.normalize(row.text)
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            normalized,
            viterbi_score(normalized),
        )


def test_rejects_unsupported_model_types(model_content):
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(with_model_type(model_content, 4))


def test_decodes_arbitrary_ids(spark, library):
    rng = random.Random(0)
    valid_ids = [*range(131), *range(259, 1000)]
    sequences = [[1, 272, 2], [35, 272], [0, 272], [], [1]] + [
        rng.choices(valid_ids, k=6) for _ in range(300)
    ]
    edge_cases = {-1: (None, ""), -2: ([None, -5, 32_000], " ⁇ " * 3), -3: ([258], "�")}
    cases = edge_cases | {
        i: (ids, library.decode(ids)) for i, ids in enumerate(sequences)
    }
    rows = [(doc_id, ids) for doc_id, (ids, _) in cases.items()]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    )
    assert collect_rows(decoded, "doc_id", "decoded") == sorted(
        (doc_id, text) for doc_id, (_, text) in cases.items()
    )


def test_word_cache_stays_correct_under_eviction():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, max_bytes=2000)
    for batch in range(50):
        words = ["common", *(f"{batch}-{i % 20}" for i in range(40))]
        assert cache.encode(pa.array(words)).to_pylist() == [
            list(word.encode()) for word in words
        ]
    cache.encode(pa.array(["0-0"]))
    assert (cache_misses.count("common"), cache_misses.count("0-0")) == (1, 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_null_or_empty_texts(spark, rows):
    assert collect_rows(encode_and_verify_pieces(documents(spark, rows))) == [
        (doc_id, [], 0, True) for doc_id, _ in rows
    ]


def test_sample_matches_sentencepiece(spark, sample, library):
    expected = [
        (doc_id, library.encode(text), True)
        for doc_id, text in sample_rows(spark, sample)
    ]
    assert (
        collect_rows(
            queries.piece_encoding(spark, sample), "doc_id", "piece_ids", "round_trip"
        )
        == expected
    )
