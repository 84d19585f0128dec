"""Tests for lattice tokenization: SentencePiece parity, brute-force comparison and round trips."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows, make_df
from tillflow.llm import queries
from tillflow.llm.lattice import Pieces, segment_words
from tillflow.llm.sentence_pieces import decode, encode


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


def test_encode_matches_sentencepiece_and_round_trips(spark, model_path):
    rng = random.Random(1)
    alphabets = [
        "ab ",
        " \n\t",
        "  a",
        "-=_. ",
        "the ionstrá",
        "中文é\U0001f600́\x00 9",
        "<s>/unk",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(90)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    texts += [" " * length + "x" for length in range(40)]
    texts += [
        "a" * 254,
        "a" * 255,
        "start " + "ab" * 50_000 + " " * 1000 + "end",
        "long text " * 30_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    model = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows), "ids"),
        model_path,
        block_bytes=30_000,
    )
    assert collect_sorted_rows(
        encoded_df.withColumn("decoded", decode("ids", model_path))
    ) == collect_sorted_rows(
        (doc_id, *CONFLICTING_COLUMNS, model.encode(text or ""), text or "")
        for doc_id, text in rows
    )


def test_segment_words_finds_most_likely_unigram_segmentation(spark):
    rng = random.Random(2)
    vocabulary = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)),
        }
    )
    piece_to_id = {piece: 300 + index for index, piece in enumerate(vocabulary)}
    scores = {piece: -rng.uniform(1, 9) for piece in vocabulary}
    # 'c' is not in the vocabulary, so it uses byte fallback with a score penalty.
    id_to_piece = {token_id: piece for piece, token_id in piece_to_id.items()} | {
        ord("c"): "c"
    }
    all_scores = scores | {"c": min(scores.values()) - 10}

    def best_score(word):
        return max(
            (
                all_scores[piece] + best_score(word[len(piece) :])
                for piece in all_scores
                if word.startswith(piece)
            ),
            default=0,
        )

    word_rows = {
        ("".join(rng.choices("abc", k=rng.randint(1, 11))),) for _ in range(200)
    }
    segmented = segment_words(
        make_df(spark, "word string", word_rows), Pieces(piece_to_id, scores, False, 0)
    ).collect()
    assert len(segmented) == len(word_rows)
    for word, token_ids in segmented:
        assert "".join(map(id_to_piece.get, token_ids)) == word
        assert sum(
            all_scores[id_to_piece[token_id]] for token_id in token_ids
        ) == pytest.approx(best_score(word))


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    hello_ids = SentencePieceProcessor(model_file=model_path).encode("Hello")
    lead_byte_id = 3 + 0xE4
    id_sequences = [None, [], [1, *hello_ids, 2], [-1, None, 32_000], [lead_byte_id]]
    decoded = (
        make_df(spark, "ids array<int>", zip(id_sequences))
        .select(decode("ids", model_path))
        .collect()
    )
    assert [text for (text,) in decoded] == [None, "", "Hello", "\ufffd" * 3, "\ufffd"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_no_token_ids(spark, model_path, rows):
    assert collect_sorted_rows(encode(documents(spark, rows), model_path)) == [
        (doc_id, ()) for doc_id, _ in rows
    ]


def test_round_trip_query_matches_sentencepiece_on_sample_data(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    actual_df = queries.piece_round_trip(spark, data_dir("sf0.001")).select(
        "doc_id", "ids", "round_trip"
    )
    expected = [
        (doc_id, model.encode(text), True)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected)
