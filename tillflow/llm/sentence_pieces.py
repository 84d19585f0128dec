"""SentencePiece encoding and decoding of a corpus.

Texts are split into *words* at boundaries that no piece can span, so words can be encoded independently.
Each distinct word in the corpus is segmented once by the relational ``lattice``. Document blocks request
the token ids for their words and reassemble the responses in order; see ``blocks``. Texts are never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from tillflow.llm.blocks import (
    BLOCK_BYTES,
    BlockStore,
    compress_array,
    pack_column,
    compress_payloads,
    shard_bounds,
    decompress_array,
    unpack_all,
    decompress_payloads,
)
from tillflow.llm.lattice import MAX_WORD_LENGTH, SPACE_MARK, Pieces, segment_words
from tillflow.llm.text import hash_words, let, lengths_to_offsets, null_to_empty
from tillflow.sources.scratch import (
    bucket_count,
    materialize_bucketed,
    minimize_disk_usage,
)

# Sentinels: a byte that never occurs in UTF-8, and an out-of-vocabulary private-use character.
_SEPARATOR = b"\xff"
_UNKNOWN_CHAR = "\U0010fffd"

_BYTEWISE, _BEYOND_BYTES = "ISO-8859-1", chr(256)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_safe_splits(pieces: Pieces) -> np.ndarray:
    """Return a mask of the byte pairs that fall on a character boundary and do not occur inside any piece."""
    is_safe = np.arange(2**16) & 0xC0 != 0x80
    is_safe[
        _byte_pairs(
            np.frombuffer(_SEPARATOR.join(map(str.encode, pieces.ids)), np.uint8)
        )
    ] = False
    return is_safe


def _decode_requested_words(asks: pa.Table) -> pa.ListArray:
    return pc.split_pattern(
        decompress_payloads(asks["words"], np.uint8), _SEPARATOR
    ).cast(pa.list_(pa.string()))


def _distinct_words(asks: pa.Table) -> pa.Table:
    words = _decode_requested_words(asks).flatten().unique()
    words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH))
    return pa.table({"shard": pa.repeat(asks["shard"][0], len(words)), "word": words})


def _to_single_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _split_into_words(
    docs: pa.RecordBatch, model: SentencePieceProcessor, safe_cuts: np.ndarray
) -> pa.RecordBatch:
    """Dictionary-encode a block as distinct ``words``, per-word ``codes``, and the offset of each text's first word."""
    texts = [
        model.normalize(text.as_py()).replace(SPACE_MARK, " ").encode()
        for text in docs["text"]
    ]
    text_offsets = lengths_to_offsets(np.array([*map(len, texts)]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = safe_cuts[_byte_pairs(data)]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    encoded = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return pa.record_batch(
        {
            "rows": _to_single_list(docs["row"]),
            "words": _to_single_list(encoded.dictionary),
            "codes": [compress_array(encoded.indices.to_numpy())],
            "first_words": [
                compress_array(np.searchsorted(word_offsets, text_offsets))
            ],
        }
    )


@dataclass(frozen=True)
class _WordExchange:
    """Request/response steps between blocks and shards that encode words and reassemble their token ids in order."""

    model: SentencePieceProcessor
    shards: int

    def _shards_of(self, words: pa.Array) -> np.ndarray:
        return (hash_words(words) % self.shards).astype(np.min_scalar_type(self.shards))

    def ask(self, block: pa.RecordBatch) -> pa.Table:
        """Partition a block's distinct words into one request payload per shard."""
        distinct_words = block["words"].flatten().cast(pa.binary())
        shard_ids = self._shards_of(distinct_words)
        sort_indices = np.argsort(shard_ids, kind="stable")
        shard_ids, offsets = shard_bounds(shard_ids[sort_indices])
        payloads = pc.binary_join(
            pa.ListArray.from_arrays(offsets, distinct_words.take(sort_indices)),
            _SEPARATOR,
        )
        return pa.table(
            {"shard": shard_ids, "words": compress_payloads(payloads, np.uint8)}
        )

    def _encode_overlong(self, word: str) -> list[int]:
        """Encode a word directly with the model, omitting the dummy prefix space."""
        return self.model.encode(_UNKNOWN_CHAR + word)[
            len(self.model.encode(_UNKNOWN_CHAR)) :
        ]

    def answer(self, asks: pa.Table, lexicon: pa.Table) -> pa.Table:
        """Return the token ids and per-word token counts for each request."""
        requested_words = _decode_requested_words(asks)
        words = requested_words.flatten()
        long_words = words.filter(
            pc.greater(pc.utf8_length(words), MAX_WORD_LENGTH)
        ).unique()
        long_word_ids = pa.array(
            [self._encode_overlong(word.as_py()) for word in long_words],
            lexicon["ids"].type,
        )
        word_indices = pc.index_in(
            words, pa.concat_arrays([*lexicon["word"].chunks, long_words])
        )
        ids = pa.concat_arrays([*lexicon["ids"].chunks, long_word_ids]).take(
            word_indices
        )
        request_offsets = requested_words.offsets.to_numpy()
        return pa.table(
            {
                "block": asks["block"],
                "shard": asks["shard"],
                "ids": pack_column(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[request_offsets]
                ),
                "counts": pack_column(ids.value_lengths().to_numpy(), request_offsets),
            }
        )

    def assemble(self, block: pa.RecordBatch, responses: pa.Table) -> pa.Table:
        """Reassemble the shard responses into token ids for each text in the block."""
        codes = decompress_array(block["codes"][0], np.int32)
        text_offsets = decompress_array(block["first_words"][0], np.int64)
        inverse_indices = np.argsort(
            np.argsort(self._shards_of(block["words"].flatten()), kind="stable")
        )
        responses = responses.sort_by("shard")
        counts, ids = (
            unpack_all(responses[name], np.int32) for name in ("counts", "ids")
        )
        ids_by_word = (
            pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)
            .take(inverse_indices)
            .take(codes)
        )
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )
        return pa.table({"row": block["rows"].flatten(), "ids": ids_by_text})


def _materialize_by_shard(df: DataFrame) -> DataFrame:
    return materialize_bucketed(
        df.repartition(bucket_count(df.sparkSession), "shard"), "shard"
    )


def encode(
    docs: DataFrame, model_path: str, block_bytes: int = 2 * BLOCK_BYTES
) -> DataFrame:
    """Replace each row's ``text`` with its token ``ids`` from the given model, without BOS or EOS tokens.

    Null and empty texts yield no ids. All rows, including duplicates, and all other columns are preserved.
    At least one other column is required, and an existing ``ids`` column is overwritten. Texts may be of any
    length. A run of more than 255 characters with no safe split point is too long for the lattice fold, so the
    model encodes it directly. Models with user-defined symbols are not supported.
    """
    spark = docs.sparkSession
    model = SentencePieceProcessor(model_file=model_path)
    pieces = Pieces.of(model)
    input_df = docs.drop("ids").select(
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
        F.struct("*").dropFields("text").alias("row"),
    )
    with minimize_disk_usage(spark):
        blocks = BlockStore(
            input_df,
            block_bytes,
            partial(
                _split_into_words, model=model, safe_cuts=_find_safe_splits(pieces)
            ),
        )
        exchange = _WordExchange(model, max(blocks.count, 1))
        requests_df = _materialize_by_shard(
            blocks.map(exchange.ask, "shard long, words binary")
        )
        words_df = requests_df.groupBy("shard").applyInArrow(
            _distinct_words, "shard long, word string"
        )
        lexicon_df = _materialize_by_shard(segment_words(words_df, pieces))
    responses_df = (
        requests_df.groupBy("shard")
        .cogroup(lexicon_df.groupBy("shard"))
        .applyInArrow(
            lambda requests, lexicon: exchange.answer(requests, lexicon),
            "block long, shard long, ids binary, counts binary",
        )
    )
    schema = StructType([input_df.schema["row"]]).add("ids", ArrayType(IntegerType()))
    return blocks.map_with(responses_df, exchange.assemble, schema).select(
        "row.*", "ids"
    )


def _piece_to_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes([int(piece[1:-1], 16)])
    is_special = model.is_control(token_id) or model.is_unknown(token_id)
    return (
        model.decode([token_id]) if is_special else piece.replace(SPACE_MARK, " ")
    ).encode()


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode arrays of token ids back to the original text, as normalized by the model.

    As in SentencePiece, the whitespace marker U+2581 decodes to a space. Null input returns null. Control
    ids produce no output; null elements, out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    model = SentencePieceProcessor(model_file=model_path)
    # A piece may be a partial UTF-8 sequence, so concatenate pieces as one character per byte and decode afterwards.
    serialized_vocab = _BEYOND_BYTES.join(
        _piece_to_bytes(model, token_id).decode(_BYTEWISE)
        for token_id in range(model.vocab_size())
    )
    vocab = F.split(F.lit(serialized_vocab), _BEYOND_BYTES)
    replacement_char = "\ufffd".encode().decode(_BYTEWISE)
    joined_pieces = F.array_join(
        F.transform(ids, lambda token_id: F.get(vocab, token_id)), "", replacement_char
    )
    text = F.make_valid_utf8(F.encode(joined_pieces, _BYTEWISE).cast("string"))
    if not model.normalize("a").startswith(SPACE_MARK):
        return text
    return let(
        text,
        lambda text: F.when(text.startswith(" "), F.substr(text, F.lit(2))).otherwise(
            text
        ),
    )
