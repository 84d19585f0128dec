"""SentencePiece word segmentation using a relational lattice.

Each word is exploded into its substrings of bounded length. An equi-join with the piece table keeps
the substrings in the vocabulary, which form the edges of the word's lattice. The edges are grouped by word,
and ``aggregate`` folds the Viterbi recurrence over them.

For a unigram model, an edge's cost is its negative log probability. The scores of a BPE model are merge
ranks, and summing them would not reproduce the model's ids. A BPE edge's cost is instead the *list* of
merges that build its piece, and paths are compared by their sorted lists. BPE applies the best-ranked
merge at every step, so its result is the lexicographically smallest path, which the same fold finds.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillflow.functions.times import trunc_div
from tillflow.sources.scratch import materialize_with_metric

SPACE_MARK = "▁"
# A merge is packed into one integer: its rank, then one byte each for its end position and length.
MAX_WORD_LENGTH = 255
_PER_END, _PER_RANK = 2**8, 2**16
# A path step is packed similarly: a flag bit that sorts it after every merge, then end, length and piece id.
MAX_PIECES = 2**20
_STEP = 2**62
_PER_PLACE = 2**22
_NO_ID = 2**22 - 1

_UNKNOWN_PENALTY = 10.0
_CHARS_PER_TASK = 150_000


def _fixed_point_loss(log_probability: float) -> int:
    """Return the negative log probability in fixed point, at higher precision than the model's 32-bit scores."""
    return round(-log_probability * 2**32)


@dataclass(frozen=True)
class Pieces:
    """A vocabulary of piece ids and scores, with the space marker replaced by a plain space.

    Out-of-vocabulary characters use byte fallback starting at ``first_byte_id`` if it is set, else ``unknown_id``.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    is_bpe: bool
    first_byte_id: int | None
    unknown_id: int = 0

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Pieces":
        """Build a vocabulary from a model's normal pieces. All-integer scores are treated as BPE merge ranks."""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            index
            for index in range(model.vocab_size())
            if not any(check(index) for check in special_checks)
        )
        ids = {
            model.id_to_piece(index).replace(SPACE_MARK, " "): index
            for index in normal_ids
        }
        scores = {piece: model.get_score(index) for piece, index in ids.items()}
        first_byte_id = model.piece_to_id("<0x00>")
        is_bpe = all(score.is_integer() for score in scores.values())
        return cls(
            ids,
            scores,
            is_bpe,
            first_byte_id if model.is_byte(first_byte_id) else None,
            model.unk_id(),
        )

    @cached_property
    def longest(self) -> int:
        """The number of characters in the longest piece."""
        return max(map(len, self.ids))

    def _merges(self, piece: str, ranks: Mapping[float, int]) -> list[int] | None:
        """Return the BPE merges that build a piece from its characters, or None if the piece is unreachable."""
        boundaries = list(range(len(piece) + 1))
        merges = []
        while len(boundaries) > 2:
            candidates = [
                (
                    ranks[self.scores[piece[start:end]]] * _PER_RANK
                    + end * _PER_END
                    + end
                    - start,
                    middle,
                )
                for start, middle, end in zip(
                    boundaries, boundaries[1:], boundaries[2:], strict=False
                )
                if piece[start:end] in self.scores
            ]
            if not candidates:
                return None
            merge, middle = min(candidates)
            merges.append(merge)
            boundaries.remove(middle)
        return merges

    def table(self) -> pa.Table:
        """Build the piece lookup table (piece, id, cost)."""
        if len(self.ids) > MAX_PIECES:
            raise ValueError(
                f"the piece table is broadcast, so it may hold at most {MAX_PIECES} pieces"
            )
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        costs = [
            (
                self._merges(piece, ranks)
                if self.is_bpe
                else _fixed_point_loss(self.scores[piece])
            )
            for piece in self.ids
        ]
        cost = pa.array(costs, pa.list_(pa.int64()) if self.is_bpe else pa.int64())
        ids = pa.array(self.ids.values(), pa.int32())
        return pa.table({"piece": list(self.ids), "id": ids, "cost": cost}).drop_null()


def _build_edges(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Add each word's lattice ``edges`` (step, length, shift, cost), sorted by end position and then length."""
    piece_table = words.sparkSession.createDataFrame(pieces.table())
    end, length = F.col("end"), F.col("length")
    unknown_cost = (
        F.array()
        if pieces.is_bpe
        else F.lit(_fixed_point_loss(min(pieces.scores.values()) - _UNKNOWN_PENALTY))
    )
    edge = F.struct(
        (
            _STEP
            + (end * _PER_END + length).cast("long") * _PER_PLACE
            + F.coalesce("id", F.lit(_NO_ID))
        ).alias("step"),
        length,
        ((end - length) * _PER_END).cast("long").alias("shift"),
        F.coalesce("cost", unknown_cost).alias("cost"),
    )
    return (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "length",
            F.explode(F.sequence(F.lit(1), F.least(end, F.lit(pieces.longest)))),
        )
        .withColumn("piece", F.col("word").substr(end - length + 1, length))
        .join(F.broadcast(piece_table), "piece", "left")
        .filter(F.col("id").isNotNull() | (length == 1))
        .groupBy(*words.columns)
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )


def _best_path(edges: Column, pieces: Pieces) -> Column:
    """Return the minimum-cost path as an array: its cost (a single loss or the sorted merges), then its steps.

    The accumulator holds the best paths to the latest positions, newest first. The fold is interpreted, which makes
    building structs and concatenating slow, so each path is a flat integer array that compares by cost.
    """

    def extend_path(path: Column, edge: Column, has_merges: bool) -> Column:
        extended = F.array_append(path, edge["step"])
        if not pieces.is_bpe:
            return F.array_prepend(
                F.slice(extended, 2, MAX_WORD_LENGTH), path[0] + edge["cost"]
            )
        with_merges = F.aggregate(
            edge["cost"],
            extended,
            lambda acc, merge: F.array_append(acc, merge + edge["shift"]),
        )
        return F.sort_array(with_merges) if has_merges else extended

    def relax_edge(paths: Column, edge: Column) -> Column:
        # The single-character edge comes first and initialises each position's path. Longer edges may improve it.
        initialised = F.array_prepend(paths, extend_path(paths[0], edge, False))
        best = F.least(paths[0], extend_path(paths[edge["length"]], edge, True))
        updated = F.array_prepend(F.slice(paths, 2, pieces.longest), best)
        return F.call_function("if", edge["length"] == 1, initialised, updated)

    initial_path = F.array() if pieces.is_bpe else F.array(F.lit(0))
    return F.aggregate(
        edges,
        F.array(initial_path).cast("array<array<long>>"),
        relax_edge,
        lambda paths: paths[0],
    )


def _path_to_piece_ids(path: Column, pieces: Pieces) -> Column:
    def decode_step(step: Column) -> Column:
        fallback_ids = F.array(F.lit(pieces.unknown_id))
        if pieces.first_byte_id is not None:
            end = trunc_div(step - _STEP, _PER_END * _PER_PLACE).cast("int")
            hex_bytes = F.regexp_extract_all(
                F.hex(F.col("word").substr(end, F.lit(1))), F.lit(".."), 0
            )
            fallback_ids = F.transform(
                hex_bytes,
                lambda byte: F.conv(byte, 16, 10).cast("int") + pieces.first_byte_id,
            )
        piece_id = (step % _PER_PLACE).cast("int")
        return F.when(piece_id == _NO_ID, fallback_ids).otherwise(
            F.array_repeat(piece_id, 1)
        )

    return F.flatten(F.transform(F.filter(path, lambda x: x >= _STEP), decode_step))


def segment_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the piece ``ids`` to distinct rows whose ``word`` has 1 to ``MAX_WORD_LENGTH`` characters.

    Words are repartitioned first, based on their total size, so the far more numerous edges neither shuffle nor spill.
    """
    words, total_chars = materialize_with_metric(words, F.sum(F.length("word")))
    num_partitions = max(
        (total_chars or 0) // _CHARS_PER_TASK + 1,
        words.sparkSession.sparkContext.defaultParallelism,
    )
    ids = _path_to_piece_ids(_best_path(F.col("edges"), pieces), pieces)
    return _build_edges(words.repartition(num_partitions, "word"), pieces).select(
        *words.columns, ids.alias("ids")
    )
