"""Bulk encoding of text to token ids using a ``tokenizers`` definition file."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tillflow.llm.text import lengths_to_offsets, split_words

_ID_LISTS = pa.list_(pa.uint32())
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 500

# Match a run of Latin letters and a run of punctuation, excluding apostrophes and special-token brackets.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_MARKS = "[!-&(-/:;?]+"
_PROBE = " It's  TWO\tWords,\n3 of\r\nthém?! "
_PROBE_RUNS = "It's two words , 3 of thém ?!"


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


class TextEncoder:
    """Encodes texts as token ids without adding special tokens.

    A probe string detects whether the tokenizer ignores whitespace and case, encodes runs of letters and
    punctuation separately, and adds an end-of-word suffix. If so, each distinct run is encoded once and stored
    in a bounded cache, which is several times faster. Otherwise, each text is encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Disable the BPE cache: it outlives the model, so a reused worker would leak memory on every task.
            self._tokenizer.model._resize_cache(0)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._goes_by_run = suffix and self._ids(_PROBE) == [
            *chain.from_iterable(map(self._ids, _PROBE_RUNS.split()))
        ]
        if self._goes_by_run:
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._ends_run = np.array([token.endswith(suffix) for token in tokens])
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        if not self._goes_by_run:
            return self._one_by_one(texts)
        words, word_counts = split_words(texts)
        dict_array = words.dictionary_encode()
        is_simple_word = pc.match_substring_regex(
            dict_array.dictionary, f"^{_LETTERS}(?:{_MARKS})?$"
        )
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(dict_array.dictionary), f"{_MARKS}$", r" \0"
        )
        runs, run_counts = split_words(
            pc.if_else(is_simple_word, normalized, dict_array.dictionary)
        )
        return _concat_lists(
            _concat_lists(self._remembering(runs), run_counts).take(dict_array.indices),
            word_counts,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids(text.as_py()), np.uint32) for text in texts], _ID_LISTS
        )

    def _together(self, runs: pa.Array) -> pa.ListArray:
        """Encode runs in batches, then split the token ids at the end-of-word markers."""
        run_texts = runs.to_numpy(zero_copy_only=False)
        batches = (
            " ".join(run_texts[i : i + _WORDS_PER_CALL])
            for i in range(0, len(runs), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        ends = np.flatnonzero(self._ends_run[ids]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(runs)
            else self._one_by_one(runs)
        )

    def _remembering(self, words: pa.Array) -> pa.ListArray:
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        misses = dict_array.dictionary[len(self._words) :]
        is_run = pc.match_substring_regex(
            misses, f"^(?:{_LETTERS}|{_MARKS})$"
        ).to_numpy(zero_copy_only=False)
        new_ids = pa.concat_arrays(
            [
                self._one_by_one(misses.filter(~is_run)),
                self._together(misses.filter(is_run)),
            ]
        )
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                new_ids.take(np.argsort(np.argsort(is_run, kind="stable"))),
            ]
        )
        input_indices = dict_array.indices[len(self._words) :]
        self._words, self._word_ids = (
            dict_array.dictionary[:_REMEMBERED_WORDS],
            word_ids[:_REMEMBERED_WORDS],
        )
        return word_ids.take(input_indices)
