"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tenorlake.llm.arrays import to_binary_array, flatten_to_bytes

# Binary output columns use this dtype for ids, regardless of the width used in transit or storage.
RESULT_ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
# Uncached words are tokenized in batches, each word followed by this separator as its own token.
_WORD_SEPARATOR = "\x01"
_WORDS_PER_RUN = 64
# Per-word tokenization is used only if it matches whole-text tokenization on this text.
_PROBE_TEXT = (
    "It's one of the 12 345 tests:  Ünï çödé.\n\nNew line, \t tab  (a) 語 b\n c \n"
)

# Possible final bytes of a UTF-8 whitespace character. No whitespace character is above U+3000 or
# has a lead byte from C3 to DF.
_IS_WHITESPACE_END_BYTE = np.zeros(256, bool)
_IS_WHITESPACE_END_BYTE[
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ]
] = True


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Tokenizes texts inside Spark tasks, appending ``end_id`` to each.

    The vocabulary is broadcast, so executors do not need the file. Each worker caches token ids
    per word, which gives the same ids as calling the tokenizer directly but is many times faster.
    With ``specials_as_text``, special token strings are treated as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._specials_as_text = specials_as_text
        self._marks = _get_split_punctuation(tokenizer)
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null ``texts`` and their boundary offsets."""
        # Workers retain broadcast values across tasks, so the word cache is stored there.
        worker_state = self._shared.value
        if "known" not in worker_state:
            cache_args = (
                worker_state["definition"],
                self.id_type,
                self._specials_as_text,
            )
            worker_state["known"] = _WordCache(*cache_args)
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = (
            text_offsets
            if self._marks is None
            else _find_word_boundaries(data, text_offsets, self._marks)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = worker_state["known"].ids_of(words.dictionary)
        id_bytes, encoded_offsets = flatten_to_bytes(encoded.take(words.indices))
        offsets = (
            encoded_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        ids = np.insert(id_bytes.view(self.id_type), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))


class _WordCache:
    """Caches token ids for the first words a worker sees, which include the frequent ones."""

    def __init__(self, definition: str, id_type: np.dtype, specials_as_text: bool):
        self._definition = definition
        self._specials_as_text = specials_as_text
        self._plain, self._marking = None, self._load()
        self._marking.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._id_type = id_type
        self._words = self._ids = pa.array([], pa.binary())

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode(cache_misses.cast(pa.string()))]
        )
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def _encode_alone(self, word: str) -> bytes:
        self._plain = self._plain or self._load()
        ids = self._plain.encode(word, add_special_tokens=False).ids
        return np.array(ids, self._id_type).tobytes()

    def _encode(self, words: pa.Array) -> pa.Array:
        has_separator = pc.match_substring(words, _WORD_SEPARATOR)
        delimited_words = pc.binary_join_element_wise(
            pc.if_else(has_separator, "", words), "", _WORD_SEPARATOR
        )
        data, offsets = flatten_to_bytes(delimited_words)
        batches = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1])
        )
        delimited_ids = []
        for batch in batches.cast(pa.string()).to_pylist():
            delimited_ids += self._marking.encode_batch_fast(
                [batch], add_special_tokens=False
            )[0].ids
        delimited_ids = np.array(delimited_ids, np.int64)
        word_ends = np.flatnonzero(
            delimited_ids == self._marking.token_to_id(_WORD_SEPARATOR)
        )
        ids = np.delete(delimited_ids, word_ends).astype(self._id_type)
        encoded = to_binary_array(
            ids, np.append(0, word_ends - np.arange(len(word_ends)))
        )
        fallback_ids = [
            self._encode_alone(word) for word in words.filter(has_separator).to_pylist()
        ]
        return pc.replace_with_mask(
            encoded, has_separator, pa.array(fallback_ids, pa.binary())
        )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, punctuation: bytes
) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at spaces or newlines known not to follow whitespace, and at
    ``punctuation`` that follows a lowercase ASCII letter.
    """
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list(punctuation + b" \n")] = True
    candidates = np.flatnonzero(is_delimiter[data[2:]]) + 2
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_non_space = ~_IS_WHITESPACE_END_BYTE[prev_byte] | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = after_letter | (
        after_non_space & (data[candidates] <= ord(" "))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _get_split_punctuation(tokenizer: Tokenizer) -> bytes | None:
    """Return the punctuation that is safe to split on, or ``None`` if texts cannot be split."""
    added_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(
        char for char in string.punctuation if char not in added_text
    ).encode()
    probe = f"{_PROBE_TEXT}{added_text} {'word'.join(string.punctuation)}"
    data, offsets = flatten_to_bytes(pa.array([probe]))
    words = (
        to_binary_array(data, _find_word_boundaries(data, offsets, punctuation))
        .cast(pa.string())
        .to_pylist()
    )
    expected, *per_word = (
        tokenizer.encode(text, add_special_tokens=False) for text in [probe, *words]
    )
    return (
        punctuation
        if expected.ids == [token for word in per_word for token in word.ids]
        else None
    )
