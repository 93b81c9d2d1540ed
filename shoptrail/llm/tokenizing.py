"""Text tokenization with a pretrained tokenizer from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm.batches import (
    Words,
    bounded_slices,
    iter_chunks,
    from_binary,
    sizes_to_offsets,
    span_indices,
    to_binary,
)
from shoptrail.llm.columns import select_id_and_text

# Token ids are packed into binary values as little-endian uint32, which Spark treats as opaque bytes.
ID_TYPE = "<u4"
ID_BYTES = 4

# A worker clears its cache of encoded words once it exceeds this size.
MAX_CACHE_BYTES = 32 * 2**20
# Limit the input per call, as the library allocates over 100 bytes for each token it returns.
_BYTES_PER_CALL = 2**12

_IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, ".,;:!?")
)
_PROBE = (
    " It's 12  o'clock,\tÉcole\n\nof 3.5 things... i.e., (really)! So: why?! Yes; no! "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in each value of a packed binary column."""
    return (F.length(ids) / ID_BYTES).cast("long")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and untruncated token ``ids`` for each row, appending ``end_id`` but no other special tokens.

    Null or empty text yields only ``end_id``. The tokenizer is broadcast, so only the driver needs the file.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = (
        _WordEncoder if _encodes_words_independently(tokenizer) else _TextEncoder
    )
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = encoder_cls(
                    Tokenizer.from_str(broadcast_state.value["definition"])
                )
            ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
            terminated_ids = to_binary(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": terminated_ids})

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, ids binary"
    )


def _pre_tokenize(texts: pa.StringArray) -> Words:
    """Split on whitespace and before punctuation that follows a letter, greatly reducing the distinct word count."""
    content, sizes = from_binary(texts.cast(pa.binary()), "u1")
    punct_indices = np.flatnonzero(_IS_MARK[content[1:]]) + 1
    split_indices = punct_indices[_IS_LETTER[content[punct_indices - 1]]]
    offsets = sizes_to_offsets(sizes)
    spaced = to_binary(
        np.insert(content, split_indices, ord(" ")),
        offsets + np.searchsorted(split_indices, offsets),
    )
    return Words.of(spaced.view(pa.string()))


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer has an end-of-word suffix, drops whitespace and encodes words without context."""
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    probe = _PROBE + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    per_word_ids, full_text_ids = (
        cls(tokenizer).encode(pa.array([probe]))[0]
        for cls in (_WordEncoder, _TextEncoder)
    )
    return np.array_equal(per_word_ids, full_text_ids)


class _TextEncoder:
    """Encodes one full text at a time. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(self._tokenizer.encode(t, add_special_tokens=False).ids, ID_TYPE)
            for t in texts.to_pylist()
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _WordEncoder:
    """Encodes texts from cached per-word token ids, which is several times faster than ``_TextEncoder``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        words = _pre_tokenize(texts)
        cache_indices = self._places(words.distinct)
        is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
        for mask, encode_fn in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_apart),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._learn(words.distinct.take(cache_misses), encode_fn)

        cache_indices = cache_indices[words.codes]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            span_indices(sizes_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, sizes_to_offsets(lengths)[sizes_to_offsets(words.counts)]

    def _forget(self) -> None:
        self._words, self._ids, self._lengths = (
            pa.array([], pa.string()),
            np.zeros(0, ID_TYPE),
            np.zeros(0, np.int64),
        )

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Return each distinct word's cache index, or -1. Builds the hash table on ``words``, the smaller side."""
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        return indices

    def _learn(
        self,
        words: pa.StringArray,
        encode_fn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        slices = bounded_slices(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        ids, lengths = zip(
            (self._ids, self._lengths),
            *(encode_fn(word_list[word_slice]) for word_slice in slices),
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as pre-tokenized input, returning the token ids and the token count per word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string (2x faster), falling back to ``_encode_apart`` unless each has one end-of-word token."""
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids,
            ID_TYPE,
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._encode_apart(words)
        )
