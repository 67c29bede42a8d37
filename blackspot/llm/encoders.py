"""A common interface for public tokenizers, including split points that preserve a text's tokenization."""

import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from blackspot.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    batch_by_size,
    iter_values,
    concat_ranges,
    get_binary_buffers,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# The tokenizer libraries use a few hundred bytes of memory per input byte in each call.
_BYTES_PER_CALL = 2**16
_WORDS_PER_PHRASE = 64
_WORD_TABLE_BYTES = 12 * 2**20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_encoder(
    spark: SparkSession, path: str
) -> "SentencePieceEncoder | JsonEncoder":
    """Broadcast a SentencePiece ``.model`` or tokenizers ``.json`` file and return an encoder for it."""
    encoder_classes = {".model": SentencePieceEncoder, ".json": JsonEncoder}
    file = Path(path)
    if file.suffix not in encoder_classes:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(encoder_classes)}: {path}"
        )
    return encoder_classes[file.suffix](spark.sparkContext.broadcast(file.read_bytes()))


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model. Does not add BOS or EOS tokens."""

    def __init__(self, model: Broadcast):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        """Character pairs that are adjacent in at least one vocabulary piece."""
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return {pair for piece in pieces for pair in pairwise(piece)}

    @cached_property
    def _keeps_characters(self) -> bool:
        """Whether characters round-trip without being normalized or mapped to the unknown token."""
        probe = (
            "A\N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT}\t\x01  \U000f0000"
        )
        return self._processor.decode(self._processor.encode(probe)) == probe

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(list(texts), num_threads=1)]

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        return _concat_with_offsets(
            [np.array(self._processor.encode(text), dtype=np.uint32) for text in texts]
        )

    def next_cut(self, text: str, start: int) -> int:
        """Return the first position at or after ``start`` that no token can span, or ``len(text)`` if none is found."""
        for pos in range(start, len(text)):
            prev_char, next_char = text[pos - 1 : pos + 1].replace(" ", _SPACE_MARK)
            is_word_end = prev_char.isalnum() and next_char == _SPACE_MARK
            if (is_word_end or self._keeps_characters) and (
                prev_char,
                next_char,
            ) not in self._joinable:
                return pos
        return len(text)


class JsonEncoder:
    """Encoder backed by the ``tokenizers`` library. Does not add special tokens, truncate or pad."""

    _WORD_END = re.compile(r"(?<=\S)[ \n]")

    def __init__(self, definition: Broadcast):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_word_ends(self) -> bool:
        """Whether this is a plain byte-level tokenizer, whose tokens never span a word and its trailing whitespace."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                re.search(r"[^!-~]|[.,]", token.content) or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    @cached_property
    def _known_words(self) -> "_WordTable":
        return _WordTable()

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text.

        Most words repeat, so when it is safe to split on words, each distinct word is encoded once and cached.
        """
        if not self._splits_at_word_ends:
            return _concat_with_offsets([self._encode([text]) for text in texts])
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _is_word_boundary(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, token_counts = self._known_words.ids(
            to_binary_array(data, word_offsets), self._encode_words
        )
        return (
            ids,
            lengths_to_offsets(token_counts)[word_offsets.searchsorted(text_offsets)],
        )

    def next_cut(self, text: str, start: int) -> int:
        """Return the first position at or after ``start`` that no token can span, or ``len(text)`` if none is found."""
        match = self._splits_at_word_ends and self._WORD_END.search(text, start)
        return match.start() if match else len(text)

    def _encode(self, texts: Sequence[bytes]) -> np.ndarray:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), dtype=np.uint32
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating them wherever the tokenizer will re-split them to reduce per-input overhead."""
        data, offsets = get_binary_buffers(words)
        is_phrase_boundary = ~_is_word_boundary(data)[offsets]
        is_phrase_boundary[::_WORDS_PER_PHRASE] = True
        phrases = iter_values(to_binary_array(data, offsets[is_phrase_boundary]))
        ids, _ = _concat_with_offsets(
            [self._encode(batch) for batch in batch_by_size(phrases, _BYTES_PER_CALL)]
        )
        return ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)


class _WordTable:
    """Per-task cache of words and their token IDs, cleared when it exceeds its size limit."""

    def __init__(self):
        self._clear()

    def ids(self, words: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-word token counts. Only cache misses are passed to ``encode``."""
        if self._words.nbytes > _WORD_TABLE_BYTES:
            self._clear()
        dict_encoded = words.dictionary_encode()
        # Build the hash table from the batch (the smaller side) and probe it with the cached words.
        batch_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._add(new_words, *encode(new_words))
        cache_indices = cache_indices[dict_encoded.indices.to_numpy()]
        token_counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        return (
            self._ids[concat_ranges(self._bounds[cache_indices], token_counts)],
            token_counts,
        )

    def _add(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(self._bounds, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)

    def _clear(self) -> None:
        self._words, (self._ids, self._bounds) = pa.array(
            [], pa.binary()
        ), _concat_with_offsets([])


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Flag UTF-8 offsets where a space or newline follows a visible character, or ``.`` or ``,`` follows a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_boundary


def _concat_with_offsets(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, dtype=np.uint32), *arrays]), lengths_to_offsets(
        [len(array) for array in arrays]
    )
