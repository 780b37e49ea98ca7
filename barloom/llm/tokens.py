"""Encode batches of texts to token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barloom.llm.arrays import sizes_to_offsets
from barloom.llm.texts import binary_array, byte_class, flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")

# Bytes that cannot start a whitespace character in UTF-8.
_STARTS_WORD = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@]")
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 32
_MAX_CACHE_BYTES = 48 << 20


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across a space that starts a word, or from a letter to
    punctuation. For such tokenizers, each distinct word is encoded once per task and cached, which
    gives the same ids. The file is read on the driver and serialized with the tasks, so executors
    do not need access to it.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _supports_wordwise_encoding(json.loads(config_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = bytearray(_STARTS_WORD)
        self._ends_word = bytearray(_PUNCTUATION)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            self._starts_word[added_token.content.encode()[0]] = False
            for byte in added_token.content.encode():
                self._ends_word[byte] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        # Each task has one core, so the tokenizer's thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._by_word:
            return self._encode_each(texts.fill_null(""))
        data, offsets = flatten_bytes(texts)
        boundaries = self._word_cuts(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and storing any cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached)
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(uncached)]
        )
        return self._known_ids.take(cache_indices)

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _byte_class_mask(
            data[1:], self._starts_word
        )
        is_boundary[1:-1] |= _byte_class_mask(data[:-1], _LETTER) & _byte_class_mask(
            data[1:], self._ends_word
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, then split the ids per word using token byte lengths."""
        data, offsets = flatten_bytes(words)
        padded = np.append(data, np.uint8(0))
        starts = offsets[:-1]
        can_concat = (padded[starts] == ord(" ")) & _byte_class_mask(
            padded[starts + 1], self._starts_word
        )
        can_concat &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_STRING] = False
        strings = binary_array(data, np.append(starts[~can_concat], len(data)))
        ids, _ = self._encode_each(strings.cast(pa.large_string()))
        bounds = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return binary_array(ids, bounds * TOKEN_DTYPE.itemsize)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, sizes = [np.zeros(0, TOKEN_DTYPE)], []
        for batch in batched(texts.to_pylist(), _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE))
            sizes.extend(map(len, ids))
        return np.concatenate(id_chunks), sizes_to_offsets(np.array(sizes, np.int64))


def _byte_class_mask(data: np.ndarray, lookup_table: bytes | bytearray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether tokens map exactly to their bytes and never cross the start of a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(model.get(option) for option in unsupported_options)
        and all(
            _is_plain_token(added_token)
            for added_token in config.get("added_tokens", [])
        )
    )


def _is_plain_token(token: dict) -> bool:
    has_match_options = any(
        token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        token["content"].isascii()
        and " " not in token["content"]
        and not has_match_options
    )
