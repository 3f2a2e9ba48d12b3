"""Text tokenization using a Hugging Face ``tokenizers`` definition."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pulsemill.llm.texts import counts_to_offsets, split_words

# Maximum number of words cached per encoder, at about 30 bytes each. When exceeded, the newer half is evicted.
REMEMBERED_WORDS = 1_200_000

# Pipeline of an uncased tokenizer whose tokens contain no whitespace and never join letters to trailing punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches words whose letters are unchanged by Unicode normalization and each lowercase to a single character.
_PLAIN_STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_WORDS_PER_CALL = 2000


class TokenEncoder:
    """Encodes text to token IDs without special tokens, using the narrowest unsigned integer type that fits.

    The library has a high per-word cost. If the tokenizer definition shows that a word's IDs are independent of
    context, case and trailing punctuation, each word is encoded once and then served from a cache.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_level(json.loads(definition))
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._end_id = end_id
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` appended to each text, and the token count per text."""
        ids, counts = (
            self._encode_words(texts) if self._by_word else self._encode_texts(texts)
        )
        return np.insert(ids, np.cumsum(counts), self._end_id), counts + 1

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, self.dtype) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_indices = split_words(texts)
        dict_array = words.dictionary_encode()
        stems, suffixes = _split_trailing_punctuation(dict_array.dictionary)
        ids = self._look_up(pa.concat_arrays([stems, suffixes]))
        packed = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], b""
        ).take(dict_array.indices)
        counts = (
            np.bincount(text_indices, pc.binary_length(packed), len(texts)).astype(
                np.int64
            )
            // self.dtype.itemsize
        )
        return (
            np.frombuffer(packed.buffers()[2] or b"", self.dtype, counts.sum()),
            counts,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as packed bytes, encoding and storing any cache misses."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = self._known[: REMEMBERED_WORDS // 2]
        keys = words.dictionary_encode()
        hits = self._known.filter(pc.is_in(self._known["word"], keys.dictionary))
        misses = self._encode_new(
            keys.dictionary.filter(pc.invert(pc.is_in(keys.dictionary, hits["word"])))
        )
        self._known = pa.concat_tables([self._known, misses])
        lookup = pa.concat_tables([hits, misses])
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(keys.dictionary, lookup["word"]).take(keys.indices))
        )

    def _encode_new(self, words: pa.Array) -> pa.Table:
        packed = bytearray()
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed += np.array(encoding.ids, self.dtype).tobytes()
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        offsets = (counts_to_offsets(counts) * self.dtype.itemsize).astype(np.int32)
        ids = pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        )
        return pa.table({"word": words, "ids": ids})


def _is_word_level(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRETOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain words into a lowercase stem and trailing punctuation. Other words are kept whole as the stem."""
    words = words.cast(pa.string())
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(trimmed, _PLAIN_STEM_PATTERN)
    offsets = np.repeat(counts_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += pc.if_else(
        is_plain, pc.binary_length(trimmed), pc.binary_length(words)
    ).to_numpy()
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets.astype(np.int32)), words.buffers()[2]
    )
    return pc.if_else(is_plain, pc.utf8_lower(trimmed), words), parts[1::2]
