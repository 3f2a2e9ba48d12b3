"""Text embeddings with a pluggable encoder."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName
from pulsemill.runtime.batches import from_matrix

WORD_VECTOR_SIZE = 384

_WORD = re.compile(r"[^\W_]+")
_WORD_CACHE_SIZE = 2**16


class Encoder(NamedTuple):
    """A text encoder. Its ``name`` identifies the embedding space and is stored with each vector.

    ``load`` is called once per task. It returns a function from a list of texts to a matrix with one vector per text.
    """

    name: str
    load: Callable[[], Callable[[list[str]], np.ndarray]]


def load_word_encoder() -> Callable[[list[str]], np.ndarray]:
    """Return the default encoder, which needs no model file and captures word overlap but not semantics.

    Each word is hashed to a pseudorandom +1/-1 vector. A text's embedding is the L2-normalized sum of
    its word vectors, each weighted by ``1 + log(count)``. A text without words maps to the zero vector.
    """

    @lru_cache(_WORD_CACHE_SIZE)
    def hash_word(word: str) -> bytes:
        return hashlib.shake_128(word.encode()).digest(WORD_VECTOR_SIZE // 8)

    def encode(text: str) -> np.ndarray:
        counts = Counter(_WORD.findall(text.lower()))
        bits = np.unpackbits(
            np.frombuffer(b"".join(map(hash_word, counts)), np.uint8)
        ).reshape(-1, WORD_VECTOR_SIZE)
        weights = 1 + np.log(np.fromiter(counts.values(), float))
        vector = 2 * (weights @ bits) - weights.sum()
        return vector / (np.linalg.norm(vector) or 1.0)

    return lambda texts: np.array([encode(text) for text in texts])


WORD_ENCODER = Encoder(f"hashed-words-{WORD_VECTOR_SIZE}", load_word_encoder)


def embed_text(
    text_cols: Sequence[ColumnOrName], encoder: Encoder = WORD_ENCODER
) -> Column:
    """Embed the text columns, concatenated with spaces. Documents and queries share one embedding space."""

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in batches:
            dict_encoded = texts.dictionary_encode()
            vectors = np.asarray(
                encode(dict_encoded.dictionary.to_pylist()), np.float32
            )
            yield from_matrix(vectors).take(dict_encoded.indices)

    return embed(F.concat_ws(" ", *text_cols))
