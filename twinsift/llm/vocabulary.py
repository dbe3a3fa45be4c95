"""Load a trained BPE tokenizer and apply it to individual words.

The tokenizer must start a new token wherever whitespace follows non-whitespace, and between a letter and a period
or comma, as byte-level and end-of-word BPE do. A text's token ids are then the concatenation of its words' ids.
"""

from __future__ import annotations

import os
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models

from twinsift.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets

_PROBE_WORDS = ("It's", "  two", ",", "\n\nwords", ".", " é1", "\t(x) ")
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, models.BPE):
        # The word cache outlives its tokenizer, so every load would leak one. Callers encode each word once anyway.
        tokenizer.model._resize_cache(0)
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer definition so executors do not need the file. Reject tokenizers whose tokens span words."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    full_text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("".join(_PROBE_WORDS), *_PROBE_WORDS)
    )
    if full_text_ids != list(chain(*per_word_ids)):
        raise ValueError(f"{path} does not encode word by word")
    return spark.sparkContext.broadcast(definition)


def encode_words(
    tokenizer: Tokenizer, words: pa.Array, id_type: type = np.uint32
) -> pa.Array:
    """Return each word's token ids as a binary column of ``id_type`` integers.

    The tokenizer's per-call overhead exceeds the cost of encoding a word. Words that start but do not end with
    whitespace encode to the same ids when concatenated, so they are encoded in batches.
    """
    words = words.cast(pa.string())
    is_batchable = pc.match_substring_regex(
        words, r"(?s)^[ \t\n].*[^\pZ\pC]$"
    ).to_numpy(zero_copy_only=False)
    batchable = words.filter(is_batchable)
    unbatchable = words.filter(~is_batchable)
    batch_starts = range(0, len(batchable), _WORDS_PER_CALL)
    encoded = [
        _encode_concatenated(tokenizer, batchable[start : start + _WORDS_PER_CALL])
        for start in batch_starts
    ]
    id_lists = [
        tokenizer.encode(word, add_special_tokens=False).ids
        for word in unbatchable.to_pylist()
    ]
    encoded.append(
        (
            np.fromiter(chain(*id_lists), np.uint32),
            np.fromiter(map(len, id_lists), np.int64),
        )
    )
    ids, counts = map(np.concatenate, zip(*encoded, strict=True))
    input_order = (
        np.where(
            is_batchable,
            np.cumsum(is_batchable),
            len(batchable) + np.cumsum(~is_batchable),
        )
        - 1
    )
    return binary_array(ids.astype(id_type), lengths_to_offsets(counts)).take(
        input_order
    )


def _encode_concatenated(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words in one call and return the concatenated token ids and the token count per word."""
    encoding = tokenizer.encode(
        flatten_bytes(words)[0].tobytes().decode(), add_special_tokens=False
    )
    token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
    bounds = np.searchsorted(
        token_starts, lengths_to_offsets(pc.utf8_length(words).to_numpy())
    )
    return np.array(encoding.ids, np.uint32), np.diff(bounds)
