"""Fast encoding that produces the same token ids as the ``tokenizers`` library."""

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ragged_range,
)

# The pre-tokenizer pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Safe as a delimiter: text is split between these two characters, so no word contains the pair.
_WORD_BREAK = "| "
# A longer run of whitespace can overflow the stack of tiktoken's regex engine.
_MAX_WORD_LENGTH = 100_000


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to tiktoken; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "add_prefix_space",
    )
    unsupported_options += ("single_word", "lstrip", "rstrip")
    if (
        any(
            section.get(key)
            for section in (model, pre_tokenizer, *config["added_tokens"])
            for key in unsupported_options
        )
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token or sum(token in other for other in special_tokens) > 1
            for token in special_tokens
        )
        or merged_ids != sorted(set(merged_ids))
    ):
        return None

    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
    byte_decoder = dict(enumerate(non_printable, 0x100))
    merged_id_set = set(merged_ids)
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if len(token) == 1 or rank in merged_id_set
    }
    special_tokens[_WORD_BREAK] = (
        max([*model["vocab"].values(), *special_tokens.values()]) + 1
    )
    return tiktoken.Encoding(
        "words",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


class TokenEncoder:
    """Encodes text from a ``tokenizers`` config without adding special tokens, truncating or padding.

    For a plain byte-level BPE, each distinct word in a batch is encoded once with tiktoken.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._ranked = _to_tiktoken_encoding(json.loads(tokenizer_json))
        self._tokenizer: Tokenizer | None = None

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._json)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets([len(row) for row in ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._ranked is None:
            return self._by_library(texts)
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if np.diff(boundaries).max(initial=0) > _MAX_WORD_LENGTH:
            return self._by_library(texts)

        words = to_binary_array(data, boundaries).dictionary_encode()
        word_bytes, word_offsets = flatten_bytes(words.dictionary)
        delimiters = np.frombuffer(_WORD_BREAK.encode() * len(word_offsets), np.uint8)
        joined_words = (
            np.insert(word_bytes, word_offsets.repeat(len(_WORD_BREAK)), delimiters)
            .tobytes()
            .decode()
        )
        ids = self._ranked.encode_to_numpy(joined_words, allowed_special="all")
        delimiter_positions = np.flatnonzero(ids == self._ranked.max_token_value)

        word_indices = words.indices.to_numpy()
        lengths = (np.diff(delimiter_positions) - 1)[word_indices]
        text_offsets = lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)]
        return (
            ids[ragged_range(delimiter_positions[word_indices] + 1, lengths)],
            text_offsets,
        )
