"""Text tokenization using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

Encoder = Callable[[str], np.ndarray]

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE uses to split text before applying merges.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """Build an encoder returning the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE vocabularies use tiktoken, which produces the same ids five times as fast.
    Other vocabularies, and any text that tiktoken rejects, fall back to ``tokenizers``.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tiktoken_encoding = _build_tiktoken_encoding(json.loads(vocabulary))

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return encode(text)

    return encode_with_tiktoken if tiktoken_encoding else encode


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to a tiktoken encoding, or return None if it is unsupported."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None

    char_to_byte = _build_byte_alphabet()
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids_in_merge_order = [vocab[token] for token in merged]
    if not char_to_byte.keys() <= vocab.keys() or ids_in_merge_order != sorted(
        set(ids_in_merge_order)
    ):
        return None
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_WORD_PATTERN,
        mergeable_ranks={
            bytes(map(char_to_byte.get, t)): vocab[t] for t in (*char_to_byte, *merged)
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 up."""
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(0x100 + n): b for n, b in enumerate(remapped)
    }
