"""Tokenizer loading and pre-tokenization: splitting text into the pre-tokens within which BPE merges apply.

Pre-tokens never cross a word boundary, so text is processed word by word and each task caches its per-word
results. Most of a corpus is then tokenized by dictionary lookups.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

from tokenizers import Tokenizer

from ledgerlake.llm.workers import BoundedCache

DEFAULT_FILE = "word_bpe_49k.json"

# Together these limit a worker's word cache to about 200 MB.
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_LENGTH = 32

# Characters with the Unicode White_Space property.
_WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_WITH_LEADING_SPACE = re.compile(
    f"[{_WHITESPACE}]+[^{_WHITESPACE}]*|[^{_WHITESPACE}]+"
)

# The split pattern for vocabularies with an end-of-word suffix, and its equivalent for visible Latin-1. Such text is
# already NFC-normalized and has the same character classes in every Unicode version, so it can skip the slower library.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_PRETOKEN_PATTERN = re.compile(
    _PRETOKEN_PATTERN.replace(r"\p{L}", "a-zªµºß-öø-ÿ").replace(r"\p{N}", "0-9²³¹¼-¾")
)
_VISIBLE_LATIN = "!-~¡-ÿ"

# Byte-level vocabularies map visible bytes to themselves and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = [
    chr(0x100 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
]

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def read_definition(path: str | None = None) -> str:
    """Read and validate a byte-level BPE ``tokenizers`` file, by default from ``$TOKENIZER_DIR``, and return its text.

    The file is read on the driver and then broadcast, so executors do not need a copy.
    """
    file_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
    definition = file_path.read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    last_step = (_steps(config["pre_tokenizer"], "pretokenizers") or [{}])[-1]
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or last_step.get("type") != "ByteLevel"
    ):
        raise ValueError(f"{file_path} is not a plain byte-level BPE tokenizer")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if last_step["add_prefix_space"] or any(
        token[flag] for token in config["added_tokens"] for flag in flags
    ):
        raise ValueError(
            f"{file_path} treats a word by its surroundings, which is not supported"
        )
    return definition


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


class Vocabulary:
    """A tokenizer definition, parsed for use inside a task."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._drops_space = self._pieces_by_library(" a\n") == self._pieces_by_library(
            "a"
        )
        fallback_pattern = (
            f"[^{_VISIBLE_LATIN}]|{self._special.pattern}"
            if _supports_latin_fast_path(config)
            else ""
        )
        self._needs_library = re.compile(fallback_pattern).search

    def words(self, text: bytes) -> list[bytes]:
        """Split ``text`` into words that can be tokenized independently without changing the result."""
        if self._drops_space:
            return text.split()
        return [
            word.encode()
            for word in _WORD_WITH_LEADING_SPACE.findall(text.decode(errors="replace"))
        ]

    def pieces(self, word: bytes) -> list[str]:
        """Split a word into normalized pre-tokens, one symbol per byte. Special tokens are returned unchanged."""
        text = word.decode(errors="replace")
        if not self._needs_library(text):
            matches = _LATIN_PRETOKEN_PATTERN.findall(text.lower())
            if text.isascii():
                return matches
            return [
                pretoken.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                for pretoken in matches
            ]
        pretokens = []
        for part in self._special.split(text):
            pretokens += (
                [part] if part in self.special_ids else self._pieces_by_library(part)
            )
        return pretokens

    def _pieces_by_library(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [pretoken for pretoken, _ in self._splitter.pre_tokenize_str(normalized)]


def _supports_latin_fast_path(config: dict) -> bool:
    """Check whether the tokenizer only lowercases visible Latin text and splits it with ``_PRETOKEN_PATTERN``."""
    *splits, byte_level_step = _steps(config["pre_tokenizer"], "pretokenizers")
    expected = [
        {
            "type": "Split",
            "pattern": {"Regex": _PRETOKEN_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    lowercases = _steps(config["normalizer"], "normalizers") == _LOWERCASE_NORMALIZERS
    return lowercases and splits == expected and not byte_level_step["use_regex"]


def remembered(word_func: Callable[[bytes], object]) -> Callable[[bytes], object]:
    """Memoize ``word_func`` with a bounded cache."""
    return BoundedCache(
        word_func, _WORD_CACHE_SIZE, _MAX_CACHED_WORD_LENGTH
    ).__getitem__
