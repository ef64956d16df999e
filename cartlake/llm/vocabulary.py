"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_SUPPORTED_STEPS = {
    "Sequence",
    "NFC",
    "NFD",
    "Lowercase",
    "Replace",
    "Split",
    "ByteLevel",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word", "normalized")
# These pieces must pre-tokenize to the same words whether processed separately or concatenated.
_PROBE_PIECES = (
    "It's",
    " A",
    "  b.",
    "\n\nc1",
    " 23",
    "\t \u00e9!",
    " \u0301x",
    "\r\n",
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate and broadcast a tokenizer definition. Its size is independent of the corpus."""
    definition = Path(path).read_text(encoding="utf-8")
    Vocabulary(definition).require_supported()
    return spark.sparkContext.broadcast(definition)


def byte_symbols() -> list[str]:
    """Return the symbol for each byte, remapping space and unprintable bytes to U+0100 onward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(fallback_code_points))
        for b in range(256)
    ]


class Vocabulary:
    """A tokenizer's tokens, merges and pre-tokenization rules."""

    def __init__(self, definition: str):
        self._settings = json.loads(definition)
        model = self._settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            t["content"]: t["id"] for t in self._settings["added_tokens"]
        }

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(self._settings | empty_model))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    @cached_property
    def merges(self) -> list[tuple[str, str]]:
        """The BPE merge pairs in ascending rank order."""
        raw_merges = self._settings["model"]["merges"]
        return [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in raw_merges
        ]

    def words(self, text: str) -> list[str | int]:
        """Pre-tokenize ``text`` into normalized words (as byte symbols) and special token ids."""
        words: list[str | int] = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(self.special_ids[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def require_supported(self) -> None:
        """Raise ``ValueError`` unless this is plain byte-level BPE that splits before whitespace."""
        model = self._settings["model"]
        added_tokens = self._settings["added_tokens"]
        pipeline_json = json.dumps(
            [self._settings["normalizer"], self._settings["pre_tokenizer"]]
        )
        steps = set(re.findall(r'"type": "(\w+)"', pipeline_json))
        is_supported = (
            model["type"] == "BPE"
            and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            and "ByteLevel" in steps
            and steps <= _SUPPORTED_STEPS
            and all(
                s + suffix in self.ids
                for s in byte_symbols()
                for suffix in ("", self.word_end)
            )
            and not any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            and not any(re.search(r"\s", content) for content in self.special_ids)
            and self.words("".join(_PROBE_PIECES))
            == [w for piece in _PROBE_PIECES for w in self.words(piece)]
        )
        if not is_supported:
            raise ValueError(
                "only plain byte-level BPE that splits at white space is supported"
            )
