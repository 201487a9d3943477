"""Public tokenizers as arrays of ids and byte strings.

A byte-level vocabulary is read from its ``tokenizers`` file. Encoding by ranks gives the same ids
as that library in a fifth of the time, so it is used first; the library itself takes the texts
that the rank encoder refuses, such as a million blanks in a row.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark import SparkFiles

from shopstream.llm.byte_bpe import SPLIT


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1 characters
    for themselves, the other bytes in order for the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelVocabulary:
    """``special``: whether the strings of special tokens in a text stand for those tokens, as
    in the library's default, or are plain text."""

    def __init__(self, path: str, special: bool):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {entry["content"]: entry["id"] for entry in content["added_tokens"]}
        byte_of = byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items()
                 if token not in added}
        self._ranked = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if special else {})
        self._path, self._special = path, special
        self.tokens = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, rank in [*ranks.items(), *((name.encode(), rank) for name, rank in added.items())]:
            self.tokens[rank] = token

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        """Read only where a text needs it, as it takes much memory."""
        library = tokenizers.Tokenizer.from_file(self._path)
        library.encode_special_tokens = not self._special
        return library

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._ranked.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype(np.int32)
        except ValueError:  # too long a run for the rank encoder's split pattern
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.int32)


class PieceVocabulary:
    """A ``sentencepiece`` model. It puts a blank before the text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.int32)


_loaded: dict[tuple, ByteLevelVocabulary | PieceVocabulary] = {}


def loaded(kind: type, name: str, *settings) -> ByteLevelVocabulary | PieceVocabulary:
    """The worker's vocabulary from a file that was sent to all executors, read once."""
    key = (kind, name, *settings)
    if key not in _loaded:
        _loaded[key] = kind(SparkFiles.get(name), *settings)
    return _loaded[key]
