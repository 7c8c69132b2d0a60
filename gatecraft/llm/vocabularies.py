"""Tokenizers that return the tokens of many texts at once, with the bytes each token stands for."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np

# How byte-level vocabularies cut a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The bytes that such a vocabulary writes as their own character; the others follow from character 256 on.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """``pieces`` has the bytes of every token, by its id; unused ids have none."""

    pieces: np.ndarray

    def _keep(self, pieces: dict[int, bytes]) -> None:
        self.pieces = np.full(max(pieces) + 1, b"", object)
        self.pieces[list(pieces)] = list(pieces.values())
        self.lengths = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after another, and how many each text has."""
        raise NotImplementedError


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE of the tokenizers library, without its special tokens. A space is put before each text."""

    def __init__(self, content: bytes):
        from tiktoken import Encoding

        saved = json.loads(content)
        cut = saved["pre_tokenizer"] or {}
        if saved["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or saved["normalizer"] or \
                cut.get("add_prefix_space") or not cut.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE")
        others = [b for b in range(256) if b not in PLAIN_BYTES]
        byte = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in saved["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in saved["model"]["vocab"].items() if t not in special}
        self._keep({i: piece for piece, i in ranks.items()})
        # Ids rise in the order of merges, so they serve as ranks.
        self.encoding = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        return np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64), np.array([len(f) for f in found], np.int64)


class PieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback. It puts a space before each text itself."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_proto=content)
        self._keep({
            i: bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else m.id_to_piece(i).replace("▁", " ").encode()
            for i in range(m.get_piece_size()) if not m.is_control(i) and not m.is_unknown(i)})

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(list(texts), num_threads=1)
        counts = np.array([len(f) for f in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), counts
