"""Tokens of texts under public vocabularies, whose files lie in a folder that the caller names."""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BYTE_VOCABULARY = "byte_bpe_50k"
PIECE_VOCABULARY = "piece_bpe_32k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster library gives up on runs of white space of several hundred thousand characters.
LONG_BLANK = 50_000
_long_blank = re.compile(rf"\s{{{LONG_BLANK}}}")


@functools.cache
def _ranks(folder: str) -> dict[bytes, int]:
    with open(os.path.join(folder, f"{BYTE_VOCABULARY}.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@functools.cache
def _fast(folder: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(BYTE_VOCABULARY, pat_str=PATTERN, mergeable_ranks=_ranks(folder), special_tokens={})


@functools.cache
def _full(folder: str, plain: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder, f"{BYTE_VOCABULARY}.json"))
    tokenizer.encode_special_tokens = plain
    return tokenizer


def byte_token_ids(text: str, folder: str, special: str | None = None) -> list[int]:
    """Ids by the byte-level vocabulary; ``special``, if given, is a token where a text names it, else plain text."""
    named = special is not None and special in text
    if named or len(text) >= LONG_BLANK and _long_blank.search(text):
        return _full(folder, not named).encode(text, add_special_tokens=False).ids
    return _fast(folder).encode_ordinary(text)


@functools.cache
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes of each id of the byte-level vocabulary."""
    return sorted(_ranks(folder), key=_ranks(folder).__getitem__)


@functools.cache
def pieces(folder: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.path.join(folder, f"{PIECE_VOCABULARY}.model"))


@functools.cache
def piece_tokens(folder: str) -> list[bytes]:
    """The bytes of each piece: its mark for a blank as one, and pieces that stand for a byte as that byte."""
    model = pieces(folder)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
