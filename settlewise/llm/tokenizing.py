"""Encoding texts with a tokenizer file.

Plain byte-level tokenizers are run by ``tiktoken``, which gives the same ids from the same
vocabulary several times faster. So are those that split at white space and mark the ends of words,
and there each distinct word of many texts is encoded once: byte-pair encoding treats words
one by one, so a text's ids are the joined ids of its words.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer, normalizers

#: Text that is split into words at once; the more, the fewer words are encoded again.
TEXT_AT_ONCE = 16 << 20

# How byte-level tokenizers split texts: endings, letters, digits and marks, each with a space before it, and white space.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# How word-level tokenizers normalise texts and split them: endings, letters, single digits and marks.
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMAL = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_WORD_SPLIT = [{"type": "Split", "pattern": {"Regex": _WORD_PIECES}, "behavior": "Removed", "invert": True},
               {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]

_LOADED: dict[int, TextEncoder] = {}


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


def _by_ranks(parts: dict, pattern: str) -> tiktoken.Encoding | None:
    """The vocabulary's encoding by ranks; None if ids don't follow the merges. A space stands for the end of a word."""
    model, as_byte = parts["model"], _bytes_of_characters()
    if model.get("dropout") or model.get("ignore_merges") or not all(x["special"] for x in parts["added_tokens"]):
        return None
    merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
    added, end = {x["content"] for x in parts["added_tokens"]}, model.get("end_of_word_suffix")
    tokens = {token: i for token, i in model["vocab"].items() if token not in added}
    single = sorted(set(tokens.values()) - set(merged))
    if merged != sorted(set(merged)) or len(single) != (512 if end else 256) or end and single[-1] > merged[0]:
        return None
    ranks = {}
    for token, i in tokens.items():
        core = token.removesuffix(end) if end else token
        ranks[bytes(as_byte[c] for c in core) + b" " * (core != token)] = i
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _byte_level(parts: dict) -> tiktoken.Encoding | None:
    """A plain byte-level tokenizer; None for any other definition."""
    split = parts.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not parts.get("normalizer")
    return _by_ranks(parts, _BYTE_LEVEL) if plain and not parts["model"].get("end_of_word_suffix") else None


def _word_level(parts: dict) -> tiktoken.Encoding | None:
    """A tokenizer of lower-case words, for pieces with a space after each and lines; None for any other definition."""
    normal, split = parts.get("normalizer") or {}, parts.get("pre_tokenizer") or {}
    plain = normal.get("normalizers") == _WORD_NORMAL and split.get("pretokenizers") == _WORD_SPLIT
    return _by_ranks(parts, r"\n|\S+ ") if plain and parts["model"].get("end_of_word_suffix") else None


class TextEncoder:
    """Encodes texts as little-endian unsigned ids of ``width`` bytes, without special tokens.

    Text that looks like a special token is ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(definition)
        self.vocabulary = len({*parts["model"]["vocab"].values(), *(x["id"] for x in parts["added_tokens"])})
        self.width = 2 if self.vocabulary <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self._ranks = _byte_level(parts)
        if self._ranks:
            return
        self._words = _word_level(parts)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text has none."""
        texts, out, group, size = [x or "" for x in texts], [], [], 0
        if self._ranks:
            return [np.asarray(self._ranks.encode_ordinary(x), dtype=self.dtype).tobytes() for x in texts]
        if self._words is None:
            return self._plain(texts)
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                out += self._joined(group)
                group, size = [], 0
        return out + self._joined(group) if group else out

    def _joined(self, texts: list[str]) -> list[bytes]:
        """The ids of texts, put together from those of their distinct words."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        lines = "\n".join([*words.dictionary.to_pylist(), ""])
        if not unicodedata.is_normalized("NFC", lines):  # the tokenizer may know other combining marks than Python
            lines = normalizers.NFC().normalize_str(lines)
        ids = self._word_ids(lines).take(words.indices)
        # The ids of all words lie one after the other, so a text's are those from its first word to the next text's.
        places = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()]
        out = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), ids.buffers()[2]]).to_pylist()
        # Characters newer than Python's tables may have a lower case or be letters.
        if newer := {c for c in set(lines) if unicodedata.category(c) == "Cn"}:
            again = [i for i, x in enumerate(texts) if not newer.isdisjoint(x)]
            for i, found in zip(again, self._plain([texts[i] for i in again]), strict=True):
                out[i] = found
        return out

    def _word_ids(self, lines: str) -> pa.Array:
        """The ids of each line's word."""
        # Unlike Python, tokenizers have one lower-case sigma for all places in a word.
        pieces = regex.sub(_WORD_PIECES, r"\g<0> ", lines.replace("\u03a3", "\u03c3").lower())
        ids = self._words.encode_to_numpy(pieces, disallowed_special=())
        ends = ids == self._words.encode_single_token(b"\n")
        places = np.r_[0, np.flatnonzero(ends) - np.arange(np.count_nonzero(ends))] * self.width
        return pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(ids[~ends].astype(self.dtype))])


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer definition, loaded once."""
    key = zlib.crc32(definition.encode())
    if key not in _LOADED:
        _LOADED[key] = TextEncoder(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The content of a tokenizer file; it travels with the job, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()
