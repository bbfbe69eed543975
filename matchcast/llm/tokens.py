"""Fast token ids for large texts with a word-level BPE vocabulary."""

from __future__ import annotations

import functools
import json
import re
import struct

import tiktoken
from tokenizers import Tokenizer

#: Words whose merges run in tiktoken: Latin letters, perhaps with a full stop or comma behind them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Stands for the end of a word; plain words never hold it.
_END = "\0"


def byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the other bytes as U+0100 and following."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Maps a word to the bytes of its ids (little-endian, 32 bits) as ``Tokenizer.from_file(path)`` gives them.

    It is for BPE vocabularies that mark word ends and never join text across white space, so each distinct word is encoded
    once.  Such a vocabulary numbers its merges in order, which makes the ids serve as tiktoken's ranks.  Words other than
    plain Latin ones go through the tokenizer itself.
    """

    LIMIT = 1_000_000

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        symbols, ranks = byte_symbols(), {}
        with open(path, encoding="utf-8") as file:
            for token, number in json.load(file)["model"]["vocab"].items():
                end = token.endswith("</w>")
                raw = bytes(symbols[c] for c in (token[:-4] if end else token))
                ranks[raw + _END.encode() * end] = number
        self.plain = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    @functools.cache
    def shared(cls, path: str) -> WordTokenizer:
        """One tokenizer for each worker process, which keeps its words from task to task."""
        return cls(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if plain := _PLAIN.fullmatch(text):
            ids = self.plain.encode_ordinary(plain[1].lower() + _END)
            if plain[2]:
                ids += self.plain.encode_ordinary(plain[2] + _END)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        out = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def encoded(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, four bytes each."""
        return b"".join(map(self.__getitem__, text.split()))

    def forget(self) -> None:
        """Keep the worker's memory bounded: drop all words once there are more than ``LIMIT``."""
        if len(self) > self.LIMIT:
            self.clear()
