"""Fast token identifiers for a tokenizer that drops white space.

Most words of a corpus repeat, so each distinct word is encoded once a task,
and a text is the concatenation of its words' identifiers. Latin words are
encoded by tiktoken, which knows the same merges and is several times faster;
all others go through the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words kept in memory from text to text, and words encoded at once.
MAX_WORDS = 400_000
PART_WORDS = 50_000
#: A word between two words of a batch, which keeps their identifiers apart.
MARK = "\0"
#: Control signs, and signs whose lower case or normal form may depend on their neighbours.
NOT_LATIN = re.compile("[^!-~\xa1-ɏ]")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokenizer:
    """Texts to identifiers as little-endian unsigned 32-bit bytes, as `Tokenizer.encode` without special tokens gives them.

    `path` is a tokenizers file of a lower-casing byte-level BPE whose words
    end in `</w>`.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        cuts = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"] or config["model"]["end_of_word_suffix"] != "</w>":
            raise ValueError(f"{path}: not a lower-casing byte-level BPE with word ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in config["added_tokens"]]
        self.pieces = regex.compile(cuts[0]["pattern"]["Regex"]).findall
        letters, ranks = byte_letters(), {}
        for token, number in config["model"]["vocab"].items():
            if token not in self.special:
                stem = token.removesuffix("</w>")
                # a space marks the end of a word, as no word holds one
                ranks[bytes(letters[c] for c in stem) + b" " * (stem != token)] = number
        self.latin = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.mark = ranks[MARK.encode() + b" "]
        self.words: dict[str, bytes] = {"": b""}

    def _learn(self, words: Sequence[str]) -> None:
        plain = [w for w in words if not NOT_LATIN.search(w)]
        if any(s in w for s in self.special for w in plain if "<" in w):
            plain = [w for w in plain if not any(s in w for s in self.special)]
        if plain:
            pieces = self.pieces(f" {MARK} ".join(plain).lower() + f" {MARK}")
            ids = self.latin.encode_to_numpy(" ".join(pieces) + " ")
            ends, found, start = np.flatnonzero(ids == self.mark).tolist(), ids.astype("<u4").tobytes(), 0
            for word, end in zip(plain, ends, strict=True):
                self.words[word] = found[4 * start:4 * end]
                start = end + 1
        other = [w for w in words if w not in self.words]
        for word, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.words[word] = np.array(encoded.ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        new = [w for w in set(words) if w not in self.words]
        if new and len(self.words) + len(new) > MAX_WORDS:
            # a text's own words stay until it is joined, however many they are
            self.words = {"": b""}
            new = list(set(words) - {""})
        for at in range(0, len(new), PART_WORDS):
            self._learn(new[at:at + PART_WORDS])
        return b"".join(map(self.words.__getitem__, words))
