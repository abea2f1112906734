"""Token ids of texts, by the vocabulary files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer, models, pre_tokenizers

WORD_VOCABULARY = "word_bpe_49k.json"
# What the word vocabulary takes as one unit, for lower-case words of Latin-1 letters.
UNITS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
LATIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
SIGNS = re.compile(rb"[!-/:-@[-`{-~]+")
# UTF-8 bytes of ASCII characters but the apostrophe, and of the Latin-1 letters (with two signs among them).
SIMPLE = bytes(b for b in (*range(9, 14), *range(32, 127), *range(128, 192), 0xC3) if b != ord("'"))


def split_words(text: bytes) -> list[bytes]:
    """Pieces of a UTF-8 text that a word vocabulary encodes on their own.

    Simple Latin texts are lower-cased and signs cut from their words, so that
    fewer distinct pieces remain; neither changes any id.  In other texts signs
    and marks may depend on their neighbours, so these are cut at white space only.
    """
    if not text.translate(None, SIMPLE) and "×".encode() not in text and "÷".encode() not in text:
        text = SIGNS.sub(rb" \g<0> ", text.lower())
    return text.split()


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word, remembering frequent words.

    For vocabularies that lower-case texts, drop white space and mark word ends
    with ``</w>``: they never join what white space separates, so the ids of a
    text are the ids of its words in a row.  New words of Latin-1 letters, digits
    and ASCII signs are cut into units here and go straight to the vocabulary's
    merges; other words pass through the library's normalisation first.  Texts
    that hold one of the vocabulary's added tokens go to the library whole.  The
    memory is emptied when it holds ``remember`` words.
    """

    def __init__(self, vocabulary: bytes, remember: int = 500_000):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remember = remember
        self.known: dict[bytes, bytes] = {}
        model = json.loads(vocabulary)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Words are remembered here, so the model needs no memory of its own.
        self.merge = models.BPE(model["vocab"], merges, cache_capacity=0,
                                end_of_word_suffix=model["end_of_word_suffix"]).tokenize
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}

    def _library(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, key: bytes) -> bytes:
        word = key.decode()
        if key.isalpha():  # ASCII letters only
            ids = [token.id for token in self.merge(word.lower())]
            return pack(f"<{len(ids)}I", *ids)
        if not LATIN_WORD.fullmatch(word):
            return self._library(key)
        word = word.lower()
        units = [word] if word.isalpha() else UNITS.findall(word)
        if not word.isascii():
            units = [u.translate(self.spelling) for u in units]
        ids = [token.id for unit in units for token in self.merge(unit)]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(t in text for t in self.added):
            return self._library(text)
        words, known = split_words(text), self.known
        distinct = set(words)
        unseen = distinct.difference(known)
        if len(known) + len(unseen) > self.remember:
            known.clear()
            unseen = distinct
        for word in unseen:
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share its memory."""
    return WordEncoder(vocabulary)


def read_vocabulary(path: str) -> bytes:
    """Contents of a vocabulary file, a few megabytes that travel with the tasks."""
    with open(path, "rb") as file:
        return file.read()
