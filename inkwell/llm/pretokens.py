"""Token ids of texts through per-worker caches of pre-tokens.

Encoding word by word costs about 15 microseconds a word, while most words of
a corpus have been seen before.  A tokenizer that drops white space and never
merges across it gives a text the ids of its white-space separated chunks in
sequence, so each distinct chunk needs encoding once per worker.  Tokenizers of
any other kind get whole texts.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

# Entries of a worker's caches of pre-tokens and of chunks: some 200 bytes each, held twice at most.
PIECES = 500_000
CHUNKS = 500_000
# The split of tokenizers whose chunks are independent: contractions, letters, single digits, others.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same split over lower-case basic Latin text, where Python and the library agree on classes.
LATIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")
LATIN = re.compile(r"[!-~¡«»¿À-ÖØ-öø-įĲ-ſ]*")


class Recent(dict):
    """A cache that keeps what was used last: a full generation stays at hand while the next one fills."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def make(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        made = self.older.get(key)
        if made is None:
            made = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = made
        return made


def byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte.

    Bytes that are printable in Latin-1 stand for themselves, the others for the
    remaining letters of the alphabet, both in ascending order.
    """
    alphabet = sorted(ByteLevel.alphabet())
    others = iter(letter for letter in alphabet if ord(letter) > 255)
    return {byte: chr(byte) if chr(byte) in alphabet else next(others) for byte in range(256)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Pieces(Recent):
    """Ids of lower-case basic Latin pre-tokens, as little-endian 32-bit integers.

    Normalisation leaves these as they are, so the tokenizer's model alone
    encodes them, in a third of the time.
    """

    def __init__(self, model: Model):
        super().__init__(PIECES)
        self.model, self.letters = model, byte_letters()

    def make(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return packed([token.id for token in self.model.tokenize(piece)])


class Chunks(Recent):
    """Ids of white-space separated chunks, put together from their pre-tokens where those are Latin."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(CHUNKS)
        self.tokenizer, self.pieces = tokenizer, Pieces(tokenizer.model)

    def make(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if "<|" not in text and LATIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, LATIN_SPLIT.findall(text.lower())))
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


class TextEncoder:
    """Encodes whole texts exactly as the tokenizers library does, without added tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks = Chunks(self.tokenizer) if splits_at_spaces(definition) else None

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if self.chunks is None:
            return packed(self.tokenizer.encode(text or "", add_special_tokens=False).ids)
        return b"".join(map(self.chunks.__getitem__, (text or "").encode().split()))


def splits_at_spaces(definition: str) -> bool:
    """Whether a tokenizer drops white space and encodes the chunks between it independently."""
    parts = json.loads(definition)
    splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first, then = splits[0], [(step["type"], step.get("add_prefix_space")) for step in splits[1:]]
    steps = (parts.get("normalizer") or {}).get("normalizers") or []
    return (first.get("type") == "Split" and first.get("invert") is True
            and first.get("behavior") == "Removed" and first["pattern"].get("Regex") == WORD_SPLIT
            and then == [("ByteLevel", False)] and [step["type"] for step in steps] == ["NFC", "Replace", "Lowercase"]
            and not any(token["lstrip"] or token["rstrip"] or token["single_word"]
                        for token in parts["added_tokens"]))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """This worker's encoder, kept between tasks."""
    return TextEncoder(definition)


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer's JSON, read once where the job starts and sent to the workers (a few MB)."""
    return Path(tokenizer_file).read_text(encoding="utf-8")
