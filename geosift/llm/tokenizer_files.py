"""Tokenizer files: reading them once, sending them to the tasks and encoding texts there.

Two kinds are known: `.model` files of sentencepiece and `.json` files of tokenizers. Their content
travels with the job, so executors need not see the file itself."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

#: Characters that a tokenizer gets at a time. A longer text is cut before a space.
PART = 1 << 18
#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encode = Callable[[str], list[int]]


@dataclass(frozen=True)
class TokenizerFile:
    """Name and content of a tokenizer file."""

    name: str
    content: bytes

    @property
    def version(self) -> str:
        """A digest that changes with the vocabulary and its settings."""
        return hashlib.sha256(self.content).hexdigest()

    @property
    def sentencepiece(self) -> bool:
        return self.name.endswith(".model")


def tokenizer_file(name: str, folder: str | None = None) -> TokenizerFile:
    """The file `name` of `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return TokenizerFile(name, f.read())


def parts(text: str, most: int = PART) -> Iterator[str]:
    """Pieces of about `most` characters that give the same tokens as the whole text.

    All but the first begin with a space that follows other text. No token reaches over such a
    place. A text without one stays whole."""
    start = 0
    while len(text) - start > most:
        at = text.find(" ", start + most)
        while at > 0 and (text[at - 1].isspace() or text[at - 1] == "▁"):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        yield text[start:at]
        start = at
    yield text[start:] if start else text


def _in_parts(encode: Encode, first_space: bool) -> Encode:
    """`encode` over the parts of a text. With `first_space` the encoder adds a space itself, so the
    one that a later part begins with is left out."""

    def run(text: str) -> list[int]:
        if len(text) <= PART:
            return encode(text)
        found: list[int] = []
        for number, part in enumerate(parts(text)):
            found += encode(part[1:] if number and first_space else part)
        return found

    return run


@lru_cache(maxsize=4)
def _sentencepiece(content: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


@lru_cache(maxsize=4)
def default_encoder(file: TokenizerFile) -> Encode:
    """Encodes as the file's library does by default, without begin, end or added special tokens."""
    if file.sentencepiece:
        return _in_parts(_sentencepiece(file.content).encode, first_space=True)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(file.content.decode())
    whole.no_truncation()
    whole.no_padding()
    return _in_parts(lambda text: whole.encode(text, add_special_tokens=False).ids, first_space=False)


def keeps_spaces(file: TokenizerFile) -> bool:
    """Whether a text gives the same tokens with U+2581 for each space.

    Such a tokenizer writes spaces as U+2581 and changes nothing else in the text."""
    if not file.sentencepiece:
        return False
    spaced = " a  B\tc ﬁ "
    seen = _sentencepiece(file.content).normalize(spaced)
    return seen == "▁" + spaced.replace(" ", "▁")


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself where it is
    visible, else the next one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_tokens(file: TokenizerFile) -> tuple[Encode, list[bytes]]:
    """An encoder that treats special strings as plain text, and the bytes of each token.

    Sentencepiece puts a space before the text itself; a byte-level vocabulary does not. The latter
    runs in tiktoken, which gives the same tokens several times as fast."""
    if file.sentencepiece:
        model = _sentencepiece(file.content)
        names = [model.id_to_piece(i) for i in range(len(model))]
        return (
            _in_parts(model.encode, first_space=True),
            [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
        )
    import tiktoken

    model = json.loads(file.content)["model"]
    byte, vocabulary = _byte_of(), model["vocab"]
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
    order = [vocabulary[m] for m in merged]
    if order != sorted(order):
        raise ValueError(f"{file.name}: merges are not in the order of their ids")
    plain = {name: i for name, i in vocabulary.items() if all(c in byte for c in name)}
    used = set(merged)
    ranks = {bytes(byte[c] for c in name): i for name, i in plain.items() if len(name) == 1 or name in used}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in ranks.items():
        tokens[i] = piece
    encoding = tiktoken.Encoding(file.name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _in_parts(encoding.encode_ordinary, first_space=False), tokens
