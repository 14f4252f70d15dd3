"""Byte-level BPE vocabularies loaded from public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token to its rank, which is both its id and its merge priority.

    Files are read on the driver; executors do not need them.
    """

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Read a plain byte-level BPE of the ``tokenizers`` library, without its special tokens."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merged_tokens = ["".join(pair) for pair in merges]
        ids = [model["vocab"][token] for token in merged_tokens]
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if tokenizer.get("normalizer") or not is_plain or ids != sorted(ids):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in merge order"
            )
        unicode_to_byte = _build_unicode_to_byte_map()
        tokens = [*unicode_to_byte, *merged_tokens]
        return cls(
            {
                bytes(map(unicode_to_byte.get, token)): model["vocab"][token]
                for token in tokens
            }
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map characters to the bytes they encode.

    Printable Latin-1 bytes other than space keep their code point; the rest are numbered from 256.
    """
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != 0x20
    ]
    non_printable = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {
        chr(code_point): value for code_point, value in enumerate(non_printable, 256)
    }
