"""Vectorized pre-tokenization of text batches for byte-level BPE.

Tokens never cross word boundaries. ``SPLIT_PATTERN`` defines the words, but running the regex costs
more than the rest of the encoder combined. Word boundaries depend only on the classes of a few
neighbouring characters, so they are computed for all bytes at once instead.
"""

import numpy as np
import pyarrow as pa
import regex

from clicktide.llm.tasks import to_binary_array, to_list_array

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1


def split_words(texts: pa.Array) -> pa.ListArray:
    """Return the list of ``SPLIT_PATTERN`` matches for each text, as bytes."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    content = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
    offsets, size = offsets - offsets[0], len(content)
    # Pad the buffer so that a three-byte lookahead never goes out of bounds.
    data = np.frombuffer(content + bytes(4), np.uint8)
    classes = _classify_bytes(data)
    is_char_start = (data & 0xC0) != 0x80
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets] = True

    # A word starts where the character class changes, but a space attaches to the following word.
    class_changed = classes[1:] != classes[:-1]
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= class_changed & (data[:-1] != 0x20)
    # Split off the last character of a whitespace run when non-whitespace follows it.
    last_whitespace = np.flatnonzero(
        class_changed & (classes[:-1] == _WHITESPACE_CLASS) & ~is_text_start[1:]
    )
    for _ in range(2):
        last_whitespace -= ~is_char_start[last_whitespace]
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + step] == letter) & ~is_text_start[matches + step]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    word_offsets = np.flatnonzero(is_word_start[: size + 1])
    return to_list_array(
        np.searchsorted(word_offsets, offsets), to_binary_array(word_offsets, data)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    ascii_classes = bytes(_classify_char(chr(code)) for code in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC0)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    class_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _classify_char(chr(code)) for code in unique_code_points
    ]
    classes[non_ascii_idx] = np.repeat(
        class_lookup[code_points],
        2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0),
    )
    return classes


def _classify_char(character: str) -> int:
    return _CHAR_CLASS_PATTERN.match(character).lastindex
