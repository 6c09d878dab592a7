"""Encode texts as token ids, using a cache to avoid tokenizing the same word repeatedly."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swipelake.llm import arrays
from swipelake.llm.texts import Spans, Texts, is_ascii_letter, is_in_ascii_range

_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23
_PARTS_PER_CALL = 256
# Match only Latin, Greek and Cyrillic letters, which are stable across the Unicode versions in use.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{0530}-\x{10FFFF}]+\z"


class Encoder:
    """A caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across pre-tokenization boundaries. Texts are split at a
    subset of those boundaries, and each segment is looked up in a fixed-size cache keyed by a
    64-bit hash. Only cache misses are tokenized. Other tokenizer types receive the full text.
    """

    def __init__(self, definition: str):
        self.is_byte_level = _is_plain_byte_level(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.markers = list(
            map(str, self.tokenizer.get_added_tokens_decoder().values())
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token.encode() if token in self.markers else token)
            for token in vocabulary
        ]
        self._clear(_CACHE_IDS)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self.is_byte_level:
            encode = partial(self.tokenizer.encode, add_special_tokens=False)
            ids_per_text = [
                np.array(encode(text).ids, "<u4") for text in column.to_pylist()
            ]
            return np.concatenate(ids_per_text), arrays.lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        texts = Texts.of(column)
        if self.used + len(texts.data) > len(self.pool):
            self._clear(max(_CACHE_IDS, len(texts.data)))
        segments = texts.cut(
            _find_safe_split_points(texts.data) & ~self._in_marked_text(column, texts)
        )
        hashes = texts.hashes(segments)
        entries = self.cache.take(arrays.scale(hashes, _CACHE_SLOTS))
        miss_idx = np.flatnonzero(entries["hash"] != hashes)
        if len(miss_idx):
            first_idx, group_ids = arrays.group_hashes(hashes[miss_idx])
            entries[miss_idx] = self._learn(
                texts, segments, hashes, miss_idx[first_idx]
            )[group_ids]
        sizes = entries["size"].astype(np.int64)
        ids = self.pool[arrays.concat_ranges(entries["start"], sizes)]
        return ids, arrays.lengths_to_offsets(sizes)[segments.offsets]

    def _clear(self, ids: int) -> None:
        self.cache = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self.pool, self.used = np.empty(ids, "<u4"), 0

    def _in_marked_text(self, column: pa.Array, texts: Texts) -> np.ndarray:
        """Return a byte mask of the texts containing an added token, which a split could break."""
        has_added_token = np.zeros(len(column), bool)
        for added_token in self.markers:
            has_added_token |= pc.match_substring(column, added_token).to_numpy(
                zero_copy_only=False
            )
        return np.repeat(has_added_token, np.diff(texts.offsets))

    def _learn(
        self, texts: Texts, segments: Spans, hashes: np.ndarray, miss_idx: np.ndarray
    ) -> np.ndarray:
        """Tokenize and cache the segments at ``miss_idx``, and return their cache entries."""
        byte_offsets = arrays.lengths_to_offsets(segments.lengths[miss_idx])
        content = texts.data[
            arrays.concat_ranges(segments.starts[miss_idx], segments.lengths[miss_idx])
        ]
        strings = arrays.to_binary_array(content, byte_offsets).cast(pa.string())
        is_word = pc.match_substring_regex(strings, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        entries = np.empty(len(miss_idx), self.cache.dtype)
        entries["hash"] = hashes[miss_idx]
        for mask, tokenize in (
            (is_word, self._ids_of_words),
            (~is_word, self._ids_of_others),
        ):
            ids = np.array(tokenize(strings.filter(mask)), np.int64)
            byte_offsets = arrays.lengths_to_offsets(segments.lengths[miss_idx[mask]])
            pool_offsets = self.used + np.searchsorted(
                arrays.lengths_to_offsets(self.token_bytes[ids]), byte_offsets
            )
            entries["start"][mask], entries["size"][mask] = pool_offsets[:-1], np.diff(
                pool_offsets
            )
            self.pool[self.used : pool_offsets[-1]], self.used = ids, pool_offsets[-1]
        self.cache[arrays.scale(hashes[miss_idx], _CACHE_SLOTS)] = entries
        return entries

    def _ids_of_words(self, words: pa.Array) -> list[int]:
        """Apply BPE merges directly, since the pre-tokenizer would not split these words."""
        texts = Texts.of(words)
        tokenize = self.tokenizer.model.tokenize
        code_points = np.insert(
            _bytes_to_unicode()[texts.data], texts.offsets[1:], ord(" ")
        )
        mapped_words = code_points.tobytes().decode("utf-16-le").split()
        return [token.id for word in mapped_words for token in tokenize(word)]

    def _ids_of_others(self, segments: pa.Array) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        batches = (
            segments[i : i + _PARTS_PER_CALL]
            for i in range(0, len(segments), _PARTS_PER_CALL)
        )
        return [
            token_id
            for batch in batches
            for token_id in self.tokenizer.encode(batch.to_pylist(), **options).ids
        ]


def _bytes_to_unicode() -> np.ndarray:
    """Map each byte to its byte-level BPE code point: itself if printable, otherwise 256 and up."""
    codes = np.arange(256)
    is_printable = np.array(
        [chr(code).isprintable() and chr(code) != " " for code in codes]
    )
    return np.where(is_printable, codes, 255 + np.cumsum(~is_printable)).astype("<u2")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that the pre-tokenizer splits before, regardless of context.

    These are an ASCII non-letter after a letter, a space next to a graphic character, and the byte
    after a single newline between two graphic characters.
    """
    is_letter = is_ascii_letter(data)
    is_graphic = is_in_ascii_range(data, "!", "~")
    is_split = np.zeros(len(data), bool)
    is_split[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[1:] |= is_graphic[:-1] & (data[1:] == ord(" "))
    is_split[:-1] |= (data[:-1] == ord(" ")) & is_graphic[1:]
    is_split[2:] |= is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_graphic[2:]
    return is_split
