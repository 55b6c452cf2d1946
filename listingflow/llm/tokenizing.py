"""Wrappers for pretrained tokenizers that separate pre-tokenization from encoding, so tasks can cache repeated work.

``split`` splits texts into pre-tokens, only at boundaries that no token can span. ``encode`` passes pre-tokens to the
underlying library. A text's ids are the concatenated ids of its pre-tokens. If splitting cannot be shown to be safe
from the tokenizer file, the whole text is treated as a single pre-token.
"""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from listingflow.llm.blocks import (
    as_bytes,
    lengths_to_offsets,
    from_bytes,
    byte_mask,
    to_list_array,
    factorize,
)

_SPACE_MARKER = "▁"
_PRINTABLE_BYTES = bytes(range(0x21, 0x7F))
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xa0\xc2"
# Lead bytes in the UTF-8 encodings of non-ASCII whitespace.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Lead bytes of two-byte Latin and Cyrillic letters, and the trailing bytes of the non-letter exceptions × and ÷.
_FIRST_OF_LETTER = b"\xc3\xc4\xc5\xd0\xd1"
_LAST_OF_SIGN = b"\x97\xb7"
# Matches one word in scripts whose letters are stable across Unicode versions: Latin with accents, Greek and Cyrillic.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϡЀ-ҁ]+$"
# This byte never occurs in UTF-8, so it is safe to use as a word separator.
_SEPARATOR = b"\xff"
_PRE_TOKENS_PER_CALL = 8_000
_WORDS_PER_CALL = 64
# When the pre-token cache is full, evict entries until it fits within this fraction of its limit.
_CACHE_RETAIN_FRACTION = 0.75


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def _split_pre_tokens(
    content: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_boundary[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_boundary)
    return from_bytes(content, np.append(starts, len(content))), np.searchsorted(
        starts, offsets
    )


def _to_list(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def _byte_level_code_points() -> np.ndarray:
    """Return each byte's code point in a byte-level vocabulary: visible bytes map to themselves, the rest to 256 and up."""
    values = np.arange(256)
    is_visible = (values > 0x20) & (values < 0x7F) | (values > 0xA0) & (values != 0xAD)
    return np.where(is_visible, values, 255 + np.cumsum(~is_visible)).astype("<u2")


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON file. Special token strings in a text encode as special tokens (library default)."""

    def __init__(self, content: bytes, can_split: bool):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._merges_only = tokenizers.Tokenizer(self._library.model)
        self._can_split = can_split
        self.id_count = self._library.get_vocab_size()

    @staticmethod
    def allows_splitting(content: bytes) -> bool:
        """Return whether this is a standard byte-level BPE whose tokens never span a split boundary or the separator."""
        config = json.loads(content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        separator = _SEPARATOR.decode("latin-1")
        allowed_chars = set(string.ascii_letters + string.digits + "<|>_")
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and model.get("type") == "BPE"
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "ignore_merges",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
            and [token for token in model["vocab"] if separator in token] == [separator]
            and all(
                set(token["content"]) <= allowed_chars
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config.get("added_tokens", [])
            )
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at the start of whitespace, between a word and its trailing punctuation, and after a single newline.

        The library's own regex splits at all of these boundaries, and finds the remaining ones in ``encode``.
        """
        content, offsets = as_bytes(texts)
        is_boundary = np.zeros(len(content), bool)
        if self._can_split:
            is_printable = byte_mask(content, _PRINTABLE_BYTES)
            is_multibyte = content >= 0x80
            ends_visible = is_printable.copy()
            ends_visible[1:] |= is_multibyte[1:] & ~byte_mask(
                content[:-1], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
            )
            starts_visible = is_printable | is_multibyte & ~byte_mask(
                content, _MULTIBYTE_SPACE_LEAD_BYTES
            )
            ends_letter = byte_mask(content, string.ascii_letters.encode())
            ends_letter[1:] |= byte_mask(content[:-1], _FIRST_OF_LETTER) & ~byte_mask(
                content[1:], _LAST_OF_SIGN
            )
            is_newline = content == ord("\n")
            is_boundary[1:] = ends_visible[:-1] & (
                is_newline[1:] | (content[1:] == ord(" "))
            )
            is_boundary[1:] |= ends_letter[:-1] & byte_mask(content[1:], b".,;:!?")
            is_boundary[2:] |= ends_visible[:-2] & is_newline[1:-1] & starts_visible[2:]
        return _split_pre_tokens(content, offsets, is_boundary)

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        is_word = (
            pc.match_substring_regex(pre_tokens, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._can_split
        )
        ids = [
            self._encode_any(pre_tokens.filter(~is_word)),
            self._encode_words(pre_tokens.filter(is_word)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_any(self, pre_tokens: pa.Array) -> pa.ListArray:
        encoding = self._library.encode(
            _to_list(pre_tokens), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int32), np.arange(len(pre_tokens) + 1)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words that need no further splitting directly with the BPE model, which is twice as fast."""
        content, offsets = as_bytes(words)
        joined = (
            _byte_level_code_points()
            .take(np.insert(content, offsets[1:], ord(_SEPARATOR)))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist(),
            len(joined),
        ]
        id_batches = (
            self._merges_only.encode_batch_fast([joined[start:end]])[0].ids
            for start, end in pairwise(batch_offsets)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        is_separator = ids == self._library.token_to_id(_SEPARATOR.decode("latin-1"))
        return to_list_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    def vocabulary_strings(self) -> list[str]:
        """Return the decoded text of each token."""
        return [
            self._library.decode([token_id], skip_special_tokens=False)
            for token_id in range(self.id_count)
        ]


class SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model. Special token strings in a text encode as plain text (library default)."""

    def __init__(self, content: bytes, can_split: bool):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._can_split = can_split
        self.id_count = self._library.get_piece_size()

    @staticmethod
    def allows_splitting(content: bytes) -> bool:
        """Return whether normalization only escapes spaces and adds a prefix space, and no piece has a space after a word."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        probe = (
            f"  {''.join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))}  é  "
        )
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        return (
            processor.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
            and _SPACE_MARKER in pieces
            and not any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
            )
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Add the model's prefix space to each non-empty text and split at the start of each run of spaces."""
        content, offsets = as_bytes(texts)
        if not self._can_split:
            return _split_pre_tokens(content, offsets, np.zeros(len(content), bool))
        is_nonempty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = content == ord(" ")
        # The model treats a literal space marker as a space, so a run can also continue after the marker's last byte.
        is_boundary[1:] &= ~byte_mask(content[:-1], b" " + _SPACE_MARKER.encode()[-1:])
        return _split_pre_tokens(content, offsets, is_boundary)

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. The library re-adds the stripped prefix space unless the rest is empty."""
        if self._can_split:
            space_ids = [self._library.piece_to_id(_SPACE_MARKER)]
            stripped = _to_list(pc.utf8_slice_codeunits(pre_tokens, 1))
            ids = [
                piece_ids or space_ids
                for piece_ids in self._library.encode(stripped, num_threads=1)
            ]
        else:
            ids = self._library.encode(_to_list(pre_tokens), num_threads=1)
        return pa.array(ids, pa.list_(pa.uint32()))

    def vocabulary_strings(self) -> list[str]:
        """Return the text of each word-initial token, since every pre-token starts a word."""
        pieces = self._library.id_to_piece(list(range(self.id_count)))
        return [
            piece.replace(_SPACE_MARKER, " ")
            for piece in pieces
            if piece.startswith(_SPACE_MARKER)
        ]


type Tokenizer = JsonTokenizer | SentencePieceTokenizer

_TOKENIZERS_BY_EXTENSION = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. It is shipped with the tasks, so executors do not need a copy on disk."""

    suffix: str
    content: bytes
    can_split: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a local ``.json`` or ``.model`` file."""
        file = Path(path)
        if file.suffix not in _TOKENIZERS_BY_EXTENSION:
            raise ValueError(
                f"{file.name} is not a {' or '.join(_TOKENIZERS_BY_EXTENSION)} file"
            )
        content = file.read_bytes()
        return cls(
            file.suffix,
            content,
            _TOKENIZERS_BY_EXTENSION[file.suffix].allows_splitting(content),
        )

    def load(self) -> Tokenizer:
        """Instantiate the tokenizer."""
        return _TOKENIZERS_BY_EXTENSION[self.suffix](self.content, self.can_split)

    @cached_property
    def merger(self) -> CachedEncoder:
        """The encoder cached on this instance. If the file is broadcast, all of a worker's tasks in a stage share it."""
        return CachedEncoder(self.load())


class CachedEncoder:
    """Encodes each distinct pre-token once, keeping the results in an LRU cache of up to ``memory_bytes``."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = 24 << 20):
        self.tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._idle_calls = np.zeros(0, np.int32)

    def merge(self, pre_tokens: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of the distinct pre-tokens, and each input pre-token's index into that array."""
        indices, distinct = factorize(pre_tokens)
        cache_to_distinct = pc.index_in(self._known, distinct)
        cache_rows = np.full(len(distinct), -1)
        cache_rows[cache_to_distinct.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_to_distinct.is_valid()
        ).to_numpy()
        misses = distinct.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))

        batches = (
            misses.slice(start, _PRE_TOKENS_PER_CALL)
            for start in range(0, len(misses), _PRE_TOKENS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self.tokenizer.encode, batches)])
        self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        self._idle_calls = np.pad(self._idle_calls + 1, (0, len(misses)))
        self._idle_calls[cache_rows] = 0
        if self._known.nbytes + ids.nbytes > self._memory_bytes:
            self._forget_idlest()
        return ids.take(cache_rows), indices

    def _forget_idlest(self) -> None:
        entry_bytes = (
            8
            + pc.binary_length(self._known).to_numpy()
            + 4 * self._known_ids.value_lengths().to_numpy()
        )
        recency_order = self._idle_calls.argsort(kind="stable")
        retained = np.sort(
            recency_order[
                entry_bytes[recency_order].cumsum()
                <= _CACHE_RETAIN_FRACTION * self._memory_bytes
            ]
        )
        self._known, self._known_ids = self._known.take(retained), self._known_ids.take(
            retained
        )
        self._idle_calls = self._idle_calls[retained]
