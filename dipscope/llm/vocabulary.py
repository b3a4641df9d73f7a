"""Byte-pair encoding (BPE) vocabularies: file loading, pre-tokenisation and encoding."""

import base64
import json
import os
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Normalizer, Replace

from dipscope.llm.batches import Ragged, Terms, sizes_to_offsets
from dipscope.llm.merging import MergeRules

# Pre-tokenisation regex for byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def split(pattern: str, text: str) -> list[str]:
    """Return all pattern matches, using the same Unicode letters and digits as ``tokenizers``."""
    matcher = _compile_pattern(pattern)
    if text.isascii() or _newer_unicode_chars().isdisjoint(text):
        return matcher.findall(text)
    masked = "".join(
        "\ufffd" if char in _newer_unicode_chars() else char for char in text
    )
    return [text[match.start() : match.end()] for match in matcher.finditer(masked)]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary that encodes text as token ids; a few megabytes regardless of corpus size.

    Attributes:
        tokens: mapping from token id to bytes, without the end-of-word suffix.
        direct: mapping from pre-token to id, for pre-tokens that bypass merging.
        specials: special tokens, matched anywhere in the text before normalisation.
    """

    pattern: str
    tokens: Mapping[int, bytes]
    rules: MergeRules
    direct: Mapping[bytes, int]
    specials: tuple[str, ...] = ()
    normalizer: Normalizer | None = None

    def pre_tokenise(self, texts: pa.Array) -> Terms:
        """Split each text into pre-tokens, which are encoded independently."""
        text_bytes = Ragged.from_bytes(texts)
        is_plain_byte_level = (
            self.pattern == BYTE_LEVEL_PATTERN and self.normalizer is None
        )
        if (
            is_plain_byte_level
            and len(text_bytes.values)
            and " " not in "".join(self.specials)
        ):
            return self._split_by_words(text_bytes)
        return self._split_each(texts)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, merging each distinct pre-token only once."""
        terms = self.pre_tokenise(texts)
        pre_tokens = terms.distinct.cast(pa.binary())
        direct_tokens, direct_ids = self._direct_columns
        direct_indices = pc.index_in(pre_tokens, direct_tokens).fill_null(-1).to_numpy()
        needs_merge = direct_indices < 0
        lookup = pa.concat_arrays(
            [direct_ids, self.rules.merge(pre_tokens.filter(needs_merge)).to_arrow()]
        )
        indices = np.where(
            needs_merge, len(direct_ids) + np.cumsum(needs_merge) - 1, direct_indices
        )
        encoded = Ragged.from_arrow(lookup.take(indices[terms.codes.values]))
        return Ragged(encoded.values, encoded.offsets[terms.codes.offsets])

    def _split_each(self, texts: pa.Array) -> Terms:
        rows = [
            pa.array(self._pre_tokens(text), pa.string()) for text in texts.to_pylist()
        ]
        offsets = pa.array(sizes_to_offsets([len(row) for row in rows]), pa.int32())
        return Terms.of_lists(pa.ListArray.from_arrays(offsets, pa.concat_arrays(rows)))

    def _split_by_words(self, texts: Ragged) -> Terms:
        """Split texts at guaranteed pre-token boundaries and match each distinct word once.

        Words that start at such a boundary split the same way in any context, so they are
        concatenated and matched in a single pass.
        """
        is_word_start = self._sure_boundaries(texts)
        is_word_start[texts.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = Ragged(texts.values, word_offsets).to_bytes().dictionary_encode()

        distinct = Ragged.from_bytes(words.dictionary)
        chunk_ends = distinct.offsets[
            ~self._sure_boundaries(distinct)[distinct.offsets]
        ]
        chunks = (
            Ragged(distinct.values, np.append(0, chunk_ends))
            .to_bytes()
            .cast(pa.string())
        )
        terms = self._split_each(chunks)
        term_offsets = sizes_to_offsets(
            pc.binary_length(terms.distinct).to_numpy()[terms.codes.values]
        )
        codes_by_word = Ragged(
            terms.codes.values, np.searchsorted(term_offsets, distinct.offsets)
        )

        codes = codes_by_word.take(words.indices)
        text_offsets = codes.offsets[np.searchsorted(word_offsets, texts.offsets)]
        return Terms(terms.distinct, Ragged(codes.values, text_offsets))

    def _sure_boundaries(self, texts: Ragged) -> np.ndarray:
        """Return a mask of spaces whose next byte cannot start whitespace or a special token.

        The byte-level pattern always starts a pre-token at these positions. The mask has one
        extra entry for the end offset.
        """
        is_safe_byte = np.arange(256) > ord(" ")
        is_safe_byte[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(special.encode()[0] for special in self.specials),
            ]
        ] = False
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[:-2] = (texts.values[:-1] == ord(" ")) & is_safe_byte[
            texts.values[1:]
        ]
        is_boundary[texts.offsets - 1] = False
        return is_boundary

    def _pre_tokens(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(
            self._special.split(text) if self.specials else [text]
        ):
            if index % 2:
                pre_tokens.append(part)
            else:
                normalised = (
                    part
                    if self.normalizer is None
                    else self.normalizer.normalize_str(part)
                )
                pre_tokens += split(self.pattern, normalised)
        return pre_tokens

    @cached_property
    def _special(self) -> regex.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    @cached_property
    def _direct_columns(self) -> tuple[pa.Array, pa.Array]:
        ids = pa.array(
            [[token_id] for token_id in self.direct.values()], pa.list_(pa.int32())
        )
        return pa.array(list(self.direct), pa.binary()), ids


def read_ranks(path: str | Path) -> Vocabulary:
    """Load a byte-level vocabulary in tiktoken format: one base64 token and its rank per line.

    Two tokens merge if their concatenation is also a token. Pre-tokens that are already in the
    vocabulary bypass merging.
    """
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank, rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]
    tokens = {rank: token for token, rank in ranks.items()}
    return Vocabulary(
        BYTE_LEVEL_PATTERN, tokens, MergeRules(byte_ids, byte_ids, merges), ranks
    )


def read_tokenizer(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` file (end-of-word suffix optional).

    Raises:
        ValueError: if the tokenizer type or configuration is unsupported.
    """
    tokenizer = Tokenizer.from_file(str(path))
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[key]
        for token in added_tokens
        for key in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if model["type"] != "BPE" or any(options):
        raise ValueError(f"{path} is not a plain byte-pair tokenizer")
    pattern = _split_pattern(config["pre_tokenizer"])

    ids = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    alphabet = _byte_alphabet()
    rules = MergeRules(
        [ids[char] for char in alphabet],
        [ids[char + suffix] for char in alphabet],
        [
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        ],
    )
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    specials = {token["content"]: token["id"] for token in added_tokens}
    tokens = {
        token_id: bytes(char_to_byte[char] for char in token.removesuffix(suffix))
        for token, token_id in ids.items()
        if token not in specials
    }
    direct = {special.encode(): token_id for special, token_id in specials.items()}
    return Vocabulary(
        pattern, tokens, rules, direct, tuple(specials), tokenizer.normalizer
    )


@cache
def _compile_pattern(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


@cache
def _newer_unicode_chars() -> frozenset[str]:
    """Return letters and digits that only ``regex`` recognises, due to its newer Unicode data."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    alnum_pattern = r"[\p{L}\p{N}]+"
    regex_chars = "".join(
        regex.findall(
            alnum_pattern, code_points.tobytes().decode("utf-32-le", "ignore")
        )
    )
    return frozenset(Replace(Regex(alnum_pattern), "").normalize_str(regex_chars))


def _split_pattern(pre_tokenizer: Mapping | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    byte_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    ]
