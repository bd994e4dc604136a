"""Byte-level BPE with a pretrained vocabulary, vectorized over the distinct words in each batch."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardlake.llm.batches import (
    SLICE_BYTES,
    Ragged,
    find,
    slice_by_size,
    make_text_udf,
    utf8_bytes,
)

# Pre-tokenization pattern for byte-level vocabularies. Merges never cross a word boundary.
_PRETOKEN_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"

# Letters and numbers added after Unicode 16. They must be treated as symbols to match the tokenizers library.
_RECENT_UNICODE_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1"
    "\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U0003fc3f"
)
_FULL_PRETOKEN_REGEX = regex.compile(
    _PRETOKEN_TEMPLATE.format(
        letter=rf"[\p{{L}}--[{_RECENT_UNICODE_RANGES}]]",
        number=rf"[\p{{N}}--[{_RECENT_UNICODE_RANGES}]]",
    ),
    regex.V1,
)
# Equivalent for texts without those characters, and twice as fast.
_FAST_PRETOKEN_REGEX = regex.compile(
    _PRETOKEN_TEMPLATE.format(letter=r"\p{L}", number=r"\p{N}")
)

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE tokenizer. `pair_keys` holds the sorted mergeable id pairs, and `ranks` their priorities.

    `merged` maps a rank to the resulting token id. `joinable` flags byte pairs that are adjacent in any token.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: Ragged
    joinable: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoding:
        """Load a plain byte-level BPE tokenizer from JSON. Truncation and padding settings are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32)
            .reshape(-1, 3)
            .T
        )
        ranks = np.argsort(_pack_pair_keys(left, right)).astype(np.int32)

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if token not in special_ids
        }
        bytes_by_id |= {id_: token.encode() for token, id_ in special_ids.items()}
        token_bytes = utf8_bytes(
            pa.array([bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)])
        )
        byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        pair_keys = _pack_pair_keys(left, right)[ranks]
        return cls(
            byte_ids,
            pair_keys,
            ranks,
            merged,
            token_bytes,
            _build_byte_adjacency(token_bytes),
            special_ids,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. A special token is encoded as its single id."""
        has_recent_unicode = pc.match_substring_regex(
            texts, f"[{_RECENT_UNICODE_RANGES}]"
        ).to_pylist()
        special_regex = (
            regex.compile(r"(\L<tokens>)", tokens=list(self.special_ids))
            if self.special_ids
            else None
        )
        pretokenized = [
            _pretokenize(
                text,
                _FULL_PRETOKEN_REGEX if needs_full_regex else _FAST_PRETOKEN_REGEX,
                special_regex,
            )
            for text, needs_full_regex in zip(
                texts.to_pylist(), has_recent_unicode, strict=True
            )
        ]
        words = pa.array(
            list(chain.from_iterable(pretokenized)), pa.large_string()
        ).dictionary_encode()
        word_indices = Ragged.of_sizes(
            words.indices.to_numpy(), np.array(list(map(len, pretokenized)))
        )
        return word_indices.expand(self._encode_words(words.dictionary))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        encoded = ids.keep(
            (ids.values >= 0) & (ids.values < len(self.token_bytes))
        ).expand(self.token_bytes)
        return [
            encoded[index].tobytes().decode(errors="replace")
            for index in range(len(encoded))
        ]

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode each word, starting from one symbol per byte, or a single symbol for a special token.

        A word needs one pass per merge rank it uses, which can be thousands for a very long word. Words are
        therefore first split between bytes that are never adjacent in a token, and the pieces merge in parallel.
        """
        encoded = utf8_bytes(words)
        symbols = self.byte_ids[encoded.values]
        is_symbol = np.ones(len(encoded.values), bool)
        for token, id_ in self.special_ids.items():
            if (word_index := pc.index(words, token).as_py()) >= 0:
                start, end = encoded.offsets[word_index : word_index + 2]
                symbols[start], is_symbol[start + 1 : end] = id_, False
        unmerged = encoded.with_values(symbols).keep(is_symbol)
        symbol_bytes = encoded.values[is_symbol]

        boundaries = np.union1d(
            unmerged.offsets,
            np.flatnonzero(~self.joinable[symbol_bytes[:-1], symbol_bytes[1:]]) + 1,
        )
        pieces = self._merge(Ragged(unmerged.values, boundaries))
        return Ragged(
            pieces.values, pieces.offsets[np.searchsorted(boundaries, unmerged.offsets)]
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Repeatedly merge all occurrences of each word's lowest-ranked pair. Later passes skip finished words."""
        symbols = words.values
        word_ids = words.owners().astype(np.int32)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            positions = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[positions] = self.merged[ranks[positions]]
            is_active[positions + 1], ranks[positions] = False, -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]

            merged_positions = np.flatnonzero(ranks == -1)
            stale_positions = np.concatenate(
                [merged_positions, merged_positions[merged_positions > 0] - 1]
            )
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)

        symbols, word_ids = map(np.concatenate, zip(*finished, strict=True))
        return Ragged.of_sizes(
            symbols[np.argsort(word_ids, kind="stable")],
            np.bincount(word_ids, minlength=len(words)),
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = find(
            self.pair_keys,
            self.ranks,
            _pack_pair_keys(symbols[positions], symbols[next_positions]),
            _NO_MERGE,
        )
        return np.where(
            (next_positions > positions)
            & (word_ids[next_positions] == word_ids[positions]),
            ranks,
            _NO_MERGE,
        )


def encode(text: Column | str, encoding: BytePairEncoding) -> Column:
    """Encode the full text as token ids, matching the tokenizers library. Null or empty text gives an empty array."""
    return make_text_udf(
        lambda texts: encoding.encode(texts).to_arrow(), "array<int>", 2 * SLICE_BYTES
    )(text)


def decode(token_ids: Column | str, encoding: BytePairEncoding) -> Column:
    """Decode token ids to text, keeping special tokens. A null array gives an empty string; null ids are skipped."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_by_size(id_lists, _list_lengths(id_lists), SLICE_BYTES):
            ids = Ragged.of_sizes(
                chunk.flatten().fill_null(-1).to_numpy(), _list_lengths(chunk)
            )
            texts.append(pa.array(encoding.decode(ids), pa.string()))
        return pa.concat_arrays(texts)

    return arrow_udf(decode_batch, "string")(token_ids)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _pretokenize(
    text: str, word_regex: regex.Pattern, special_regex: regex.Pattern | None
) -> list[str]:
    first, *rest = special_regex.split(text) if special_regex else [text]
    words = word_regex.findall(first)
    for special_token, plain_text in zip(rest[::2], rest[1::2], strict=True):
        words += [special_token, *word_regex.findall(plain_text)]
    return words


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_byte_adjacency(tokens: Ragged) -> np.ndarray:
    right_indices = np.flatnonzero(tokens.positions())
    adjacency = np.zeros((256, 256), bool)
    adjacency[tokens.values[right_indices - 1], tokens.values[right_indices]] = True
    return adjacency


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaaa"), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes use their own code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, model_options))
        )
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without a normalizer, word affixes or further options is supported"
        )
