"""Byte-pair encoding and decoding by batched merge rounds.

A batch of texts is reduced to its distinct words, whose symbols are stored in one flat array. In
each round every word merges its lowest-ranked pair, and the ranks of the new pairs are found by
binary search over the sorted pair keys. Words with no merges left are removed from the array.
"""

import json
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm import ragged
from starhouse.llm.batches import add_computed_columns, text_or_empty
from starhouse.llm.words import split_words

_SLICE_BYTES = 4 << 20
_NO_RANK = np.iinfo(np.int32).max

# The settings a tokenizer file must have to be supported.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def encode(docs: DataFrame, tokenizer: "WordBpe") -> DataFrame:
    """Add an ``ids`` column with the token ids of each document's full text.

    Null, empty or blank text yields no ids. Rows are encoded independently, so duplicate rows get
    identical results. An existing ``ids`` column is replaced; other columns are preserved.
    """
    return add_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [tokenizer.encode(texts)],
        "ids ARRAY<INT>",
        _SLICE_BYTES,
    )


def decode(df: DataFrame, tokenizer: "WordBpe") -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""
    ids = F.col("ids").cast("array<long>")
    return add_computed_columns(
        df, ids, lambda id_lists: [tokenizer.decode(id_lists)], "decoded STRING"
    )


def round_trip(docs: DataFrame, tokenizer: "WordBpe") -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass; add ``n_tokens``, ``tokens``, ``decoded``.

    ``tokens`` packs the ids as little-endian uint32, the layout that data loaders memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> list:
        id_lists = tokenizer.encode(texts)
        ids, bounds = ragged.list_values(id_lists)
        packed = ragged.as_texts(ids.to_numpy().astype("<u4"), 4 * bounds).view(
            pa.binary()
        )
        return [np.diff(bounds), packed, tokenizer.decode(id_lists)]

    schema = "n_tokens BIGINT, tokens BINARY, decoded STRING"
    return add_computed_columns(
        docs, text_or_empty(), encode_and_decode, schema, _SLICE_BYTES
    )


class WordBpe:
    """A lowercasing byte-level BPE with an end-of-word suffix, from a ``tokenizers`` JSON file.

    Only the driver reads the file. The lookup tables, whose size is fixed by the vocabulary,
    are serialised with the tasks.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._byte_ids, self._last_byte_ids = (
            np.array(
                [vocabulary[char + ending] for char in _bytes_to_unicode()], np.int32
            )
            for ending in ("", suffix)
        )

        merges = [
            [vocabulary[t] for t in (a, b, a + b)] for a, b in config["model"]["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int64).T.copy()
        keys = left << 32 | right
        ranks = np.argsort(keys)
        self._pair_keys = np.append(keys[ranks], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(ranks, _NO_RANK).astype(np.int32)

        hf_tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer[0]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Special tokens are recognised but never added."""
        words = split_words(texts)
        encoded_words = words.strings().dictionary_encode()
        pre_tokens, word_bounds = ragged.list_values(
            self._cut(encoded_words.dictionary)
        )
        pre_tokens = pre_tokens.dictionary_encode()
        ids = self._merge(*self._symbols(pre_tokens.dictionary))
        ids = _concatenate_lists(ids.take(pre_tokens.indices), word_bounds)
        return _concatenate_lists(ids.take(encoded_words.indices), words.bounds)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Convert each id list to space-separated tokens, since the file configures no decoder."""
        ids, bounds = ragged.list_values(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._tokens))
        bounds = ragged.lengths_to_bounds(ragged.segment_sums(is_known, bounds))
        return pc.binary_join(
            ragged.as_lists(self._tokens.take(ids[is_known]), bounds), " "
        )

    def _cut(self, words: pa.Array) -> pa.Array:
        """Normalise and split each word into pre-tokens: letter or punctuation runs, digits, etc.

        Latin text is split in one regex pass. For other scripts, Unicode versions disagree on
        letters and case, so those words fall back to the file's normaliser and pre-tokenizer.
        """
        needs_fallback = pc.match_substring_regex(words, r"[^\x21-\x7E\x{A1}-\x{24F}]")
        for token in self._special:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)

        latin_text = "\n".join(
            [*words.filter(~needs_fallback).to_numpy(zero_copy_only=False), ""]
        )
        matches = regex.findall(
            rf"\n|{_PRE_TOKEN_PATTERN}",
            unicodedata.normalize("NFC", latin_text).lower(),
        )
        matches = pa.array(matches, pa.string())
        is_word_end = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        counts = np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1
        latin_splits = ragged.as_lists(
            matches.filter(~is_word_end), ragged.lengths_to_bounds(counts)
        )

        special_pattern = regex.compile(r"(\L<tokens>)", tokens=[*self._special, "\n"])
        fallback_splits = [
            list(
                chain.from_iterable(
                    map(self._cut_declared, special_pattern.split(word))
                )
            )
            for word in words.filter(needs_fallback).to_pylist()
        ]
        pre_tokens = pa.concat_arrays(
            [latin_splits, pa.array(fallback_splits, latin_splits.type)]
        )
        return pre_tokens.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _cut_declared(self, text: str) -> list[str]:
        if text in self._special:
            return [text]
        pre_tokens = self._splitter.pre_tokenize_str(
            self._normalizer.normalize_str(text)
        )
        return [pre_token for pre_token, _ in pre_tokens]

    def _symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return initial symbols (one per byte or special token) and their pre-token indices."""
        data, bounds = ragged.text_bytes(pre_tokens)
        symbols = self._byte_ids[data]
        last_positions = bounds[1:] - 1
        symbols[last_positions] = self._last_byte_ids[data[last_positions]]
        keep_mask = np.ones(len(data), bool)
        for token, token_id in self._special.items():
            if (idx := pre_tokens.index(token).as_py()) >= 0:
                symbols[last_positions[idx]] = token_id
                keep_mask[bounds[idx] : last_positions[idx]] = False
        return symbols[keep_mask], ragged.segment_ids(bounds)[keep_mask].astype(
            np.int32
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the within-word pair starting at each index, or ``_NO_RANK``."""
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = symbols[idx].astype(np.int64) << 32 | symbols[next_idx]
        key_idx = np.searchsorted(self._pair_keys, keys)
        can_merge = (
            (self._pair_keys[key_idx] == keys)
            & (word_ids[idx] == word_ids[next_idx])
            & (idx < next_idx)
        )
        return np.where(can_merge, self._pair_ranks[key_idx], _NO_RANK)

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> pa.Array:
        """Run merge rounds until no merges remain, and return the token ids of each word."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            bounds = ragged.run_bounds(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            keep_mask = min_ranks != _NO_RANK
            finished.append((symbols[~keep_mask], word_ids[~keep_mask]))

            merge_idx = np.flatnonzero(keep_mask & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge every other one from the left.
            run_lengths = np.diff(
                ragged.run_bounds(merge_idx - np.arange(len(merge_idx)))
            )
            merge_idx = merge_idx[ragged.concat_ranges(0, run_lengths) & 1 == 0]
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[np.maximum(merge_idx - 1, 0)] = -1

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            word_ids = word_ids[keep_idx]
            ranks = ranks[keep_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return ragged.as_lists(symbols[order], ragged.run_bounds(word_ids[order]))


def _concatenate_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the lists within each segment delimited by ``bounds``."""
    values, inner_bounds = ragged.list_values(lists)
    return ragged.as_lists(values, inner_bounds[bounds])


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or config["decoder"]
        or not model.get("end_of_word_suffix")
        or any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token[flag] for token in added_tokens for flag in flags)
    ):
        raise ValueError("not a lower-casing byte-level BPE with word ends")
