"""Corpus-wide aggregation of fingerprints, at roughly one fingerprint per word.

One Spark row per fingerprint would shuffle many times the size of the corpus. Documents are instead
partitioned into fixed-size shards. Each shard pre-aggregates its fingerprints and sends them,
packed into a few bytes each, to their hash buckets. Each bucket merges the partial aggregates and
replies to each shard with totals for only those fingerprints that occur more than once.

This limits skew: a passage found in a third of all documents reaches its bucket once per shard, not
once per document. Shards, buckets and packets are deterministic, so task retries reproduce them.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import ragged
from starhouse.llm.batches import text_or_empty
from starhouse.operators.frames import union_all
from starhouse.operators.joins import detect_hot_keys, is_hot_key
from starhouse.sources.scratch import materialize

SHARD_BYTES = 6 << 20
FAN_OUT = 8192
NO_VALUE = np.iinfo(np.int64).max

_MIN_SHARD_BYTES = 1 << 18
_PACKET_SCHEMA = "lane BIGINT, entries BIGINT, packet BINARY"
_TARGET, _KEY, _COUNT, _LEAST, _SOURCE = _FIELDS = range(5)


class Occurrences(NamedTuple):
    """Fingerprints, each with a bucket id less than ``Shard.total`` and a value."""

    keys: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


class Totals(NamedTuple):
    """Fingerprints with their global count, minimum value, and the shard holding that minimum."""

    keys: np.ndarray
    counts: np.ndarray
    least: np.ndarray
    holders: np.ndarray


class Shard(NamedTuple):
    """The documents of shard ``number`` out of ``total``, in the same order in every pass."""

    number: int
    total: int
    doc_ids: pa.Array
    texts: pa.Array

    def ids(self) -> np.ndarray:
        """Return the document ids, with nulls replaced by 0."""
        return self.doc_ids.fill_null(0).to_numpy()

    def has_id(self) -> np.ndarray:
        """Return a mask of the documents with a non-null id."""
        return self.doc_ids.is_valid().to_numpy(zero_copy_only=False)

    def short_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Shorten hashes for a filter that tolerates one false positive per few thousand keys."""
        return (hashes % (self.total << 32)).view(np.int64)

    def occurrences(self, short_keys: np.ndarray, values: np.ndarray) -> Occurrences:
        """Pair short keys with their values, using each key's high bits as its bucket id."""
        return Occurrences(short_keys, short_keys >> 32, values)


class ShardedCorpus:
    """Documents (``doc_id``, ``text``) partitioned into shards of about ``shard_bytes`` of text.

    The texts are shuffled only once per query, regardless of how many passes read them.
    """

    def __init__(
        self, docs: DataFrame, shard_bytes: int = SHARD_BYTES, fan_out: int = FAN_OUT
    ):
        texts_df = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
        min_shards = min(
            4 * docs.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _MIN_SHARD_BYTES,
        )
        self._total = max(min_shards, math.ceil(total_bytes / shard_bytes))
        self._fan_out = fan_out
        salted_df = _salt_hot_ids(texts_df)
        shard_id = F.pmod(F.xxhash64(*salted_df.columns), self._total)
        self._rows = salted_df.select("doc_id", "text", shard_id.alias("shard"))

    def tally(
        self,
        extract_occurrences: Callable[..., Occurrences],
        previous_totals_df: DataFrame | None = None,
        mail: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate occurrences across all shards, for a later :meth:`apply` or :meth:`tally`.

        Each shard receives totals for those of its keys that occur at least twice and have a value
        other than ``NO_VALUE``. ``extract_occurrences`` is called like ``func`` in :meth:`apply`.
        """
        spans = self._spans()

        def pre_aggregate(shard: Shard, *side_inputs) -> pa.Table:
            keys, buckets, values = extract_occurrences(shard, *side_inputs)
            order = np.argsort(keys)
            runs = ragged.run_bounds(keys[order])
            entries = np.empty((len(_FIELDS), len(runs) - 1), np.int64)
            entries[_TARGET], entries[_SOURCE] = buckets[order[runs[:-1]]], shard.number
            entries[_KEY], entries[_COUNT] = keys[order[runs[:-1]]], np.diff(runs)
            entries[_LEAST] = np.minimum.reduceat(values[order], runs[:-1])
            return _pack(entries, shard.number, spans[0])

        def merge_partials(key: tuple, packets: pa.Table) -> pa.Table:
            return _pack(
                _build_duplicate_replies(_unpack(packets)), key[0].as_py(), spans[0]
            )

        partials_df = self._deliver(
            self.apply(pre_aggregate, _PACKET_SCHEMA, previous_totals_df, mail)
        )
        return self._deliver(
            partials_df.groupBy("lane").applyInArrow(merge_partials, _PACKET_SCHEMA)
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        totals_df: DataFrame | None = None,
        mail: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard and return the combined rows.

        ``func`` receives, in order: the shard; its totals, if ``totals_df`` (from :meth:`tally`) is
        given; and the rows of ``mail`` whose ``lane`` is the shard number, if ``mail`` is given.
        """
        num_shards = self._total
        has_totals = totals_df is not None
        has_messages = mail is not None

        def build_shard(key: tuple, docs: pa.Table) -> Shard:
            docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            doc_ids = docs["doc_id"].combine_chunks()
            texts = docs["text"].combine_chunks()
            return Shard(key[0].as_py(), num_shards, doc_ids, texts)

        def apply_grouped(key: tuple, docs: pa.Table) -> pa.Table:
            return func(build_shard(key, docs))

        def apply_cogrouped(
            key: tuple, docs: pa.Table, side_input: pa.Table
        ) -> pa.Table:
            if not has_totals:
                return func(build_shard(key, docs), side_input)
            is_packet = side_input["packet"].is_valid()
            totals = Totals(*_unpack(side_input.filter(is_packet))[_KEY:])
            messages = [side_input.filter(pc.invert(is_packet))] if has_messages else []
            return func(build_shard(key, docs), totals, *messages)

        # Give each side input its own shuffle, so it is computed once and reused across passes.
        side_inputs = [
            df.repartition("lane") for df in (totals_df, mail) if df is not None
        ]
        shards = self._rows.groupBy("shard")
        if not side_inputs:
            return shards.applyInArrow(apply_grouped, schema)
        return shards.cogroup(union_all(side_inputs).groupBy("lane")).applyInArrow(
            apply_cogrouped, schema
        )

    def _spans(self) -> list[int]:
        """Return the number of targets that share a packet on each hop, ending with 1.

        With more targets than ``fan_out``, packets would shrink to single entries. Each packet is
        instead addressed to a range of targets, one of which splits and forwards it.
        """
        spans = [1]
        while spans[0] * self._fan_out < self._total:
            spans.insert(0, spans[0] * self._fan_out)
        return spans

    def _deliver(self, packets_df: DataFrame) -> DataFrame:
        for span in self._spans()[1:]:
            packets_df = packets_df.groupBy("lane").applyInArrow(
                _make_packet_forwarder(span), _PACKET_SCHEMA
            )
        return packets_df


def _salt_hot_ids(texts_df: DataFrame) -> DataFrame:
    """Salt the rows of hot document ids, including null, so they do not all land in one shard.

    The salted rows are materialized because a task retry could assign different salts.
    """
    (hot_keys,) = detect_hot_keys(texts_df, ["doc_id"])
    if not hot_keys:
        return texts_df
    is_hot = is_hot_key(["doc_id"], hot_keys)
    salted_df = texts_df.where(is_hot).withColumn(
        "copy_no", F.monotonically_increasing_id()
    )
    materialized_df = materialize(salted_df, "repeated-ids")
    return texts_df.where(~is_hot).unionByName(
        materialized_df, allowMissingColumns=True
    )


def _make_packet_forwarder(span: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def forward(key: tuple, packets: pa.Table) -> pa.Table:
        entries = _unpack(packets)
        return _pack(
            entries.take(np.argsort(entries[_KEY]), axis=1), key[0].as_py(), span
        )

    return forward


def _build_duplicate_replies(entries: np.ndarray) -> np.ndarray:
    """Return the totals of duplicate keys, addressed back to the shards that sent them."""
    order = np.argsort(entries[_KEY])
    runs = ragged.run_bounds(entries[_KEY][order])
    counts = np.add.reduceat(entries[_COUNT][order], runs[:-1])
    min_values = np.minimum.reduceat(entries[_LEAST][order], runs[:-1])
    duplicates = np.flatnonzero((counts > 1) & (min_values != NO_VALUE))
    sender_counts = runs[duplicates + 1] - runs[duplicates]
    replies = entries.take(
        order[ragged.concat_ranges(runs[duplicates], sender_counts)], axis=1
    )
    min_values = np.repeat(min_values[duplicates], sender_counts)
    candidate_shards = np.where(
        replies[_LEAST] == min_values, replies[_SOURCE], NO_VALUE
    )
    owner_shards = np.minimum.reduceat(
        candidate_shards, ragged.lengths_to_bounds(sender_counts)[:-1]
    )
    replies[_TARGET], replies[_COUNT] = replies[_SOURCE], np.repeat(
        counts[duplicates], sender_counts
    )
    replies[_LEAST], replies[_SOURCE] = min_values, np.repeat(
        owner_shards, sender_counts
    )
    return replies


def _pack(entries: np.ndarray, sender: int, span: int) -> pa.Table:
    """Serialize entries, which must be sorted by key, into one packet per ``span`` targets.

    Keys are delta-encoded and all fields are split into byte planes, so little more than the
    random bits remains after compression.
    """
    groups = entries[_TARGET] // span
    order = np.argsort(groups.astype(np.uint16), kind="stable")
    runs = ragged.run_bounds(groups[order])
    codec, packets = pa.Codec("zstd"), []
    for start, end in pairwise(runs.tolist()):
        chunk = entries.take(order[start:end], axis=1)
        chunk[_KEY, 1:] = np.diff(chunk[_KEY])
        planes = chunk.view(np.uint8).reshape(len(_FIELDS), -1, 8).transpose(0, 2, 1)
        packets.append(codec.compress(planes.tobytes(), asbytes=True))
    lanes = groups[order[runs[:-1]]] * span + sender % span
    return pa.table(
        {
            "lane": lanes,
            "entries": np.diff(runs),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _unpack(packets: pa.Table) -> np.ndarray:
    offsets = ragged.lengths_to_bounds(packets["entries"].to_numpy())
    entries = np.empty((len(_FIELDS), offsets[-1]), np.int64)
    entry_bytes = entries.view(np.uint8).reshape(len(_FIELDS), -1, 8)
    codec = pa.Codec("zstd")
    for packet, (start, end) in zip(packets["packet"], pairwise(offsets.tolist())):
        raw = codec.decompress(packet.as_buffer(), len(_FIELDS) * 8 * (end - start))
        planes = np.frombuffer(raw, np.uint8).reshape(len(_FIELDS), 8, -1)
        for plane in range(8):
            entry_bytes[:, start:end, plane] = planes[:, plane]
        entries[_KEY, start:end] = entries[_KEY, start:end].cumsum()
    return entries
