"""Prefix filtering: find the rarest shared n-grams of each reading (encoded variant of a line).

There is one n-gram per word, so they are grouped as packed sorted runs: first by hash, to find the
shared n-grams, and then by reading, to select the rarest. Packing truncates hashes and quantizes
frequencies. This causes no false negatives, because any n-gram ordering works as long as it is
consistent across readings, and hash collisions only make n-grams appear more widely shared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from feiralake.llm.packed_runs import (
    low_bits,
    pack_key_value,
    build_sorted_runs,
    sharding,
)
from feiralake.llm.runtime import stage_to_scratch, staging
from feiralake.operators.rows import union_all

_PASSES = 2
_RARITY_BITS = 8
# A doubled `monotonically_increasing_id` stores its partition ID above this many bits.
_ROW_BITS = 34
# Hot n-grams that would skew a shard are detected by sampling one in this many readings.
_PROBE_SHARE = 256
_COMMON_FREQUENCY = 1 << 14
_MAX_COMMON = 1 << 16


@dataclass(frozen=True)
class _Ordinals:
    """Maps reading IDs to ordinals below `count`, removing the large gaps between partitions."""

    stride: int
    count: int

    @property
    def bits(self) -> int:
        return self.count.bit_length()

    def of(self, reading_id: Column) -> Column:
        return shiftright(reading_id, _ROW_BITS) * self.stride + low_bits(
            reading_id, _ROW_BITS
        )

    def reading(self, ordinal: int) -> int:
        return (ordinal // self.stride << _ROW_BITS) + ordinal % self.stride


def bucket_by_rarest_ngrams(readings: DataFrame, ngram_size: int) -> DataFrame:
    """Return each `reading` and its `length` once per `bucket` of its rarest shared n-grams.

    A reading has `length` `codes` and shares at least `min_shared` n-grams with any match. Only the
    rarest of those is needed to find the match, so the `min_shared - 1` most frequent are skipped
    and readings with too few shared n-grams are dropped entirely.

    Each pass processes one hash partition of the n-grams to limit peak shuffle disk usage.
    """
    spark = readings.sparkSession
    reading_id = col("reading")
    agg_exprs = (
        F.sum(col("length") + 1),
        F.max(low_bits(reading_id, _ROW_BITS)),
        F.max(reading_id),
    )
    num_ngrams, max_row, max_id = (
        value or 0 for value in readings.agg(*agg_exprs).first()
    )
    ordinals = _Ordinals(max_row + 1, (max_row + 1) * ((max_id >> _ROW_BITS) + 1))
    readings = readings.withColumn("ordinal", ordinals.of(reading_id))

    with staging(spark) as stage:
        common = stage(_find_frequent_ngrams(readings, ngram_size, ordinals))
        pass_results = []
        ngrams = _hash_ngrams(readings, ngram_size, ordinals)
        with sharding(spark, num_ngrams // _PASSES) as num_shards:
            for pass_index in range(_PASSES):
                pass_ngrams = ngrams.where(pmod("token", _PASSES) == pass_index)
                pass_results.append(
                    stage(_shared(pass_ngrams, common, num_shards, ordinals))
                )
        shared = union_all(pass_results)
        with sharding(spark, shared.agg(F.sum("size")).first()[0] or 0) as num_shards:
            return stage_to_scratch(
                _select_rarest_buckets(shared, readings, num_shards, ordinals)
            )


def _hash_ngrams(
    readings: DataFrame, ngram_size: int, ordinals: _Ordinals
) -> DataFrame:
    """Hash each n-gram to a `token`, and truncate that to a `key` that packs with the `ordinal`.

    N-grams extend past either end of a reading by up to half their size. Hashes are salted with
    the parity of the reading ID, so they differ between odd and even readings.
    """
    starts = sequence(
        lit(-(ngram_size // 2)), col("length") + ngram_size // 2 - ngram_size
    )
    codes = (get("codes", col("start") + offset) for offset in range(ngram_size))
    ngrams = readings.select(
        "reading", "ordinal", "codes", explode(starts).alias("start")
    )
    ngram_hash = xxhash64(low_bits(col("reading"), 1), *codes)
    ngrams = ngrams.select("ordinal", ngram_hash.alias("token"))
    return ngrams.withColumn("key", shiftrightunsigned("token", ordinals.bits + 1))


def _find_frequent_ngrams(
    readings: DataFrame, ngram_size: int, ordinals: _Ordinals
) -> DataFrame:
    """Return the `key`, `common_bucket` and estimated `common_frequency` of each hot n-gram.

    Reading IDs are assigned in hash order, so the lowest IDs are effectively a random sample.
    An n-gram that the sample misses is counted in its shard as usual.
    """
    sample = readings.where(
        col("reading") < ordinals.reading(ordinals.count // _PROBE_SHARE)
    )
    bucket = xxhash64(F.min("ordinal"), F.max("ordinal")).alias("common_bucket")
    frequency = (F.count("*") * _PROBE_SHARE).alias("common_frequency")
    key_stats = (
        _hash_ngrams(sample, ngram_size, ordinals).groupBy("key").agg(bucket, frequency)
    )
    common = key_stats.where(col("common_frequency") >= _COMMON_FREQUENCY)
    return common.orderBy(desc("common_frequency")).limit(_MAX_COMMON)


def _shared(
    ngrams: DataFrame, common: DataFrame, num_shards: int, ordinals: _Ordinals
) -> DataFrame:
    """Return n-grams shared across readings as `bucket`, `frequency` and a `run` of `size` entries.

    The bucket ID hashes the minimum and maximum reading ordinal. This merges the n-grams of a
    repeated passage, which would otherwise each generate the same candidate pairs. Hot n-grams
    already have a bucket ID, so they are flagged with a negative key and spread across all shards.
    """
    ngrams = ngrams.join(broadcast(common), "key", "left")
    is_common = col("common_bucket").isNotNull()
    key = when(is_common, bitwise_not("key")).otherwise(col("key"))
    shard_key = when(is_common, col("ordinal")).otherwise(col("token"))
    entries = ngrams.select(
        pmod(xxhash64(shard_key), num_shards).alias("shard"),
        pack_key_value(key, col("ordinal"), ordinals.bits).alias("entry"),
    )
    runs = build_sorted_runs(entries, ordinals.bits, keep_single=col("entry") < 0)
    runs = runs.join(
        broadcast(common.withColumn("key", bitwise_not("key"))), "key", "left"
    )
    min_ordinal, max_ordinal = (
        low_bits(element_at("run", i), ordinals.bits) for i in (1, -1)
    )
    return runs.where(is_common | (min_ordinal < max_ordinal)).select(
        coalesce("common_bucket", xxhash64(min_ordinal, max_ordinal)).alias("bucket"),
        coalesce("common_frequency", size("run")).alias("frequency"),
        size("run").alias("size"),
        "run",
    )


def _select_rarest_buckets(
    shared: DataFrame, readings: DataFrame, num_shards: int, ordinals: _Ordinals
) -> DataFrame:
    """Return each `reading` once per `bucket` that may hold its rarest n-gram shared with a match."""
    rank_bits = 63 - (ordinals.count // num_shards).bit_length()
    bucket_bits = rank_bits - _RARITY_BITS
    log_frequency = floor(log2("frequency") * ((1 << _RARITY_BITS) // 64))
    rank = pack_key_value(
        log_frequency, low_bits(col("bucket"), bucket_bits), bucket_bits
    )
    ordinal = low_bits(col("entry"), ordinals.bits)
    entries = shared.select(rank.alias("rank"), explode("run").alias("entry")).select(
        (ordinal % num_shards).alias("shard"),
        pack_key_value(floor(ordinal / num_shards), col("rank"), rank_bits).alias(
            "entry"
        ),
    )
    ranked = build_sorted_runs(entries, rank_bits, keep_single=lit(True))
    ranked = ranked.select(
        (col("key") * num_shards + col("shard")).alias("ordinal"), "run"
    )
    ranked = ranked.join(readings.drop("codes"), "ordinal")
    prefix = F.slice("run", 1, greatest(size("run") - col("min_shared") + 1, lit(0)))
    members = ranked.select(
        "reading", "length", explode(array_distinct(prefix)).alias("entry")
    )
    bucket = low_bits(col("entry"), bucket_bits).alias("bucket")
    return members.select(bucket, "reading", "length").distinct()
