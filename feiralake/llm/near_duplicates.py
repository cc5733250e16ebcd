"""Near-duplicate detection using b-bit MinHash LSH, verified against full shingle sets.

Exact duplicates are collapsed first. Texts that share a band hash form a bucket, and buckets are
compared in bounded-size tiles: first by signature, then by text only where the estimated similarity
is high. Each tile emits at most one edge per document rather than every matching pair.

A bucket too large for one tile is split into blocks that share an anchor document, which connects a
large cluster of near duplicates in linear time. Only documents outside the largest component are
then compared with the other blocks, so that no connection is missed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from feiralake.llm.minhash import SKETCH_SCHEMA, MinHash, find_clusters
from feiralake.llm.runtime import stage_to_scratch, text_udf
from feiralake.operators.components import connected_components
from feiralake.operators.joins import lookup_join, null_safe_join

# A document occupies ceil(n_shingles / SHINGLES_PER_SLOT) slots in a block.
SHINGLES_PER_SLOT = 2000

# The document ID, plus a text hash that distinguishes rows with the same ID.
_ROW_KEY = ["doc_id", "version"]
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["cluster", *_ROW_KEY, "component"], pa.int64())
)
_EDGE_SCHEMA = pa.schema(dict.fromkeys(["node", "component"], pa.int64()))


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_places: int = 400
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component, and only that document is
    kept. `block_places`, the slots per block, controls task memory and does not affect the result.

    Texts that are null or contain no words have no shingles and never match. Rows with a null ID
    never match either; they get a null component and are kept. Rows with the same ID are treated as
    one document that can match on any of its texts. Other columns are ignored, and empty input
    produces an empty result.
    """
    docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    sketch = text_udf(docs.sparkSession, minhash.sketch, SKETCH_SCHEMA)("text").alias(
        "sketch"
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    sketches = stage_to_scratch(
        docs.select(*_ROW_KEY, digest, sketch).select(*_ROW_KEY, "digest", "sketch.*")
    )

    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_sketches, exact_edges = _collapse_exact_duplicates(valid_sketches)
    members = stage_to_scratch(_bucket_members(unique_sketches, block_places))
    multi_block_members = members.where(col("blocks") > 1)

    candidates = stage_to_scratch(
        _find_candidate_clusters(_tiles_within_blocks(members), minhash)
    )
    text_keys = (
        candidates.select(_ROW_KEY)
        .union(multi_block_members.select(_ROW_KEY))
        .distinct()
    )
    texts = stage_to_scratch(
        null_safe_join(docs, text_keys, _ROW_KEY, "semi").dropDuplicates(_ROW_KEY)
    )
    components = connected_components(
        _verify_candidates(candidates, texts, minhash).union(exact_edges)
    )

    if not multi_block_members.isEmpty():
        tiles = _tiles_across_blocks(
            stage_to_scratch(_with_component(multi_block_members, components)),
            block_places,
        )
        cross_block_edges = _verify_candidates(
            _find_candidate_clusters(tiles, minhash), texts, minhash
        )
        components = connected_components(cross_block_edges.union(components))

    return _with_component(sketches, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, preserving all columns.

    The result is also deduplicated on `doc_id` and `text`.
    """
    duplicate_ids = (
        group_near_duplicates(docs, minhash).where(~col("kept")).select("doc_id")
    )
    return lookup_join(docs, duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct text, and an edge from each document to its text's lowest ID."""
    sketch_aggs = [
        first(name).alias(name)
        for name in ("version", "n_shingles", "signature", "bands")
    ]
    unique_sketches = stage_to_scratch(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    canonical_ids = unique_sketches.select("digest", col("doc_id").alias("original"))
    return unique_sketches, lookup_join(sketches, canonical_ids, "digest").select(
        "doc_id", "original"
    )


def _bucket_members(sketches: DataFrame, block_places: int) -> DataFrame:
    """Return the members of non-singleton buckets. Bands with identical members share a bucket."""
    sketches = sketches.withColumn(
        "places", ceil(col("n_shingles") / SHINGLES_PER_SLOT)
    )
    banded = sketches.select("version", "places", explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        bit_xor("version").alias("bucket"),
        F.min("version").alias("anchor"),
        ceil(F.sum("places") / block_places).alias("blocks"),
        count("*").alias("size"),
    )
    members = lookup_join(banded.drop("places"), buckets.where(col("size") > 1), "band")
    members = members.select("bucket", "anchor", "blocks", "version").distinct()
    return members.join(sketches.select(*_ROW_KEY, "places", "signature"), "version")


def _block_id(block_count_col: str) -> Column:
    return pmod("version", block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    is_anchor = col("version") == col("anchor")
    block_ids = when(is_anchor, _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    return members.withColumn("block", explode(block_ids)).select(
        xxhash64("bucket", "block").alias("tile"),
        *_ROW_KEY,
        col("doc_id").alias("component"),
        "signature",
    )


def _tiles_across_blocks(members: DataFrame, block_places: int) -> DataFrame:
    """Build tiles that pair members outside a bucket's largest component with the whole bucket."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("places").alias("places")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("places", "component"))["component"].alias("largest"),
        ceil((F.sum("places") - F.max("places")) / block_places).alias("stray_blocks"),
    )
    unresolved = lookup_join(
        members, stage_to_scratch(buckets.where(col("stray_blocks") > 0)), "bucket"
    )
    outliers = unresolved.where(col("component") != col("largest")).withColumns(
        {"row": _block_id("stray_blocks"), "column": explode(_all_block_ids("blocks"))}
    )
    all_members = unresolved.withColumns(
        {"row": explode(_all_block_ids("stray_blocks")), "column": _block_id("blocks")}
    )
    tile = xxhash64("bucket", "row", "column").alias("tile")
    return outliers.unionByName(all_members).select(
        tile, *_ROW_KEY, "component", "signature"
    )


def _find_candidate_clusters(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Cluster each tile's documents using cross-component pairs with high estimated similarity."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        versions = tile["version"].to_numpy()
        components = tile["component"].to_numpy()
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(versions), -1)
        )
        is_similar = minhash.estimates(signatures) >= minhash.min_estimate
        cluster_ids = np.zeros(len(versions), np.uint64)
        is_candidate = np.zeros(len(versions), bool)
        for rows in find_clusters(is_similar & (components[:, None] != components)):
            cluster_ids[rows] = xxhash.xxh3_64_intdigest(np.unique(versions[rows]))
            is_candidate[rows] = True
        labelled = pa.table(
            [cluster_ids.view(np.int64), tile["doc_id"], versions, components],
            schema=_CANDIDATE_SCHEMA,
        )
        return labelled.filter(is_candidate)

    schema = "cluster long, doc_id long, version long, component long"
    return tiles.groupBy("tile").applyInArrow(cluster_tile, schema).distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare each cluster's texts and return edges with the same connectivity as all its matches."""

    def verify_cluster(cluster: pa.Table) -> pa.Table:
        components = cluster["component"].to_numpy()
        min_components = components.copy()
        for rows in find_clusters(minhash.links(cluster["text"].combine_chunks())):
            min_components[rows] = components[rows].min()
        return pa.table([components, min_components], schema=_EDGE_SCHEMA).filter(
            components != min_components
        )

    with_texts = null_safe_join(candidates, texts, _ROW_KEY).withColumn(
        "text", make_valid_utf8("text")
    )
    return with_texts.groupBy("cluster").applyInArrow(
        verify_cluster, "node long, component long"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))
