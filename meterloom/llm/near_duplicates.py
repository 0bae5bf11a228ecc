"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

No step enumerates the candidate pairs in a bucket, and no bucket is truncated:

1. Documents with identical shingle sets are linked and deduplicated to one representative.
2. Each LSH bucket is merged into the *neighbourhood* of its highest-degree document, the *hub*.
   Each text is therefore shuffled to a few neighbourhoods, rather than once per band or candidate.
3. Each neighbourhood is compared in blocks of bounded size, with the hub replicated to every block.
   This fully resolves single-block neighbourhoods, and connects a large cluster of near duplicates
   through its hub.
4. Oversized neighbourhoods remain, such as many texts that share one passage. Their members are
   re-bucketed by their rarest shingles (prefix filtering), which misses no match and leaves most of
   them without candidates. Candidates that are not yet connected are compared in block pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from meterloom.execution import materialize, materialize_result
from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.hashing import iter_utf8_bytes
from meterloom.llm.minhash import (
    CirculantMinHash,
    MinHashSettings,
    find_component_roots,
    select_prefix_shingles,
    compute_shingle_set,
)
from meterloom.llm.sharing import broadcast, limit_arrow_batch_size
from meterloom.llm.vectors import count_hashes
from meterloom.operators.components import connected_components
from meterloom.operators.joins import (
    join_groups,
    prefilter_by_keys,
    split_by_key_bitmap,
    broadcast_if_small,
)

FREQUENCY_BUCKETS = 2**20
KEY_ARRAY_TYPE = pa.list_(pa.int64())
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the connected component, and that document is the one kept.
    Matches are verified on the full shingle sets of untruncated texts; the threshold is inclusive.
    A null text, or one without words, matches nothing. Rows that share an id are treated as one
    document with the matches of all their texts. Rows with a null id are kept, with no component.
    """

    def build_result() -> DataFrame:
        texts = select_id_and_text(documents)
        sketches = materialize(_compute_sketches(texts, settings))
        with_id = sketches.filter("doc_id IS NOT NULL")
        components = _find_components(with_id.filter("n_shingles > 0"), texts, settings)
        grouped = _with_component_nodes(with_id, components).select(
            "doc_id", "n_shingles", "node"
        )
        without_id = sketches.filter("doc_id IS NULL").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return grouped.union(without_id).selectExpr(
            "doc_id", "n_shingles", "node AS component_id", "doc_id <=> node AS kept"
        )

    limit_arrow_batch_size(documents.sparkSession)
    return materialize_result(documents.sparkSession, build_result)


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`.

    If several rows share the kept id, the one with the lowest hash is kept. Rows with a null id
    are always kept. A bitmap of dropped and duplicate ids lets non-matching rows skip the shuffle.
    """
    results = find_near_duplicates(documents, settings).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        results.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = materialize(duplicate_ids.drop("count"))
    rows = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("row")
    )
    candidates, passthrough = split_by_key_bitmap(rows, duplicate_ids, "doc_id")
    id_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = (
        candidates.join(
            broadcast_if_small(duplicate_ids.filter("NOT kept")), "doc_id", "left_anti"
        )
        .withColumn("n", F.row_number().over(id_window))
        .filter("n = 1")
        .drop("n")
    )
    return (
        passthrough.union(deduplicated)
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    minhash = broadcast(texts.sparkSession, CirculantMinHash(settings))
    fields = {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "buckets": KEY_ARRAY_TYPE,
    }

    @F.arrow_udf("n_shingles bigint, digest binary, buckets array<bigint>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            compute_shingle_set(text, settings) for text in iter_utf8_bytes(texts)
        )
        rows = [
            (len(s), xxh3_128_digest(s), minhash.value.band_keys(s))
            for s in shingle_sets
        ]
        return pa.array(rows, pa.struct(fields))

    return texts.select("doc_id", F.inline(F.array(compute_sketch("text"))))


def _find_components(
    sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (high, low) pairs that map each matched document to its component's minimum id."""
    distinct_sets = materialize(
        sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    representatives = distinct_sets.filter("copies > 1").selectExpr(
        "digest", "copies", "doc_id AS low"
    )
    exact_edges = sketches.selectExpr("digest", "doc_id AS high")
    exact_edges = join_groups(
        exact_edges, representatives, "digest", size="copies", spread_by="high"
    )

    members = _build_neighbourhoods(
        distinct_sets.withColumn("node", F.col("doc_id")), settings
    )
    non_blank_texts = prefilter_by_keys(texts, members, "doc_id").filter(
        F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    members = materialize(
        members.hint("shuffle_hash").join(non_blank_texts, "doc_id").distinct()
    )
    near_edges = _verify(_assign_hub_blocks(members), settings)
    components = connected_components(
        near_edges.union(exact_edges.filter("high > low").select("high", "low"))
    )

    multi_block_members = members.filter("core_blocks + other_blocks > 2")
    if multi_block_members.isEmpty():
        return components
    cross_edges = materialize(
        _find_cross_component_edges(multi_block_members, components, settings)
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _find_cross_component_edges(
    multi_block_members: DataFrame, components: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find edges between members of oversized neighbourhoods that are in different components."""
    texts = multi_block_members.groupBy("doc_id", "text").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min("smallest_set").alias("smallest_set"),
    )
    texts = materialize(_with_component_nodes(texts, components))
    counts = count_hashes(
        texts,
        lambda text: compute_shingle_set(text.encode(), settings),
        FREQUENCY_BUCKETS,
    )
    frequencies = broadcast(texts.sparkSession, counts.astype(np.float32))

    @F.arrow_udf("array<bigint>")
    def compute_prefix_keys(texts: pa.Array, min_set_sizes: pa.Array) -> pa.Array:
        shingle_sets = (
            compute_shingle_set(text, settings) for text in iter_utf8_bytes(texts)
        )
        keys = [
            select_prefix_shingles(
                s, frequencies.value, min(min_size, len(s)), settings.percent
            )
            for s, min_size in zip(shingle_sets, min_set_sizes.to_pylist())
        ]
        return pa.array(keys, KEY_ARRAY_TYPE)

    keyed = materialize(
        texts.withColumn("buckets", compute_prefix_keys("text", "smallest_set")).drop(
            "text"
        )
    )
    members = _build_neighbourhoods(keyed, settings).join(
        texts.select("doc_id", "text"), "doc_id"
    )
    return _verify(_assign_block_pairs(members), settings)


def _with_component_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `node`, the minimum id in each document's connected component."""
    roots = components.selectExpr("high AS doc_id", "low AS node")
    return df.join(roots, "doc_id", "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )


def _build_neighbourhoods(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Group documents by the hubs of their `buckets`, returning one row per `hub` and member.

    Documents with the same `node` are already connected, so single-node buckets are skipped. The
    *core* of a neighbourhood is the hub's node; core and non-core members get separate blocks.
    """
    bucketed = documents.select(
        "doc_id", "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    multi_node_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            (F.min("node") < F.max("node")).alias("unsettled"),
        )
        .filter("unsettled")
    )
    bucketed = join_groups(
        bucketed, multi_node_buckets, "bucket", size="size", spread_by="doc_id"
    )
    degree = F.sum("size").over(Window.partitionBy("doc_id"))
    bucketed = materialize(bucketed.withColumn("connections", degree))

    max_degree_doc = F.min(
        F.struct(-F.col("connections"), "n_shingles", "doc_id", "node")
    )
    hubs = materialize(
        bucketed.groupBy("bucket", "size").agg(max_degree_doc.alias("best"))
    )
    members = materialize(
        join_groups(
            bucketed.drop("size"), hubs, "bucket", size="size", spread_by="doc_id"
        )
        .withColumns({"hub": F.col("best.doc_id"), "core": F.expr("node = best.node")})
        .select("hub", "core", "doc_id", "node", "n_shingles")
        .distinct()
    )

    def count_blocks(condition: Column) -> Column:
        doc_count = F.count_if(condition)
        shingle_count = F.sum(condition.cast("int") * F.col("n_shingles"))
        load = F.greatest(
            doc_count / settings.block_documents,
            shingle_count / settings.block_shingles,
        )
        return F.least(F.ceil(load), doc_count)

    hub_stats = materialize(
        members.groupBy("hub").agg(
            F.count("*").alias("size"),
            F.min("n_shingles").alias("smallest_set"),
            count_blocks(F.col("core")).alias("core_blocks"),
            count_blocks(~F.col("core")).alias("other_blocks"),
        )
    )
    return join_groups(members, hub_stats, "hub", size="size", spread_by="doc_id")


def _assign_hub_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into `task` blocks, replicating the hub to every block."""
    num_blocks = F.col("other_blocks")
    assigned_block = F.array(F.pmod(F.xxhash64("doc_id"), num_blocks))
    tasks = F.when(F.col("core"), F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        assigned_block
    )
    return members.withColumn("task", F.explode(tasks))


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Create a `task` for each pair of blocks in a neighbourhood, unless both are core blocks."""
    is_core = F.col("core")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(is_core, other_blocks + F.pmod(doc_hash, core_blocks)).otherwise(
        F.pmod(doc_hash, other_blocks)
    )
    partner_ids = F.sequence(
        F.lit(0),
        F.when(is_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
    )
    paired = members.withColumn("partner", F.explode(partner_ids)).filter(
        F.col("partner") != block_id
    )
    return paired.withColumn(
        "task", F.array(F.least(block_id, "partner"), F.greatest(block_id, "partner"))
    )


def _verify(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Check exact Jaccard similarity within each task, which emits at most one edge per text."""
    tasks = members.select("hub", "task", "node", "text").groupBy("hub", "task")
    return tasks.applyInArrow(
        lambda block: _find_block_edges(block, settings), "high bigint, low bigint"
    )


def _find_block_edges(block: pa.Table, settings: MinHashSettings) -> pa.Table:
    nodes = block["node"].to_numpy()
    shingle_sets = [
        compute_shingle_set(text, settings) for text in iter_utf8_bytes(block["text"])
    ]
    roots = find_component_roots(nodes, shingle_sets, settings.percent)
    return pa.table({"high": nodes[nodes > roots], "low": roots[nodes > roots]})
