"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. Near duplicates collide in several bands, so each document can skip its largest buckets and still share
   another bucket with every match. This eliminates hot buckets caused by boilerplate.
3. The best-connected member of each bucket is its leader, and buckets with the same leader form a group.
   This reduces the many buckets of a duplicate cluster to one or two groups, and comparing each member with
   its leader connects most of the cluster in linear time.
4. In groups that still contain several components, members outside the largest are compared with all others.
   No candidate is dropped, so the cost of this step is the number of such members times their group's size.

Comparisons run in tiles of bounded size. Signatures are shuffled to a tile first, texts are joined only for
candidates that pass pruning, and each tile returns a spanning forest rather than all pairs. Lookups by set,
bucket, group or component use skew joins, so rows with a hot key are not shuffled to a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tollbook.llm.arrays import (
    nest,
    lengths_to_offsets,
    run_offsets,
    slice_batches_by_bytes,
    unnest,
)
from tollbook.llm.minhash import (
    SimilarityConfig,
    shingle_sets,
    compute_signatures,
    prune_candidate_pairs,
)
from tollbook.llm.tables import read_corpus, store, select_texts
from tollbook.operators.graphs import connected_components
from tollbook.operators.joins import skew_join

# When sizing tiles, a document gains one unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 1000
_PAIRS_PER_BLOCK = 20_000


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = 512,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    Texts are compared as sets of word shingles, after lowercasing A-Z and splitting on ASCII whitespace. Documents
    whose Jaccard similarity meets the threshold are linked. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and only that document is marked ``kept``.

    A text shorter than the shingle size yields one shingle. A null or wordless text yields none and is never
    linked. A row with a null ``doc_id`` is never linked, has no component and is kept. Duplicate rows get the
    same result. If different texts share a ``doc_id``, the one with the most shingles is used for matching.

    Args:
        tile_side: approximate number of short documents on each side of a comparison tile.
    """
    schema = "doc_id bigint, n_shingles bigint, set_id binary, signature array<bigint>"
    sketches = store(
        select_texts(documents).mapInArrow(partial(_sketch_batches, similarity), schema)
    )
    exact_groups = store(_group_identical_sets(sketches))
    canonical_docs = exact_groups.filter(col("doc_id") == col("original"))
    unique_sketches = sketches.join(
        canonical_docs, ["doc_id", "set_id"], "left_semi"
    ).dropDuplicates(["doc_id"])
    candidates = store(
        _with_candidate_bands(unique_sketches.drop("set_id"), similarity)
    )
    texts = store(select_texts(documents).join(candidates, "doc_id", "left_semi"))

    def find_components(tiles: DataFrame) -> DataFrame:
        return connected_components(
            store(_find_component_edges(tiles, candidates, texts, similarity))
        )

    followers = store(_group_by_leader(candidates))
    leader_roots = find_components(_leader_tiles(followers, tile_side))
    remaining_roots = find_components(
        _outsider_tiles(followers, leader_roots, tile_side)
    )

    assignments = exact_groups.select("doc_id", col("original").alias("component"))
    for roots in (leader_roots, remaining_roots):
        assignments = _relabel_components(assignments, roots)
    component = coalesce("component", "doc_id")
    is_canonical = component.eqNullSafe(col("doc_id"))
    labelled = sketches.select("doc_id", "n_shingles").join(
        assignments, "doc_id", "left"
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 0.75 Jaccard threshold on five-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches):
        doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(doc_shingles, similarity.bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "set_id": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "signature": nest(
                    signatures.ravel(),
                    np.arange(len(doc_shingles) + 1) * similarity.bands,
                ),
            }
        )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, set_id, original)``, where ``original`` is the smallest id with the same shingle set."""
    valid = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    doc_sets = valid.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "set_id"))["set_id"].alias("set_id")
    )
    set_stats = doc_sets.groupBy("set_id").agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )
    duplicate_sets = store(set_stats.filter(col("count") > 1))
    joined = skew_join(doc_sets, duplicate_sets, "set_id", "left", sizes=duplicate_sets)
    return joined.select(
        "doc_id", "set_id", coalesce("first", "doc_id").alias("original")
    )


def _with_candidate_bands(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep sketches that may have a match and add ``open_bands``, the bands whose buckets must be searched.

    If two documents share m buckets, the smallest of these is not among the m - 1 largest of either.
    ``reach`` is the total size of all buckets that a document shares with others.
    """
    bands = sketches.select("doc_id", posexplode("signature").alias("band", "value"))
    members = bands.select("doc_id", "band", xxhash64("band", "value").alias("bucket"))
    shared_buckets = store(members.groupBy("bucket").count().filter(col("count") > 1))
    bands_by_size = sort_array(collect_list(struct("count", "band")))["band"]
    collisions = skew_join(members, shared_buckets, "bucket", sizes=shared_buckets)
    ranked = collisions.groupBy("doc_id").agg(
        bands_by_size.alias("bands"), F.sum("count").alias("reach")
    )
    n_open = F.size("bands") - (similarity.least_shared_bands() - 1)
    candidates = ranked.filter(n_open > 0).select(
        "doc_id", "reach", F.slice("bands", 1, n_open).alias("open_bands")
    )
    return sketches.join(candidates, "doc_id")


def _group_by_leader(candidates: DataFrame) -> DataFrame:
    """Return distinct ``(leader, doc_id, weight)`` rows pairing documents with bucket leaders, excluding self-pairs."""
    members = candidates.withColumn("band", explode("open_bands")).select(
        xxhash64("band", get("signature", col("band"))).alias("bucket"),
        "doc_id",
        "reach",
        (1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight"),
    )
    leader = F.min(struct(-col("reach"), "doc_id"))["doc_id"].alias("leader")
    leaders = store(
        members.groupBy("bucket")
        .agg(leader, count("*").alias("count"))
        .filter(col("count") > 1)
    )
    followers = skew_join(members, leaders, "bucket", sizes=leaders).filter(
        col("doc_id") != col("leader")
    )
    return followers.select("leader", "doc_id", "weight").distinct()


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each merged ``component`` with its root."""
    joined = skew_join(
        rows, roots.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def _leader_tiles(followers: DataFrame, tile_side: int) -> DataFrame:
    """Build tiles that compare each leader with the members of its group."""
    group_sizes = store(followers.groupBy("leader").agg(F.sum("weight").alias("count")))
    n_parts = ceil(col("count") / tile_side)
    leaders = group_sizes.select(
        "leader",
        col("leader").alias("doc_id"),
        _explode_partition_ids(n_parts).alias("part"),
    )
    with_sizes = skew_join(followers, group_sizes, "leader", sizes=group_sizes)
    members = with_sizes.select(
        "leader", "doc_id", _hash_partition_id(n_parts).alias("part")
    )
    is_leader = col("doc_id") == col("leader")
    return leaders.union(members).select(
        xxhash64("leader", "part").alias("tile"),
        "doc_id",
        col("doc_id").alias("component"),
        is_leader.alias("left"),
        (~is_leader).alias("right"),
    )


def _outsider_tiles(
    followers: DataFrame, roots: DataFrame, tile_side: int
) -> DataFrame:
    """Build tiles that compare each follower outside its group's largest component with all other followers.

    Each group is hash-partitioned into ``outer`` partitions for members outside the largest component, followed by
    ``inner`` partitions for those inside it. A tile pairs two partitions, at least one of which is outer.
    """
    with_roots = followers.join(roots, col("doc_id") == col("node"), "left")
    members = with_roots.select(
        *followers.columns, coalesce("root", "doc_id").alias("component")
    )
    component_weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(struct("weight", "component"))
    groups = component_weights.groupBy("leader").agg(
        largest["component"].alias("main"),
        ceil(largest["weight"] / tile_side).alias("inner"),
        ceil((F.sum("weight") - largest["weight"]) / tile_side).alias("outer"),
        F.sum("weight").alias("count"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    part = col("part")
    other_part = col("other")
    unresolved_groups = store(groups.filter(n_outer > 0))
    unresolved = skew_join(
        members, unresolved_groups, "leader", sizes=unresolved_groups
    )
    in_main = col("component") == col("main")
    partitioned = unresolved.withColumn(
        "part",
        when(in_main, n_outer + _hash_partition_id(n_inner)).otherwise(
            _hash_partition_id(n_outer)
        ),
    )
    return partitioned.withColumn(
        "other",
        _explode_partition_ids(when(in_main, n_outer).otherwise(n_outer + n_inner)),
    ).select(
        xxhash64("leader", least(part, other_part), greatest(part, other_part)).alias(
            "tile"
        ),
        "doc_id",
        "component",
        (part <= other_part).alias("left"),
        (part >= other_part).alias("right"),
    )


def _hash_partition_id(n_parts: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_parts)


def _explode_partition_ids(n_parts: Column) -> Column:
    return explode(sequence(lit(0), n_parts - 1))


def _find_component_edges(
    tiles: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each tile's left and right documents and return ``(source, target)`` edges between components."""

    def map_tiles(rows: DataFrame, compare_fn, schema: str) -> DataFrame:
        partitioned = rows.repartition("tile").sortWithinPartitions("tile", "doc_id")
        return partitioned.mapInArrow(
            lambda batches: map(
                partial(compare_fn, similarity), _rebatch_by_tile(batches)
            ),
            schema,
        )

    schema = "tile bigint, doc_id bigint, component bigint, partners array<bigint>"
    filtered = map_tiles(
        tiles.join(candidates.drop("open_bands", "reach"), "doc_id"),
        _filter_candidates,
        schema,
    )
    return map_tiles(
        filtered.join(texts, "doc_id"),
        _verify_candidates,
        "source bigint, target bigint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(rows["tile"].to_numpy())[-2]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        pending = [rows.slice(last_tile_start)]
    yield from pending


def _filter_candidates(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep rows in pairs that pass Bayesian pruning. Each left row lists its right-side ids in ``partners``."""
    signatures = unnest(rows["signature"])[0].reshape(-1, similarity.bands)
    schedule = similarity.pruning_schedule()
    candidate_pairs = [
        prune_candidate_pairs(signatures, pairs, schedule)
        for pairs in _tile_pairs(similarity, rows)
    ]
    left, right = np.concatenate([np.zeros((2, 0), np.int64), *candidate_pairs], axis=1)
    partners = nest(
        rows["doc_id"].take(right),
        lengths_to_offsets(np.bincount(left, minlength=len(rows))),
    )
    with_partners = rows.select(["tile", "doc_id", "component"]).append_column(
        "partners", partners
    )
    return with_partners.take(np.union1d(left, right))


def _tile_pairs(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield blocks of same-tile row pairs that differ in component and pass the size filter, ordered by left row."""
    is_left, is_right = (
        rows[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    tile, component, size = (
        rows[name].to_numpy() for name in ("tile", "component", "n_shingles")
    )
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    right_start, right_end = (
        np.searchsorted(tile[right_rows], tile[left_rows], side)
        for side in ("left", "right")
    )
    offsets = lengths_to_offsets(right_end - right_start)
    numerator, denominator = similarity.ratio()
    for start in range(0, offsets[-1], _PAIRS_PER_BLOCK):
        pair_idx = np.arange(start, min(start + _PAIRS_PER_BLOCK, offsets[-1]))
        left_idx = np.searchsorted(offsets, pair_idx, "right") - 1
        left = left_rows[left_idx]
        right = right_rows[right_start[left_idx] + pair_idx - offsets[left_idx]]
        is_mirrored = is_right[left] & (left >= right)
        size_ok = denominator * np.minimum(
            size[left], size[right]
        ) >= numerator * np.maximum(size[left], size[right])
        yield np.stack([left, right])[
            :, size_ok & ~is_mirrored & (component[left] != component[right])
        ]


def _verify_candidates(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected within their tile."""
    numerator, denominator = similarity.ratio()
    sources, targets = [], []
    for start, end in pairwise(run_offsets(rows["tile"].to_numpy())):
        tile = rows.slice(start, end - start)
        doc_ids = tile["doc_id"].to_pylist()
        doc_shingles = zip(
            doc_ids, shingle_sets(tile["text"], similarity.shingle_words)
        )
        shingles = dict(
            sorted(
                doc_shingles,
                key=lambda entry: (len(entry[1]), xxhash.xxh3_128_digest(entry[1])),
            )
        )
        component, parents = dict(zip(doc_ids, tile["component"].to_pylist())), {}
        for doc_id, partners in zip(doc_ids, tile["partners"]):
            for partner in partners.values.to_numpy().tolist():
                min_root, max_root = sorted(
                    (
                        _find_root(parents, component[doc_id]),
                        _find_root(parents, component[partner]),
                    )
                )
                if min_root != max_root:
                    overlap = len(
                        np.intersect1d(
                            shingles[doc_id], shingles[partner], assume_unique=True
                        )
                    )
                    if denominator * overlap >= numerator * (
                        len(shingles[doc_id]) + len(shingles[partner]) - overlap
                    ):
                        parents[max_root] = min_root
        sources += parents
        targets += [_find_root(parents, node) for node in parents]
    return pa.record_batch(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        node = parents[node]
    return node
