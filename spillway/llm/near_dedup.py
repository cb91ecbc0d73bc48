"""Near-duplicate detection using SetSketch LSH banding, likelihood-based Jaccard estimates and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are hashed into one *bucket* per band, and any
two that share a bucket are a candidate pair. Pairs are never materialized, and near-duplicates, which share most
buckets, are not compared once per bucket:

- A document's *home group* is its largest bucket. It is a *host* in that group, and is replicated as a *guest* to
  the larger home groups of documents it shares a bucket with. Hosts are compared with each other and with guests.
- A bucket too large for one task is first compared with a sample of its members, which clusters most of a large
  group of near-duplicates in linear time. That cluster (the `family` column) becomes the home group of its members,
  which do not need to be compared with each other again.
- Each group is split into blocks of bounded size. A task compares two blocks and emits only the edges that merge
  separate clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from spillway.llm.batches import as_list, map_slices
from spillway.llm.corpus import (
    checkpointed,
    document_id,
    document_key,
    split_by_bloom_filter,
    text_bytes,
)
from spillway.llm.set_sketch import REGISTER_TYPE, estimate_jaccard, shingle_set, sketch
from spillway.operators.graphs import connected_components
from spillway.operators.skew import first_per_key, salted_join, no_broadcast
from spillway.scratch import run_steps

# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_ASSIGNMENT = 2_000

# If a bucket spans more home groups than this, compare its members within the bucket itself to bound replication.
_MAX_HOME_GROUPS = 16


@dataclass(frozen=True)
class NearCopies:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, with A-Z lowercased. With the default `bands` and `band_registers`, the LSH
    false negative rate is one in two million at exactly 80% similarity and one in 10^10 at 85%.
    `block_documents` bounds the work per task and does not affect which documents match.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_registers: int = 6
    block_documents: int = 512


def near_duplicate_groups(
    docs: DataFrame, rule: NearCopies = NearCopies()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and the document with that id is marked `kept`.
    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and matches nothing. A row
    with a null id also matches nothing, and is kept with a null component. Rows with the same id share their matches
    and `kept` flag. Extra columns are ignored, and empty input produces empty output.
    """
    sketches = checkpointed(sketch_documents(docs, rule))
    groups = sketches.join(
        no_broadcast(_find_redundant_documents(docs, sketches, rule)), "doc_id", "left"
    )
    component_id = coalesce("component", "doc_id").alias("component_id")
    return groups.select(
        "doc_id", "n_shingles", component_id, isnull("component").alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, rule: NearCopies = NearCopies()) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all their columns, deduplicated by id and text."""
    duplicate_ids = run_steps(
        docs, [partial(_find_ids_with_duplicates, rule)], checkpointed
    )
    redundant_ids = duplicate_ids.filter("surplus").select("doc_id")
    bloom_matches, unaffected = split_by_bloom_filter(
        docs, document_id(), duplicate_ids.select("doc_id")
    )

    deduplicated = first_per_key(
        bloom_matches.select(document_key().alias("key"), struct("*").alias("row")),
        ["key"],
        ["key"],
    )
    retained = deduplicated.join(
        no_broadcast(redundant_ids), col("key.doc_id") == col("doc_id"), "left_anti"
    )
    return unaffected.union(retained.select("row.*"))


def sketch_documents(docs: DataFrame, rule: NearCopies = NearCopies()) -> DataFrame:
    """Return `(key, n_shingles, digest, registers, doc_id)` for each row. `digest` is a hash of the shingle set."""
    schema = "key struct<doc_id bigint, content bigint>, n_shingles bigint, digest binary, registers binary"
    keyed_docs = docs.select(document_key().alias("key"), text_bytes())
    return map_slices(keyed_docs, partial(_sketch_batch, rule), schema).withColumn(
        "doc_id", col("key.doc_id")
    )


def _find_ids_with_duplicates(rule: NearCopies, docs: DataFrame) -> DataFrame:
    """Return `(doc_id, surplus)` for the ids that have rows to drop.

    `surplus` is true if all rows for the id should be dropped, and false if only its exact duplicates should be.
    """
    sketches = checkpointed(sketch_documents(docs, rule))
    exact_duplicates = (
        sketches.groupBy("key")
        .count()
        .filter("count > 1")
        .select("key.doc_id", lit(False))
    )
    return (
        _find_redundant_documents(docs, sketches, rule)
        .select("doc_id", lit(True).alias("surplus"))
        .union(exact_duplicates)
    )


def _find_redundant_documents(
    docs: DataFrame, sketches: DataFrame, rule: NearCopies
) -> DataFrame:
    """Return `(doc_id, component)` for every document except the one with the smallest id in its component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sketches = checkpointed(
        first_per_key(valid_sketches, ["digest"], ["doc_id"])
    )
    canonical_ids = no_broadcast(
        unique_sketches.select("digest", col("doc_id").alias("other"))
    )
    known_edges = salted_join(
        valid_sketches.select("digest", col("doc_id").alias("one")),
        canonical_ids,
        ["digest"],
    ).drop("digest")

    members = _bucket_members(unique_sketches, rule)
    candidates = _build_candidates(docs, unique_sketches, members)
    clusters = _precluster_large_buckets(members, candidates, rule)
    if clusters is not None:
        candidates = _assign_clusters(candidates, clusters, rule)
        known_edges = known_edges.union(clusters)
    similarity_edges = _compute_similarity_edges(
        _assign_comparison_groups(members, candidates), candidates, rule
    )
    return connected_components(similarity_edges.union(known_edges)).toDF(
        "doc_id", "component"
    )


def _bucket_members(unique_sketches: DataFrame, rule: NearCopies) -> DataFrame:
    """Return `(bucket, doc_id, size)` for the LSH buckets that contain more than one document."""
    band_bytes = rule.band_registers * REGISTER_TYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(rule.bands)
    ]
    entries = unique_sketches.select(
        explode(array(band_hashes)).alias("bucket"), "doc_id"
    )
    shared_buckets = checkpointed(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    bloom_matches, _ = split_by_bloom_filter(
        entries, col("bucket"), shared_buckets.select("bucket")
    )
    return checkpointed(
        salted_join(
            bloom_matches, no_broadcast(shared_buckets), ["bucket"], sample_from=entries
        )
    )


def _home_group_key(size_col: str, name_col: str, joined: bool = False) -> Column:
    """Build the sortable key of a home group. Hosts in a `joined` group are not compared with each other."""
    return struct(
        lit(joined).alias("joined"),
        col(size_col).alias("size"),
        col(name_col).alias("name"),
    )


def _build_candidates(
    docs: DataFrame, unique_sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the sketch, text, home group and initial singleton cluster of each document that shares a bucket."""
    home_groups = members.groupBy("doc_id").agg(
        F.max(_home_group_key("size", "bucket")).alias("home")
    )
    keyed_docs = docs.select(document_key().alias("key"), text_bytes())
    bloom_matches, _ = split_by_bloom_filter(
        keyed_docs, col("key.doc_id"), members.select("doc_id")
    )
    matched_docs = first_per_key(bloom_matches, ["key"], ["key"]).join(
        no_broadcast(unique_sketches.join(no_broadcast(home_groups), "doc_id")), "key"
    )
    candidates = checkpointed(
        matched_docs.select("doc_id", "n_shingles", "registers", "text", "home")
    )
    return candidates.withColumn("family", col("doc_id"))


def _precluster_large_buckets(
    members: DataFrame, candidates: DataFrame, rule: NearCopies
) -> DataFrame | None:
    """Cluster the documents in oversized buckets by comparing them with a sample of each bucket.

    Return `(doc_id, family)` for the clustered documents, or None if no bucket is oversized.
    """
    large_bucket_members = members.filter(col("size") > rule.block_documents)
    if large_bucket_members.isEmpty():
        return None
    sample_interval = ceil(col("size") * 8 / rule.block_documents)
    guests = large_bucket_members.filter(
        pmod(xxhash64("doc_id", "bucket"), sample_interval) == 0
    )
    guests = guests.select(
        "doc_id",
        _home_group_key("size", "bucket", joined=True).alias("place"),
        lit(False).alias("host"),
    )
    hosts = candidates.filter(col("home.size") > rule.block_documents)
    hosts = hosts.select(
        "doc_id", _home_group_key("home.size", "home.name", joined=True), lit(True)
    )
    non_root_members = connected_components(
        _compute_similarity_edges(guests.union(hosts), candidates, rule)
    ).toDF("doc_id", "family")
    return checkpointed(
        non_root_members.union(non_root_members.select("family", "family").distinct())
    )


def _assign_clusters(
    candidates: DataFrame, clusters: DataFrame, rule: NearCopies
) -> DataFrame:
    """Assign each candidate to its cluster, which also becomes its home group if it is larger than one block."""
    cluster_sizes = clusters.groupBy("family").agg(count("*").alias("size"))
    clusters_with_size = salted_join(clusters, no_broadcast(cluster_sizes), ["family"])
    clustered = candidates.drop("family").join(
        no_broadcast(clusters_with_size), "doc_id", "left"
    )
    cluster_group_key = when(
        col("size") > rule.block_documents,
        _home_group_key("size", "family", joined=True),
    )
    updates = {
        "home": coalesce(cluster_group_key, "home"),
        "family": coalesce("family", "doc_id"),
    }
    return checkpointed(clustered.withColumns(updates).drop("size"))


def _assign_comparison_groups(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign documents to comparison groups, returning `(doc_id, place, host)` with `place` as the group key.

    Any two members of a bucket share a group in which at least one of them is a host.
    """
    members_with_home = checkpointed(
        members.join(no_broadcast(candidates.select("doc_id", "home")), "doc_id")
    )
    home_groups = members_with_home.select(
        "bucket", col("home").alias("place")
    ).distinct()
    high_fanout_flags = home_groups.groupBy("bucket").agg(
        (count_if(~col("place.joined")) > _MAX_HOME_GROUPS).alias("scattered")
    )
    use_home_group = col("place.joined") | ~col("scattered")
    target_groups = home_groups.join(no_broadcast(high_fanout_flags), "bucket").select(
        "bucket", when(use_home_group, col("place"))
    )

    assignments = salted_join(
        members_with_home,
        no_broadcast(target_groups.toDF("bucket", "place").distinct()),
        ["bucket"],
    )
    compare_in_bucket = isnull("place")
    required_assignments = assignments.filter(
        when(compare_in_bucket, ~col("home.joined")).otherwise(
            col("place") >= col("home")
        )
    )
    return required_assignments.groupBy(
        "doc_id", coalesce("place", _home_group_key("size", "bucket")).alias("place")
    ).agg(bool_or(compare_in_bucket | (col("place") == col("home"))).alias("host"))


def _compute_similarity_edges(
    assignments: DataFrame, candidates: DataFrame, rule: NearCopies
) -> DataFrame:
    """Return `(one, other)` edges that preserve the connectivity of the matches within each comparison group."""
    group_members = checkpointed(
        assignments.join(no_broadcast(candidates.drop("home")), "doc_id")
    )
    weight = (1 + col("n_shingles") / _SHINGLES_PER_ASSIGNMENT) / rule.block_documents
    block_counts = group_members.groupBy("place").agg(
        ceil(F.sum(when(col("host"), weight).otherwise(0))).alias("host_blocks"),
        ceil(F.sum(when(col("host"), 0).otherwise(weight))).alias("guest_blocks"),
    )
    members_with_counts = salted_join(
        group_members, no_broadcast(checkpointed(block_counts)), ["place"]
    )

    is_host = col("host")
    host_blocks = col("host_blocks")
    guest_blocks = col("guest_blocks")
    doc_hash = xxhash64("doc_id")
    block_id = when(is_host, pmod(doc_hash, host_blocks)).otherwise(
        host_blocks + pmod(doc_hash, guest_blocks)
    )
    partner_start = when(is_host & col("place.joined"), host_blocks).otherwise(0)
    partner_end = when(is_host, host_blocks + guest_blocks).otherwise(host_blocks)
    paired = members_with_counts.filter(partner_start < partner_end).withColumn(
        "block", block_id
    )
    paired = paired.withColumn(
        "partner", explode(sequence(partner_start, partner_end - 1))
    )
    tiles = paired.select(
        struct("place", least("block", "partner"), greatest("block", "partner")).alias(
            "tile"
        ),
        signum(col("block") - col("partner")).alias("side"),
        *("family", "n_shingles", "registers", "text"),
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _compare_blocks(rule, tile)

    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )


def _sketch_batch(rule: NearCopies, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = [
        shingle_set(text, rule.shingle_words) for text in as_list(batch["text"])
    ]
    registers = sketch(shingle_sets, rule.bands * rule.band_registers)
    return pa.record_batch(
        {
            "key": batch["key"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "registers": pa.array([row.tobytes() for row in registers], pa.binary()),
        }
    )


def _compare_blocks(rule: NearCopies, tile: pa.Table) -> pa.Table:
    """Compare two blocks (sides -1 and 1) or one block with itself (side 0).

    Candidates are verified in descending order of estimated similarity, skipping pairs already in the same cluster.
    """
    side, sizes, initial_labels = (
        tile[name].to_numpy() for name in ("side", "n_shingles", "family")
    )
    registers = np.frombuffer(
        b"".join(as_list(tile["registers"])), REGISTER_TYPE
    ).reshape(len(tile), -1)
    texts = as_list(tile["text"])
    labels = initial_labels.copy()
    rows = np.arange(len(tile))
    get_shingles = cache(lambda row: shingle_set(texts[row], rule.shingle_words))

    def is_near_duplicate(left: int, right: int) -> bool:
        intersection_size = len(
            np.intersect1d(get_shingles(left), get_shingles(right), assume_unique=True)
        )
        return 100 * intersection_size >= rule.percent * (
            sizes[left] + sizes[right] - intersection_size
        )

    for row in rows[side >= 0]:
        candidates = rows[
            ((side < 0) if side[row] else (rows < row)) & (labels != labels[row])
        ]
        if not len(candidates):
            continue
        estimates, is_plausible = estimate_jaccard(
            registers[row],
            registers[candidates],
            sizes[row],
            sizes[candidates],
            rule.percent / 100,
        )
        candidates = candidates[is_plausible][np.argsort(-estimates[is_plausible])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if is_near_duplicate(row, candidate):
                min_label, max_label = sorted((labels[row], labels[candidate]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    is_merged = labels != initial_labels
    return pa.table({"one": initial_labels[is_merged], "other": labels[is_merged]})
