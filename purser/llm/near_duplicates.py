"""Exact Jaccard similarity self-join on word n-gram sets, and grouping of near-duplicates.

Shingles are 64-bit hashes, and every set is sorted by hash value.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign sets to blocks so that every similar pair shares a block. The blocking keys are "steps":
   pairs of adjacent shingles in a sorted set, i.e. edges on its prefix tree path. An element found
   in only one of two sets breaks at most two steps, so similar sets share a known minimum number
   of prefix steps. The first document with a step is the block leader, and others with that step
   join the block if they share enough steps. Unlike single n-grams, steps are rarely shared by
   chance, regardless of corpus size.
3. Self-join each block using a prefix tree (``prefix_tree``). Large blocks are split into
   partitions, and each pair of partitions forms a tile. Tiles emit link counts and a spanning
   forest instead of all matching pairs.
4. Merge the forests into connected components.

Counting all links requires every tile. Deduplication only needs the components, so it skips tiles
whose sets are already known to be connected, making its cost linear in the size of a large
near-duplicate group.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from purser.llm.batches import (
    Batches,
    split_batches,
    hash_pairs,
    hash_strings,
    to_list_array,
    list_parts,
    tokenize_lowercase,
    find_run_starts,
)
from purser.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    get_distinct_texts,
    build_document_key,
    text_or_empty,
    row_as_struct,
)
from purser.llm.prefix_tree import SharedElements, find_similar_sets
from purser.operators.components import find_component_roots
from purser.operators.lookup import skew_join
from purser.workspace import checkpoint, release_checkpoints, repartition_if_small

_PROFILE_SCHEMA = (
    f"doc_id long, {KEY_SCHEMA}, "
    "n_shingles long, fingerprint binary, steps array<long>, min_shared long"
)
_MEMBER_SCHEMA = f"{KEY_SCHEMA}, copies long, blocks array<struct<leader: long, part: long, parts: long>>"
_LINK_SCHEMA = f"{KEY_SCHEMA}, root struct<{KEY_SCHEMA}>, links long"

# Maximum pairings per partition in a binary tree: itself, its parent and its two children.
_TREE_PARTNERS = 4


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria and block partition sizes. Partition sizes do not affect results."""

    shingle_words: int = 5
    min_percent: int = 80
    part_sets: int = 1_024
    part_shingles: int = 2**18

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                f"settings must be positive, and min_percent 51 to 100: {self}"
            )


class _JoinInputs(NamedTuple):
    """Join inputs with one row per input row, per distinct set and per (set, block) pair."""

    profiles: DataFrame
    sets: DataFrame
    members: DataFrame


def find_similarity_groups(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text yields one shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent``. ``n_links`` counts a document's matches, including those
    with identical sets, and ``component_id`` is the smallest id in its connected component.

    Null or blank text has an empty set and no links. Duplicate rows count as one document and get
    the same result. Duplicate and null ids are handled as in ``build_document_key``; a component
    with only null ids has a null ``component_id``. Other columns are ignored.
    """
    profiles, sets, members = _prepare_join_inputs(docs, settings)
    links = _join_tiles(docs, members, _all_partition_ids(), settings)
    set_results = (
        sets.join(
            links.groupBy(*KEY_COLUMNS).agg(F.sum("links").alias("links")),
            KEY_COLUMNS,
            "left",
        )
        .select("fingerprint", _node_struct(), "copies", "links")
        .join(
            find_component_roots(links.select(_node_struct(), "root")), "node", "left"
        )
        .select(
            "fingerprint",
            coalesce("root.id", "node.id").alias("root_id"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    return skew_join(profiles, set_results, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce(nullif("root_id", lit(NULL_ID_SENTINEL)), "doc_id").alias(
            "component_id"
        ),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_similarity_groups`` component."""
    profiles, sets, members = _prepare_join_inputs(docs, settings)
    duplicate_keys = _find_connected_components(docs, members, settings).select(
        "node.*"
    )
    blank_keys = profiles.filter("n_shingles = 0").select(KEY_COLUMNS).distinct()
    retained_keys = (
        sets.select(KEY_COLUMNS)
        .join(duplicate_keys, KEY_COLUMNS, "anti")
        .unionByName(blank_keys)
    )
    rows = docs.select(row_as_struct(), *build_document_key()).dropDuplicates(
        KEY_COLUMNS
    )
    return rows.join(retained_keys, KEY_COLUMNS, "semi").select("row.*")


def _prepare_join_inputs(
    docs: DataFrame, settings: SimilarityJoinSettings
) -> _JoinInputs:
    profiles_with_steps = checkpoint(
        repartition_if_small(
            docs.select(
                col("doc_id").cast("long"), *build_document_key(), text_or_empty()
            )
        )
        .mapInArrow(partial(_profile_documents, settings), _PROFILE_SCHEMA)
        .withColumn("number", monotonically_increasing_id())
    )
    profiles = checkpoint(profiles_with_steps.drop("steps"))
    sets = checkpoint(
        profiles.filter("n_shingles > 0")
        .groupBy("fingerprint", *KEY_COLUMNS)
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("number", "n_shingles", "min_shared")
            ]
        )
        .groupBy("fingerprint", "n_shingles", "min_shared")
        .agg(
            F.min(struct(*KEY_COLUMNS, "number")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("fingerprint", "n_shingles", "min_shared", "copies", "first.*")
    )
    members = checkpoint(_assign_block_members(profiles_with_steps, sets, settings))
    release_checkpoints(profiles_with_steps)
    return _JoinInputs(profiles, sets, members)


def _assign_block_members(
    profiles: DataFrame, sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Assign sets to blocks and partitions (``part`` of ``parts``), dropping singleton blocks.

    Two similar sets only need to be compared in the block with the lowest leader among their common
    steps. Each has at least ``min_shared`` steps under that leader and higher ones, so a set can
    skip any block where it falls below that cumulative count.
    """
    steps = profiles.select("number", explode("steps").alias("step"))
    leaders = checkpoint(
        steps.groupBy("step")
        .agg(F.min("number").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    leader_desc_window = Window.partitionBy("number").orderBy(desc("leader"))
    partition_share = greatest(
        col("n_shingles") / settings.part_shingles, lit(1 / settings.part_sets)
    )
    members = checkpoint(
        steps.join(leaders, "step")
        .groupBy("number", "leader")
        .count()
        .join(sets, "number")
        .withColumn("shared", F.sum("count").over(leader_desc_window))
        .filter("shared >= min_shared")
        .select(
            *KEY_COLUMNS,
            "copies",
            least(partition_share, lit(1)).alias("share"),
            "leader",
        )
    )
    blocks = checkpoint(
        members.groupBy("leader")
        .agg(ceil(F.sum("share")).alias("parts"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return members.join(blocks, "leader").withColumn(
        "part", _hash_partition_id("parts")
    )


def _find_connected_components(
    docs: DataFrame, members: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compute ``find_component_roots`` for all links, skipping tiles that cannot affect the result.

    Partitions of a large block are first paired only along a binary tree, which is enough to
    connect a group of near-duplicates. Sets left outside the block's largest component are then
    compared with all other sets in the block.
    """
    partition_id = col("part")
    is_large_block = col("parts") > _TREE_PARTNERS
    tree_partners = array(
        partition_id,
        shiftright(partition_id - 1, 1),
        2 * partition_id + 1,
        2 * partition_id + 2,
    )
    valid_partners = F.filter(
        tree_partners,
        lambda partner_id: (partner_id >= 0) & (partner_id < col("parts")),
    )
    links = _join_tiles(
        docs,
        members,
        when(is_large_block, valid_partners).otherwise(_all_partition_ids()),
        settings,
    )
    roots = find_component_roots(links.select(_node_struct(), "root"))
    if members.filter(is_large_block).isEmpty():
        return roots
    unresolved_members = checkpoint(
        _repartition_unresolved_blocks(members.filter(is_large_block), roots)
    )
    if unresolved_members.isEmpty():
        return roots
    links = _join_tiles(docs, unresolved_members, _all_partition_ids(), settings)
    return find_component_roots(roots.unionByName(links.select(_node_struct(), "root")))


def _repartition_unresolved_blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Reassign partitions for members of blocks that still contain multiple components.

    Outliers, the sets outside a block's largest component, go in its first partitions. For the
    remaining sets, ``parts`` counts only the outlier partitions, so sets in the largest component
    are not compared with each other again.
    """
    members_with_roots = checkpoint(
        members.select("*", _node_struct())
        .join(roots, "node", "left")
        .select(
            *KEY_COLUMNS,
            "copies",
            "share",
            "leader",
            coalesce("root", "node").alias("root"),
        )
    )
    blocks = checkpoint(
        members_with_roots.groupBy("leader", "root")
        .agg(F.sum("share").alias("share"))
        .groupBy("leader")
        .agg(
            F.max(struct("share", "root")).alias("main"),
            F.sum("share").alias("all"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .select(
            "leader",
            col("main.root").alias("main_root"),
            ceil("main.share").alias("main_parts"),
            ceil(col("all") - col("main.share")).alias("stray_parts"),
        )
    )
    is_outlier = col("root") != col("main_root")
    n_outlier_partitions = col("stray_parts")
    partition_id = when(is_outlier, _hash_partition_id("stray_parts")).otherwise(
        n_outlier_partitions + _hash_partition_id("main_parts")
    )
    n_partitions = when(is_outlier, n_outlier_partitions + col("main_parts")).otherwise(
        n_outlier_partitions
    )
    return skew_join(members_with_roots, blocks, ["leader"]).select(
        *KEY_COLUMNS,
        "copies",
        "leader",
        partition_id.alias("part"),
        n_partitions.alias("parts"),
    )


def _join_tiles(
    docs: DataFrame,
    members: DataFrame,
    partner_partitions: Column,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Return the ``links`` count and local component ``root`` of each linked set in each tile.

    ``partner_partitions`` lists the partitions to compare a member against, as an expression over
    its ``part`` and ``parts`` columns.
    """
    block_assignments = collect_list(struct("leader", "part", "parts")).alias("blocks")
    return checkpoint(
        get_distinct_texts(docs)
        .join(
            members.groupBy(*KEY_COLUMNS).agg(
                F.max("copies").alias("copies"), block_assignments
            ),
            KEY_COLUMNS,
        )
        .mapInArrow(
            partial(_with_shingles, settings), f"{_MEMBER_SCHEMA}, shingles array<long>"
        )
        .select("*", inline("blocks"))
        .withColumn("other", explode(partner_partitions))
        .select(
            *KEY_COLUMNS,
            "copies",
            "shingles",
            F.filter("blocks.leader", lambda leader: leader < col("leader")).alias(
                "earlier"
            ),
            "leader",
            "part",
            least("part", "other").alias("stored_part"),
            greatest("part", "other").alias("probing_part"),
        )
        .groupBy("leader", "stored_part", "probing_part")
        .applyInArrow(lambda tile: _join_tile(tile, settings.min_percent), _LINK_SCHEMA)
    )


def _node_struct() -> Column:
    return struct(*KEY_COLUMNS).alias("node")


def _hash_partition_id(partition_count_col: str) -> Column:
    return pmod(xxhash64(*KEY_COLUMNS), col(partition_count_col))


def _all_partition_ids() -> Column:
    return sequence(lit(0), col("parts") - 1)


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    partition_ids = tile["part"].to_numpy()
    copies = tile["copies"].to_numpy()
    build_partition = tile["stored_part"][0].as_py()
    probe_partition = tile["probing_part"][0].as_py()
    build_rows = np.flatnonzero(partition_ids == build_partition)
    probe_rows = np.flatnonzero(partition_ids == probe_partition)
    # Count a pair that shares multiple blocks only in the first of them.
    earlier_blocks = SharedElements(list_parts(tile["earlier"])).bits
    probe_rows = probe_rows[
        ~(
            earlier_blocks[probe_rows]
            & np.bitwise_and.reduce(earlier_blocks[build_rows])
        ).any(axis=1)
    ]

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    matches = find_similar_sets(
        list_parts(tile["shingles"]), build_rows, probe_rows, min_percent
    )
    for probe_row, matched_rows in matches if len(probe_rows) else ():
        if build_partition == probe_partition:
            matched_rows = matched_rows[matched_rows < probe_row]
        matched_rows = matched_rows[
            ~(earlier_blocks[matched_rows] & earlier_blocks[probe_row]).any(axis=1)
        ]
        link_counts[probe_row] += copies[matched_rows].sum()
        link_counts[matched_rows] += copies[probe_row]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[matched_rows]] = True
        roots[merge_mask[roots]] = roots[probe_row]
    linked_rows = np.flatnonzero(link_counts)
    keys = tile.select(KEY_COLUMNS).combine_chunks().to_batches()[0]
    root_keys = keys.take(roots[linked_rows]).to_struct_array()
    return pa.table(
        [*keys.take(linked_rows).columns, root_keys, link_counts[linked_rows]],
        [*KEY_COLUMNS, "root", "links"],
    )


def _profile_documents(settings: SimilarityJoinSettings, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        sets = _build_shingle_sets(chunk["text"], settings.shingle_words)
        steps = [
            _hash_prefix_steps(shingles, settings.min_percent) for shingles in sets
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        min_match_sizes = -(-sizes * settings.min_percent // 100)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", *KEY_COLUMNS)},
                "n_shingles": sizes,
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "steps": to_list_array(steps, np.int64),
                "min_shared": _count_extra_steps(min_match_sizes, settings.min_percent),
            }
        )


def _with_shingles(settings: SimilarityJoinSettings, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        sets = _build_shingle_sets(chunk["text"], settings.shingle_words)
        yield chunk.drop_columns("text").append_column(
            "shingles", to_list_array(sets, np.int64)
        )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = tokenize_lowercase(texts)
    hashes = hash_strings(words.vocabulary)[words.codes]
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        width = min(shingle_words, end - start)
        count = end - start - width + 1 if width else 0
        shingles = hashes[start : start + count]
        for offset in range(start + 1, start + width):
            shingles = hash_pairs(shingles, hashes[offset : offset + count])
        shingles = np.sort(shingles.view(np.int64))
        sets.append(shingles[find_run_starts(shingles)])
    return sets


def _hash_prefix_steps(shingles: np.ndarray, min_percent: int) -> np.ndarray:
    """Hash a set's prefix steps: as many as a similar set can break, plus the extra steps.

    A set of n elements has n steps, with the last wrapping around to the start. If a similar set
    lacks a of these elements and has b others, then a + t * b <= (1 - t) * n at threshold t. This
    breaks at most 2 * a + b <= 2 * (1 - t) * n steps, which is fewer than n for t > 0.5.
    """
    size = len(shingles)
    n_steps = min(
        2 * (100 - min_percent) * size // 100 + _count_extra_steps(size, min_percent),
        size,
    )
    path = np.append(shingles[: n_steps + 1], shingles[:1]).view(np.uint64)
    return hash_pairs(path[:n_steps], path[1 : n_steps + 1])


def _count_extra_steps(size: int | np.ndarray, min_percent: int) -> int | np.ndarray:
    """Return the prefix extension length: an eighth of the steps guaranteed to match, plus one.

    Two similar sets share at least as many prefix steps as the smaller set's extension length.
    """
    return (2 * min_percent - 100) * size // 800 + 1
