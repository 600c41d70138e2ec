"""Near-duplicate detection using b-bit MinHash, with exact verification on the full shingle sets.

Documents with identical sets are deduplicated first. Those that share an LSH band are then grouped into a
*neighbourhood*: all band buckets with the same minimum doc_id, their pivot. Candidate pairs are never materialized as
rows. Each task takes a bounded tile of a neighbourhood, prefilters the pairs that share a band by their packed
signatures, verifies the remaining pairs, and returns a spanning forest of the similarity edges.

A neighbourhood too large for one tile is split into blocks, whose members are first compared with each other and with
the pivot. This connects a near-duplicate group of any size in linear time. Only members still in different components
are then compared across blocks, so no edge is lost.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import list_column, sizes_to_offsets, concat_ranges
from spokehouse.llm.columns import select_outputs
from spokehouse.llm.corpus import Corpus
from spokehouse.llm.minhash import SIGNATURE_SCHEMA, MinHash
from spokehouse.llm.sieve import bloom_filtered_lookup
from spokehouse.llm.tasks import (
    Columns,
    checkpoint_reliably,
    map_groups,
    replace_columns,
)
from spokehouse.operators.components import connected_components
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import release_materialized

# Target documents per block. Blocks hold fewer when documents have more than SHINGLES_PER_DOCUMENT shingles.
BLOCK_DOCUMENTS = 512
SHINGLES_PER_DOCUMENT = 1000


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `minhash.min_percent`.

    Words are delimited by ASCII whitespace and ASCII-lowercased. A text shorter than one shingle produces a single
    shingle of all its words. For each row of `docs` (doc_id, text), the output has doc_id, n_shingles, component_id
    (the minimum id in its connected component) and kept (whether that is its own id).

    A null or blank text has no shingles and no edges. Texts are never truncated. Rows that share an id, identical or
    not, form one node with the edges of all their texts. A row with a null id has no edges, has a null component, and
    is kept. Empty input returns an empty result.
    """
    return _build_duplicate_groups(Corpus.of(docs), minhash, block_documents)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the doc_id and text of the rows that `near_duplicate_groups` keeps, deduplicated on both columns."""
    corpus = Corpus.of(docs, carry)
    dropped_ids = corpus.stored(
        _build_duplicate_groups(corpus, minhash, BLOCK_DOCUMENTS)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    rows = (
        corpus.rows
        if corpus.has_unique_ids
        else corpus.documents().union(corpus.rows.filter("doc_id IS NULL"))
    )
    return select_outputs(
        bloom_filtered_lookup(rows, dropped_ids, "doc_id", "left_anti"),
        ["doc_id", "text"],
        carry,
    )


def _build_duplicate_groups(
    corpus: Corpus, minhash: MinHash, block_documents: int
) -> DataFrame:
    texts = corpus.rows.select(*corpus.key, "text")
    signatures = checkpoint_reliably(
        replace_columns(texts, ["text"], minhash.sign, SIGNATURE_SCHEMA)
    )
    eligible = signatures.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    representative = F.min(F.struct(*corpus.key, "n_shingles", "bands", "bits")).alias(
        "least"
    )
    nodes = corpus.stored(
        eligible.groupBy("digest").agg(representative).select("digest", "least.*")
    )
    representative_ids = nodes.select("digest", F.col("doc_id").alias("component"))

    block_weight = block_documents * SHINGLES_PER_DOCUMENT
    neighbours = corpus.stored(_find_lsh_neighbours(nodes, corpus.key))
    block_counts = neighbours.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks")
    )
    oversized = corpus.stored(block_counts.filter("n_blocks > 1"))
    members = neighbours.withColumn("component", F.col("doc_id"))
    tiles = _build_pivot_tiles(lookup(members, oversized, "pivot", "left"))
    edges = _find_similarity_edges(tiles, nodes, corpus.around(neighbours), minhash)
    if not corpus.has_unique_ids:
        edges = edges.union(
            lookup(eligible, representative_ids, "digest").select("doc_id", "component")
        )
    component_maps = [connected_components(edges, corpus.stored)]

    unresolved = corpus.stored(
        _filter_unresolved_members(
            _merge_components(lookup(members, oversized, "pivot"), component_maps[0])
        )
    )
    if not unresolved.isEmpty():
        subcorpus = corpus.around(unresolved)
        tiles = _build_cross_block_tiles(
            corpus.stored(_prune_dissimilar_members(unresolved, subcorpus, minhash)),
            block_weight,
        )
        component_maps.append(
            connected_components(
                _find_similarity_edges(tiles, nodes, subcorpus, minhash), corpus.stored
            )
        )
    release_materialized(neighbours, oversized, unresolved)

    assigned = lookup(
        signatures, representative_ids, "digest", "left", where=F.isnotnull("doc_id")
    )
    assigned = reduce(
        _merge_components,
        component_maps,
        assigned.withColumn("component", F.coalesce("component", "doc_id")),
    )
    is_kept = F.col("component").eqNullSafe(F.col("doc_id"))
    return assigned.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def _merge_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the minimum component id it is connected to."""
    updates = components.filter("node != component").toDF("component", "least")
    return (
        lookup(rows, updates, "component", "left")
        .withColumn("component", F.least("component", "least"))
        .drop("least")
    )


def _find_lsh_neighbours(nodes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Map each document to the `pivot` of every band it shares, along with the `weight` it adds to a block."""
    weight = F.greatest("n_shingles", F.lit(SHINGLES_PER_DOCUMENT))
    doc_bands = nodes.select(
        *key_cols, weight.alias("weight"), F.explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return (
        lookup(doc_bands, buckets.filter("size > 1"), "band")
        .drop("band", "size")
        .distinct()
    )


def _assign_block(n_blocks_col: str) -> Column:
    """Hash a document to a block, salted by pivot so that blocks of different neighbourhoods overlap and connect."""
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(n_blocks_col))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to each. A null `n_blocks` means a single block."""
    all_blocks = F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(
        F.array(_assign_block("n_blocks"))
    )
    return members.fillna({"n_blocks": 1}).withColumn("tile", F.explode(blocks))


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that still span multiple components."""
    neighbourhoods = members.groupBy("pivot").agg(
        (F.min("component") < F.max("component")).alias("is_divided")
    )
    return lookup(members, neighbourhoods.filter("is_divided"), "pivot", "left_semi")


def _prune_dissimilar_members(
    members: DataFrame, corpus: Corpus, minhash: MinHash
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold with any other member.

    This avoids pairwise comparison of a large group of documents that share only one passage.
    """
    texts = corpus.texts().join(
        members.select(*corpus.key).distinct(), corpus.key, "left_semi"
    )
    shingle_sets = replace_columns(
        texts,
        ["text"],
        lambda text: {"shingles": _as_lists(*minhash.shingle_sets(text))},
        "shingles array<bigint>",
    )
    doc_cols = [*corpus.key, "n_shingles"]
    exploded = shingle_sets.select(
        *corpus.key,
        F.size("shingles").alias("n_shingles"),
        F.explode("shingles").alias("shingle")
    )
    shingles = exploded.groupBy("shingle").agg(
        F.count("*").alias("owners"), *(F.min(name).alias(name) for name in doc_cols)
    )
    unshared_counts = shingles.filter("owners = 1").groupBy(*doc_cols).count()
    dissimilar = unshared_counts.filter(
        100 * F.col("count")
        > (100 - minhash.min_percent) * F.col("n_shingles").cast("bigint")
    )
    return members.join(dissimilar, corpus.key, "left_anti")


def _as_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return list_column(hashes.view(np.int64), offsets)


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair blocks into tiles to compare members outside a neighbourhood's largest component with all other members."""
    component_sizes = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("size")
    )
    block_counts = component_sizes.groupBy("pivot").agg(
        F.max_by("component", F.struct("size", "component")).alias("core"),
        F.ceil(F.max("size") / block_weight).alias("core_blocks"),
        F.ceil((F.sum("size") - F.max("size")) / block_weight).alias("stray_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    n_non_core_blocks = F.col("stray_blocks")
    block = F.when(in_core, n_non_core_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("stray_blocks")
    )
    n_partners = F.when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + F.col("core_blocks")
    )
    assigned = lookup(
        members, block_counts.filter(n_non_core_blocks > 0), "pivot"
    ).withColumn("block", block)
    paired = assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("bigint"), n_partners - 1))
    )
    tile_id = F.shiftleft(F.least("block", "partner"), 32) + F.greatest(
        "block", "partner"
    )
    return paired.filter("block != partner").withColumn("tile", tile_id)


def _find_similarity_edges(
    tiles: DataFrame, nodes: DataFrame, corpus: Corpus, minhash: MinHash
) -> DataFrame:
    """Return edges connecting the components of all similar documents that share a tile and a band."""
    assignments = tiles.select("pivot", "tile", "component", *corpus.key)
    tile_docs = assignments.join(
        nodes.select(*corpus.key, "bands", "bits"), corpus.key
    ).join(corpus.texts(), corpus.key)
    return map_groups(
        tile_docs,
        ["pivot", "tile"],
        partial(_find_tile_edges, minhash),
        "component bigint, least bigint",
    )


def _find_tile_edges(minhash: MinHash, tile: pa.Table) -> Columns:
    bands = tile["bands"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
    planes = minhash.bit_planes(tile["bits"])
    shingles, offsets = minhash.shingle_sets(tile["text"])
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_current_doc = np.zeros(len(distinct_shingles), bool)

    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for i in range(len(tile) - 1):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        candidates = candidates[
            minhash.estimate(planes[i], planes[candidates]) >= minhash.min_estimate
        ]
        if not len(candidates):
            continue
        current_shingle_ids = shingle_ids[offsets[i] : offsets[i + 1]]
        in_current_doc[current_shingle_ids] = True
        is_shared = in_current_doc[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_doc[current_shingle_ids] = False
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * n_shared
            >= minhash.min_percent * (sizes[i] + sizes[candidates] - n_shared)
        ]
        to_merge = np.unique(components[np.append(matches, i)])
        components[np.isin(components, to_merge)] = to_merge[0]
    return {
        "component": initial_components[components != initial_components],
        "least": components[components != initial_components],
    }
