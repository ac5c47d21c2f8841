"""Near-duplicate detection using an exact Jaccard self-join of word shingle sets and connected components.

With a single R-tree over all count vectors, every document would have to scan the whole tree. The sets are therefore
first partitioned into cells such that every similar pair shares a cell. Each cell gets its own tree, which bounds the
overlaps, and the remaining candidate pairs are verified on the actual sets. Identical sets are deduplicated before the
join. A large cell is split into tiles and its most central set is replicated to each, which connects a cluster of near
duplicates in linear time. Components that are still disconnected are then compared across pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from vulnlake.errors import InputError
from vulnlake.llm import shingle_cells
from vulnlake.llm.batches import to_binary_array, blocks, sanitise_text
from vulnlake.llm.count_tree import find_similar_pairs, find_spanning_edges
from vulnlake.llm.grouping import (
    split_by_bloom_filter,
    get_first_row_per_group,
    salted_lookup_join,
    with_group_aggregates,
)
from vulnlake.llm.shingles import ShingleSets
from vulnlake.operators.components import connected_components
from vulnlake.session import checkpoint_to_shared_dir

# Target number of shingles per tile, and the fixed overhead (in shingles) added for each set.
TILE_LOAD, LOAD_PER_SET = 1_000_000, 500

_EDGE_DTYPE = np.dtype(
    [("one", np.intp), ("other", np.intp), ("similarity", np.float64)]
)


def _tile_count(load: Column, tile_load: int) -> Column:
    return ceil(load / tile_load)


def _filter_candidates(
    members: DataFrame, threshold: Fraction, tile_load: int
) -> DataFrame:
    """Apply the size filter: keep members whose cell may contain another set of a compatible size."""
    max_match_size = expr(
        f"rest * {threshold.numerator + threshold.denominator} div {threshold.numerator} - size"
    )
    with_cell_stats = with_group_aggregates(
        checkpoint_to_shared_dir(members).withColumn("reach", max_match_size),
        ["cell"],
        "key",
        members=(F.sum, lit(1)),
        load=(F.sum, col("size") + LOAD_PER_SET),
        least_size=(F.min, "size"),
        widest_reach=(F.max, "reach"),
        centre=(F.max, struct((col("rest") / col("size")).alias("share"), "key")),
    )
    candidates = with_cell_stats.filter(
        "members > 1 AND reach >= least_size AND size <= widest_reach"
    )
    num_tiles = _tile_count(col("load"), tile_load)
    is_centre = col("key") == col("centre.key")
    return checkpoint_to_shared_dir(
        candidates.select(
            "cell",
            "key",
            "size",
            num_tiles.alias("tiles"),
            is_centre.alias("is_centre"),
        )
    )


def _shingle_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in blocks(batch["text"])):
        shingle_sets = ShingleSets.of(block, words).distinct()
        yield pa.record_batch(
            {
                "key": shingle_sets.keys,
                "shingles": to_binary_array(shingle_sets.values, shingle_sets.offsets),
            }
        )


def _build_candidate_sets(
    texts: DataFrame, doc_keys: DataFrame, candidates: DataFrame, words: int
) -> DataFrame:
    """Return (key, shingles) for the candidates. A Bloom filter avoids re-shingling the other texts."""
    candidate_digests = (
        doc_keys.groupBy("key")
        .agg(F.min("digest").alias("digest"))
        .join(candidates, "key", "left_semi")
    )
    candidate_texts, _ = split_by_bloom_filter(
        texts, texts["digest"], candidate_digests.select("digest")
    )
    shingle_sets = candidate_texts.select("text").mapInArrow(
        partial(_shingle_batches, words), "key bigint, shingles binary"
    )
    return checkpoint_to_shared_dir(shingle_sets.dropDuplicates(["key"]))


def _unpack_shingles(tile: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]


def _links(tiled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join the sets in each (cell, tile) using an R-tree, and return edges between their labels."""

    def join_tile(tile: pa.Table) -> pa.Table:
        edges = np.fromiter(
            find_spanning_edges(
                _unpack_shingles(tile), tile["label"].to_numpy(), threshold
            ),
            (np.int64, 2),
        )
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    return tiled_sets.groupBy("cell", "tile").applyInArrow(
        join_tile, "node bigint, root bigint"
    )


def _assign_single_tiles(candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each set to one tile per cell. A large cell's centre is replicated to every tile, making it a hot key."""
    labelled = candidates.withColumn("label", col("key"))
    is_replicated = col("is_centre") & (col("tiles") > 1)
    members = labelled.filter(~is_replicated).select(
        "cell", pmod("key", "tiles").alias("tile"), "key", "label"
    )
    all_tiles = explode(sequence(lit(0).cast("bigint"), col("tiles") - 1)).alias("tile")
    centres = labelled.filter(is_replicated).select("cell", all_tiles, "key", "label")
    return members.join(shingle_sets, "key").unionByName(
        salted_lookup_join(centres, shingle_sets, "key", "tile")
    )


def _build_tile_pairs(
    candidates: DataFrame, components: DataFrame, tile_load: int
) -> DataFrame:
    """Pair up tiles in cells with multiple tiles and components, skipping pairs within the largest component."""
    labelled = candidates.filter("tiles > 1").join(
        components.toDF("key", "root"), "key", "left"
    )
    labelled = checkpoint_to_shared_dir(
        labelled.select("cell", "key", "size", coalesce("root", "key").alias("label"))
    )
    component_loads = labelled.groupBy("cell", "label").agg(
        F.sum(col("size") + LOAD_PER_SET).alias("load")
    )
    cell_stats = component_loads.groupBy("cell").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        _tile_count(F.max("load"), tile_load).alias("main_tiles"),
        _tile_count(F.sum("load") - F.max("load"), tile_load).alias("other_tiles"),
    )
    unresolved = salted_lookup_join(
        labelled, cell_stats.filter("other_tiles > 0"), "cell", "key"
    )
    is_main = col("label") == col("main")
    num_other_tiles = col("other_tiles")
    num_main_tiles = col("main_tiles")
    own_tile = when(is_main, num_other_tiles + pmod("key", num_main_tiles)).otherwise(
        pmod("key", num_other_tiles)
    )
    partner_tiles = sequence(
        lit(0).cast("bigint"),
        when(is_main, num_other_tiles).otherwise(num_other_tiles + num_main_tiles) - 1,
    )
    pair_ids = transform(
        array_remove(partner_tiles, own_tile),
        lambda tile: greatest(own_tile, tile) * num_other_tiles + least(own_tile, tile),
    )
    return checkpoint_to_shared_dir(
        unresolved.select("cell", explode(pair_ids).alias("tile"), "key", "label")
    )


def _find_similar_sets(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (low, high, similarity) for the keys of all similar sets, comparing within and across a cell's tiles."""

    def join_tile(tile: pa.Table) -> pa.Table:
        edges = np.fromiter(
            find_similar_pairs(
                _unpack_shingles(tile), tile["label"].to_numpy(), threshold
            ),
            _EDGE_DTYPE,
        )
        low, high = np.sort(
            tile["key"].to_numpy()[np.stack([edges["one"], edges["other"]])], axis=0
        )
        return pa.table({"low": low, "high": high, "similarity": edges["similarity"]})

    num_tiles = col("tiles")
    own_tile = pmod("key", "tiles")
    partner_tile = col("partner")
    tile_pairs = candidates.withColumn(
        "partner", explode(sequence(lit(0).cast("bigint"), num_tiles - 1))
    ).select(
        "cell",
        (
            greatest(own_tile, partner_tile) * num_tiles + least(own_tile, partner_tile)
        ).alias("tile"),
        "key",
        when(own_tile == partner_tile, col("key")).otherwise(own_tile).alias("label"),
    )
    grouped = salted_lookup_join(tile_pairs, shingle_sets, "key", "tile").groupBy(
        "cell", "tile"
    )
    return checkpoint_to_shared_dir(
        grouped.applyInArrow(
            join_tile, "low bigint, high bigint, similarity double"
        ).distinct()
    )


def _prepare_candidates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    words: int,
    similarity: float,
    tile_load: int,
) -> tuple[DataFrame, DataFrame, DataFrame, Fraction]:
    """Return (id, digest, key, size) per row, the candidates per cell, their shingle sets, and the exact threshold."""
    if words < 1 or not 0 < similarity <= 1:
        raise InputError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select(
        id_column, xxhash64(text_column), sanitise_text(text_column)
    ).toDF("id", "digest", "text")
    summaries = shingle_cells.summarize_shingles(texts, words)
    doc_keys = summaries.select(inline("docs"))
    candidates = _filter_candidates(
        shingle_cells.assign_cell_members(texts, summaries, words, threshold),
        threshold,
        tile_load,
    )
    return (
        doc_keys,
        candidates,
        _build_candidate_sets(texts, doc_keys, candidates, words),
        threshold,
    )


def _label_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    words: int,
    similarity: float,
    tile_load: int,
):
    """Return (id, digest, size, label) for every row, where `label` identifies the row's connected component."""
    doc_keys, candidates, shingle_sets, threshold = _prepare_candidates(
        docs, id_column, text_column, words, similarity, tile_load
    )
    components = connected_components(
        _links(_assign_single_tiles(candidates, shingle_sets), threshold)
    )
    if (
        candidates.filter("tiles > 1").count()
        and (tile_pairs := _build_tile_pairs(candidates, components, tile_load)).count()
    ):
        components = connected_components(
            components.union(
                _links(
                    salted_lookup_join(tile_pairs, shingle_sets, "key", "tile"),
                    threshold,
                )
            )
        )
    with_roots = salted_lookup_join(
        doc_keys, components.toDF("key", "root"), "key", "id", "left"
    )
    return checkpoint_to_shared_dir(
        with_roots.select(
            "id", "digest", "size", coalesce("root", "key").alias("label")
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.75,
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Group near-duplicate documents and return (id, n_shingles, component_id, component_size) for every row.

    Two rows match if the Jaccard similarity of their sets of `words`-word shingles is at least `similarity`, and
    component_id is the smallest id in the connected component. A text with fewer than `words` words is one shingle; a
    null or blank text has none and matches nothing. Texts are never truncated. Duplicate rows are preserved, and rows
    that share an id are compared by their own texts. A row with a null id matches like any other, but component_id is
    null only if all ids in the component are null. Other columns are ignored, and empty input gives empty output.
    Shingles and sets are identified by 64-bit hashes. `tile_load` bounds task memory and does not affect the result.
    """
    labelled = _label_components(
        docs, id_column, text_column, words, similarity, tile_load
    )
    grouped = with_group_aggregates(
        labelled.filter("size > 0"),
        ["label"],
        "id",
        least=(F.min, "id"),
        members=(F.sum, lit(1)),
    )
    blank_docs = labelled.filter("size = 0").select(
        "id", "size", col("id").alias("least"), lit(1).alias("members")
    )
    result = grouped.select(*blank_docs.columns).union(blank_docs)
    return result.toDF(id_column, "n_shingles", "component_id", "component_size")


def similar_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.75,
    tile_load: int = TILE_LOAD,
) -> tuple[DataFrame, DataFrame]:
    """Return all matches behind `find_near_duplicate_groups`, as equivalence classes and pairs of similar classes.

    Rows with identical shingle sets form a class. The first DataFrame has (id, class_id, class_size, n_links) for every
    row, where class_id is the smallest id in the class and n_links is the number of other rows it matches. The second
    has one (class_id, other_id, similarity) row per pair, with the smaller id first and nulls last. Exact duplicates
    add no pairs, but n distinct, mutually similar texts produce n(n - 1) / 2. A null or blank text forms a singleton
    class with no matches. Other edge cases are handled as in `find_near_duplicate_groups`.
    """
    doc_keys, candidates, shingle_sets, threshold = _prepare_candidates(
        docs, id_column, text_column, words, similarity, tile_load
    )
    classes = (
        doc_keys.filter("size > 0")
        .groupBy("key")
        .agg(F.min("id").alias("least"), count("*").alias("members"))
    )
    classes = checkpoint_to_shared_dir(classes)
    edges = _find_similar_sets(candidates, shingle_sets, threshold)
    for join_key, salt_column in (("low", "high"), ("high", "low")):
        edges = checkpoint_to_shared_dir(
            salted_lookup_join(
                edges,
                classes.toDF(join_key, f"{join_key}_id", f"{join_key}_members"),
                join_key,
                salt_column,
            )
        )
    sorted_ids = array_sort(array("low_id", "high_id"))
    pairs = edges.select(
        sorted_ids[0].alias("class_id"), sorted_ids[1].alias("other_id"), "similarity"
    )

    symmetric_edges = (
        edges.select("low", "high_members")
        .union(edges.select("high", "low_members"))
        .toDF("key", "partners")
    )
    classes = classes.join(
        symmetric_edges.groupBy("key").agg(F.sum("partners").alias("partners")),
        "key",
        "left",
    )
    class_size = coalesce("members", lit(1))
    num_neighbours = coalesce("partners", lit(0))
    class_id = when(col("size") > 0, col("least")).otherwise(col("id"))
    members = salted_lookup_join(doc_keys, classes, "key", "id", "left").select(
        "id", class_id, class_size, class_size - 1 + num_neighbours
    )
    return members.toDF(id_column, "class_id", "class_size", "n_links"), pairs


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.75,
) -> DataFrame:
    """Keep exactly one row per component of `find_near_duplicate_groups`: the one with the smallest id, nulls last.

    All columns and all rows with blank text are preserved. Only potential duplicates are shuffled.
    """
    labelled = _label_components(
        docs, id_column, text_column, words, similarity, TILE_LOAD
    ).filter("size > 0")
    digest_counts = labelled.groupBy("digest").agg(
        F.min("label").alias("label"), count("*").alias("copies")
    )
    with_group_sizes = with_group_aggregates(
        digest_counts, ["label"], "digest", members=(F.sum, "copies")
    )
    duplicate_digests = checkpoint_to_shared_dir(
        with_group_sizes.filter("members > 1").select("digest", "label")
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs, xxhash64(docs[text_column]), duplicate_digests.select("digest")
    )
    candidates = candidates.select(id_column, xxhash64(text_column), struct("*")).toDF(
        "id", "digest", "row"
    )
    candidates = salted_lookup_join(
        candidates, duplicate_digests.toDF("digest", "group"), "digest", "id", "left"
    )
    candidates = checkpoint_to_shared_dir(candidates.select("group", "row"))
    deduplicated = get_first_row_per_group(
        candidates.filter(isnotnull("group")), id_column, text_column
    )
    return unique_docs.union(candidates.filter(isnull("group")).select("row.*")).union(
        deduplicated
    )
