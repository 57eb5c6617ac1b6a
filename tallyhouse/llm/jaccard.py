"""Exact Jaccard similarity self-join on word n-grams, using blocked sparse matrix multiplication.

Intersection sizes come from multiplying the incidence matrix by its transpose. The matrix has one row per distinct
n-gram set, so exact duplicates add no work. It is first partitioned by column to compute n-gram frequencies and drop
single-entry columns, which cannot contribute to an overlap. Three bounds follow from the set sizes:

- a row can only match if at least a ``threshold`` fraction of its n-grams also occur in other rows;
- matching rows share an n-gram in their prefixes, the rarest ``1 - threshold`` of each set (Bayardo et al., "Scaling
  up all pairs similarity search", 2007), which determines the candidate blocks to multiply;
- a pair is linked if its overlap is at least ``threshold / (1 + threshold)`` times the sum of the two set sizes.

Large blocks are split into tiles and multiplied in separate tasks. Each task emits one record per linked row rather
than one per pair. Comparisons between near-duplicates are skipped when the result is already known. When counting
links, a fourth bound proves that rows close to a large block's common core form a clique, so only their count is
needed. When only clustering, a large block is first multiplied by one of its tiles, and the rows in the largest
resulting component need no further comparison with each other.
N-grams and sets are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm import arrays
from tallyhouse.llm.buckets import (
    RECORDS_PER_CHUNK,
    Buckets,
    KeyedBatches,
    KeyShard,
    SizingConfig,
    split_by_hash,
)
from tallyhouse.llm.frames import select_rows_by_key, stored, text_or_empty
from tallyhouse.llm.tokens import hash_vocabulary, words
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.session import run_with_metrics

# Approximate limit on matrix entries per tile, regardless of its row count.
TILE_ENTRIES = 500_000

# Columns are multiplied in panels of PANEL_COLUMNS. Those contributing to more than SPARSE_CELLS output cells use
# dense multiplication.
SPARSE_CELLS = 64
PANEL_COLUMNS = 2048


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate detection.

    Two documents are linked if their sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``tile_rows`` and ``sizing`` control partitioning and do not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    tile_rows: int = 512
    sizing: SizingConfig = SizingConfig()


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's ID, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest ID in the row's connected component. Text is split on ASCII whitespace and only
    A-Z is lowercased. A text with fewer than ``n`` words produces one shingle; a null text or one with no words
    produces none and is never linked. Each row is treated as a document, so duplicate rows link to each other. Rows
    with a null ID are never linked. Other columns are ignored. The threshold is inclusive, long texts are not
    truncated, and empty input returns no rows.
    """
    clusters = _assign_clusters(
        documents, config, id_column, text_column, count_links=True
    )
    return clusters.select(
        F.col("key.id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest ID in each ``cluster_near_duplicates`` cluster, dropping duplicate rows."""
    representatives = _assign_clusters(
        documents, config, id_column, text_column, count_links=False
    ).where("key.id <=> component_id")
    return select_rows_by_key(
        documents,
        _row_key(id_column, text_column),
        representatives.select("key").distinct(),
    )


def _row_key(id_column: str, text_column: str) -> Column:
    return F.struct(
        column(id_column).alias("id"), F.xxhash64(column(text_column)).alias("version")
    )


def _assign_clusters(
    documents: DataFrame,
    config: SimilarityConfig,
    id_column: str,
    text_column: str,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``key`` and cluster. ``n_links`` is exact only when ``count_links`` is true."""
    if config.n < 1 or not 0 < config.threshold <= 1:
        raise ValueError(
            "A shingle holds at least one word, and the threshold lies above 0 and not above 1."
        )
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    texts = documents.select(
        _row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    schema = texts.select("key").schema.add("row", "long").add("size", "long")
    fingerprints = stored(texts.mapInArrow(partial(_describe_sets, config.n), schema))
    is_eligible = F.expr("key.id IS NOT NULL AND size > 0")
    distinct_sets = fingerprints.where(is_eligible).groupBy("row", "size")
    distinct_sets = distinct_sets.agg(
        F.min("key.id").alias("first_id"), F.count("*").alias("copies")
    )

    matrix = stored(
        _find_candidate_rows(
            texts.where("key.id IS NOT NULL").select("text"), config, threshold
        )
    )
    rows = stored(matrix.select("row", "size").join(distinct_sets, ["row", "size"]))
    multiply = partial(
        _multiply, matrix.join(rows.select("row", "copies"), "row"), threshold
    )
    blocks = _assign_tiles(
        _assign_blocks(matrix).withColumn("settled", F.lit(False)), config.tile_rows
    )
    if not count_links:
        links = _find_spanning_links(blocks, multiply, config.tile_rows)
    elif (cliques := _find_cliques(matrix, blocks, threshold)) is None:
        links = multiply(blocks)
    else:
        links = _build_clique_links(cliques, rows).union(
            multiply(_tile_outside_cliques(cliques, blocks, config.tile_rows))
        )

    return lookup(
        lookup(fingerprints, distinct_sets, ["row", "size"]),
        _summarise_components(links, rows),
        ["row", "size"],
    ).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.when(is_eligible, F.coalesce("lowest_id", "first_id"))
        .otherwise(F.col("key.id"))
        .alias("component_id"),
        F.when(is_eligible, F.expr("copies - 1 + coalesce(partners, 0)"))
        .otherwise(0)
        .alias("n_links"),
    )


def _find_candidate_rows(
    texts: DataFrame, config: SimilarityConfig, threshold: Fraction
) -> DataFrame:
    """Return rows with enough shared ``ngrams`` to match, each with the ``prefix`` that any match must overlap.

    The matrix is shuffled by column to count frequencies, then its shared entries are shuffled back by row.
    """
    buckets = Buckets(texts, config.sizing)
    heavy = buckets.heavy_keys(partial(_ngram_keys, config.n), bytes_per_record=6)
    return buckets.exchange(
        partial(_scatter_by_column, config.n, heavy[0]),
        partial(_scatter_shared_by_row, heavy),
        gather=partial(_prune_rows, threshold),
        schema="row long, size long, ngrams array<long>, prefix array<long>",
    )


def _assign_blocks(matrix: DataFrame) -> DataFrame:
    """Return one record per row and candidate ``block``, with the row's preceding blocks in ``earlier``.

    The blocking key of an n-gram is the smallest row hash whose prefix contains it. Similar rows mostly produce the
    same keys, so each row lands in only a few blocks regardless of its prefix length.
    """
    prefixes = matrix.select("row", "size", F.explode("prefix").alias("ngram"))
    ngram_blocks = (
        prefixes.groupBy("ngram")
        .agg(F.min("row").alias("block"), F.count("*").alias("n"))
        .where("n > 1")
    )
    blocks = lookup(prefixes, ngram_blocks, ["ngram"], "inner").groupBy("row", "size")
    blocks = stored(blocks.agg(F.sort_array(F.collect_set("block")).alias("blocks")))
    members = blocks.select("*", F.posexplode("blocks").alias("place", "block"))
    return members.selectExpr(
        "row", "size", "block", "slice(blocks, 1, place) AS earlier"
    )


def _assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each block member to a ``tile``, to be compared with the first ``meets`` tiles of its block.

    Members marked ``settled`` go in the last tiles, which are compared only with unsettled tiles.
    """

    def count_tiles(condition: Column) -> Column:
        return F.ceil(
            F.greatest(
                F.count_if(condition) / tile_rows,
                F.sum(F.when(condition, F.col("size"))) / TILE_ENTRIES,
            )
        )

    is_settled = F.col("settled")
    tile_counts = members.groupBy("block").agg(
        count_tiles(~is_settled).alias("n_open"),
        count_tiles(is_settled).alias("n_settled"),
    )
    return lookup(members, tile_counts, ["block"]).selectExpr(
        "row",
        "size",
        "block",
        "earlier",
        "if(settled, n_open + pmod(xxhash64(row), n_settled), pmod(xxhash64(row), n_open)) AS tile",
        "if(settled, n_open, n_open + n_settled) AS meets",
    )


def _multiply(matrix: DataFrame, threshold: Fraction, members: DataFrame) -> DataFrame:
    """Find links between block members, using one task per (``low``, ``high``) tile pair."""
    paired = matrix.join(members.drop("size").where("meets > 0"), "row")
    paired = paired.withColumn("other", F.expr("explode(sequence(0, meets - 1))"))
    pair_key_exprs = (
        "block",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )
    tiles = paired.selectExpr(
        *pair_key_exprs, "tile", "row", "size", "copies", "ngrams", "earlier"
    )
    tile_pairs = tiles.groupBy("block", "low", "high")
    return stored(
        tile_pairs.applyInArrow(
            lambda tile_pair: _link_tile_pair(tile_pair, threshold),
            "row long, root long, partners long",
        )
    )


def _find_spanning_links(
    members: DataFrame, multiply: Callable[[DataFrame], DataFrame], tile_rows: int
) -> DataFrame:
    """Find a subset of links that preserves the connected components.

    After each block is compared with its first tile, comparisons within its largest component are skipped.
    """
    links = multiply(members.withColumn("meets", F.expr("if(tile = 0, meets, 1)")))
    pending_members = members.where("meets > 1")
    if pending_members.isEmpty():
        return links
    return links.union(
        multiply(
            _reassign_tiles(
                pending_members.join(_label_components(links), "row", "left"),
                "component",
                tile_rows,
            )
        )
    )


def _reassign_tiles(members: DataFrame, group_column: str, tile_rows: int) -> DataFrame:
    """Mark each block's largest group as ``settled`` and reassign tiles. Null values do not form a group."""
    group_sizes = (
        members.where(F.isnotnull(group_column)).groupBy("block", group_column).count()
    )
    largest_groups = group_sizes.groupBy("block").agg(
        F.max(F.struct("count", group_column))[group_column].alias("largest")
    )
    flagged_members = lookup(members, largest_groups, ["block"]).withColumn(
        "settled", F.expr(f"({group_column} = largest) IS TRUE")
    )
    return _assign_tiles(stored(flagged_members), tile_rows)


def _find_cliques(
    matrix: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame | None:
    """Return rows guaranteed to link to every other row in their ``clique``, or None if all blocks have one tile.

    Each row is a candidate in its largest block, whose key becomes the clique ID. The core is the set of n-grams found
    in a majority of the candidates, so it is at most twice their mean size. Two rows with ``a`` and ``b`` core n-grams
    overlap in at least ``a + b - core``. A row joins the clique if its half of that bound covers its half of the
    overlap required for a link.
    """
    assignments = (
        members.where("meets > 1")
        .groupBy("row")
        .agg(F.max(F.struct("meets", "block"))["block"].alias("clique"))
    )
    assignments, metrics = run_with_metrics(stored, assignments, homes=F.count("*"))
    if not metrics["homes"]:
        return None
    candidates = matrix.join(broadcast_if_small(assignments, metrics["homes"]), "row")
    ngram_counts = (
        candidates.select("clique", F.explode("ngrams").alias("ngram"))
        .groupBy("clique", "ngram")
        .count()
    )
    core_ngrams = lookup(
        ngram_counts,
        assignments.groupBy("clique").agg(F.count("*").alias("n")),
        ["clique"],
    ).where("2 * count > n")
    cores = core_ngrams.groupBy("clique").agg(F.collect_list("ngram").alias("core"))
    cores, metrics = run_with_metrics(stored, cores, ngrams=F.sum(F.size("core")))

    candidates = lookup(
        candidates,
        broadcast_if_small(cores, metrics["ngrams"] or 0),
        ["clique"],
        "inner",
    )
    overlap_bound = 2 * F.size(F.array_intersect("ngrams", "core")).cast(
        "long"
    ) - F.size("core")
    is_clique_member = (
        overlap_bound * (threshold.numerator + threshold.denominator)
        >= 2 * F.col("size") * threshold.numerator
    )
    return stored(candidates.where(is_clique_member).select("row", "clique"))


def _build_clique_links(cliques: DataFrame, rows: DataFrame) -> DataFrame:
    """Build the link records for each clique without comparing its rows pairwise."""
    members = cliques.join(rows.select("row", "copies"), "row")
    totals = members.groupBy("clique").agg(
        F.min("row").alias("root"), F.sum("copies").alias("total")
    )
    links = lookup(members, totals, ["clique"]).selectExpr(
        "row", "root", "total - copies AS partners"
    )
    return stored(links.where("partners > 0"))


def _tile_outside_cliques(
    cliques: DataFrame, members: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign tiles for links outside the cliques. A row's clique is added to ``earlier`` to avoid double counting."""
    members = members.join(cliques, "row", "left")
    earlier_blocks = F.array_union("earlier", F.array_compact(F.array("clique")))
    return _reassign_tiles(
        members.withColumn("earlier", earlier_blocks), "clique", tile_rows
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("row AS src", "root AS dst")).toDF(
        "row", "component"
    )


def _summarise_components(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each linked row's count of matches in other rows (``partners``) and its component's ``lowest_id``."""
    match_counts = links.groupBy("row").agg(F.sum("partners").alias("partners"))
    linked_rows = rows.select("row", "size", "first_id").join(
        _label_components(links), "row"
    )
    min_ids = linked_rows.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    return lookup(linked_rows.join(match_counts, "row"), min_ids, ["component"]).select(
        "row", "size", "partners", "lowest_id"
    )


class NgramSets(NamedTuple):
    """Concatenated n-gram sets for a batch of texts, with each set's size (``sizes``) and hash (``rows``)."""

    ngrams: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray


def _build_ngram_sets(texts: pa.Array, n: int) -> Iterator[NgramSets]:
    for text_slice in arrays.iter_text_slices(texts):
        tokens = words(pc.ascii_lower(texts[text_slice]))
        # Pad each text so that one with fewer than n words still produces an n-gram.
        starts = arrays.lengths_to_offsets(tokens.counts + n - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.concat_ranges(starts[:-1], tokens.counts)] = hash_vocabulary(
            tokens.vocabulary
        )[tokens.codes]
        counts = np.maximum(tokens.counts - n + 1, tokens.counts > 0)
        ngrams = arrays.hash_windows(padded, n)[
            arrays.concat_ranges(starts[:-1], counts)
        ]
        offsets = arrays.lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            ngrams[start:stop].sort()
        distinct_mask = arrays.run_start_mask(arrays.lengths_to_run_ids(counts), ngrams)
        ngrams = ngrams[distinct_mask]
        offsets = arrays.lengths_to_offsets(distinct_mask)[offsets]
        yield NgramSets(
            ngrams,
            np.diff(offsets),
            np.diff(arrays.lengths_to_offsets(ngrams.view(np.int64))[offsets]),
        )


def _describe_sets(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for sets in _build_ngram_sets(batch["text"], n):
            keys = batch["key"].slice(offset, len(sets.rows))
            offset = offset + len(sets.rows)
            yield pa.record_batch({"key": keys, "row": sets.rows, "size": sets.sizes})


def _ngram_keys(n: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (sets.ngrams for sets in _build_ngram_sets(batch["text"], n))


def _scatter_by_column(
    n: int, heavy: np.ndarray, share: KeyShard, batch: pa.RecordBatch
) -> KeyedBatches:
    """Yield the entries of a batch's distinct rows that fall in the given key shard, keyed by column.

    Hot keys (``heavy``) are salted with the row hash to spread them across all buckets.
    """
    for sets in _build_ngram_sets(batch["text"], n):
        rows, first_indices = np.unique(sets.rows, return_index=True)
        sizes = sets.sizes[first_indices]
        ngrams = sets.ngrams[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sets.sizes)[first_indices], sizes
            )
        ]
        rows = np.repeat(rows, sizes)
        keys = np.where(
            arrays.look_up(heavy, heavy, ngrams, ~ngrams) == ngrams,
            ngrams ^ rows.view(np.uint64),
            ngrams,
        )
        in_shard = share.holds(keys)
        keys = keys[in_shard]
        rows = rows[in_shard]
        ngrams = ngrams[in_shard]
        sizes = np.repeat(sizes.astype(np.int32), sizes)[in_shard]
        yield keys, pa.record_batch({"row": rows, "size": sizes, "ngram": ngrams})


def _scatter_shared_by_row(
    heavy: tuple[np.ndarray, np.ndarray], bucket: pa.RecordBatch
) -> KeyedBatches:
    """Yield a bucket's shared entries keyed by row. They are also sorted by row for better compression."""
    shared_entries = pa.concat_batches(
        [_shared(heavy, entries) for entries in split_by_hash(bucket, "ngram")]
    )
    rows = shared_entries["row"].to_numpy()
    for indices in np.array_split(np.argsort(rows), len(rows) // RECORDS_PER_CHUNK + 1):
        yield rows[indices], shared_entries.take(indices)


def _shared(
    heavy: tuple[np.ndarray, np.ndarray], entries: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep entries whose n-gram occurs in more than one row, and add its ``frequency``.

    ``entries`` must contain complete matrix columns, except for hot keys. These keep their estimated frequency, since
    frequencies are only used to order the n-grams.
    """
    ngrams = entries["ngram"].to_numpy()
    rows = entries["row"].to_numpy()
    estimates = arrays.look_up(*heavy, ngrams, 0)

    def compute_frequencies(indices: np.ndarray) -> np.ndarray:
        _, counts = arrays.find_runs(ngrams[indices])
        return np.where(
            estimates[indices] > 0, estimates[indices] + 1, np.repeat(counts, counts)
        )

    indices = np.argsort(ngrams)
    indices = indices[compute_frequencies(indices) > 1]
    indices = indices[np.lexsort((rows[indices], ngrams[indices]))]
    indices = indices[arrays.run_start_mask(ngrams[indices], rows[indices])]
    frequency = compute_frequencies(indices)
    indices, frequency = indices[frequency > 1], frequency[frequency > 1]
    return (
        entries.select(["row", "size", "ngram"])
        .take(indices)
        .append_column("frequency", pa.array(frequency))
    )


def _prune_rows(
    threshold: Fraction, bucket: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's rows with their shared n-grams, rarest first, dropping rows that cannot reach the threshold."""
    return (
        _with_prefixes(threshold, entries) for entries in split_by_hash(bucket, "row")
    )


def _with_prefixes(threshold: Fraction, entries: pa.RecordBatch) -> pa.RecordBatch:
    rows, sizes, frequency, ngrams = (
        entries[name].to_numpy() for name in ("row", "size", "frequency", "ngram")
    )
    order = np.lexsort((ngrams, frequency, sizes, rows))
    starts, counts = arrays.find_runs(rows[order], sizes[order])
    rows = rows[order[starts]]
    sizes = sizes[order[starts]].astype(np.int64)
    ngrams = ngrams[order].view(np.int64)
    min_overlap = (
        sizes * threshold.numerator + threshold.denominator - 1
    ) // threshold.denominator
    prefix_lengths = np.maximum(counts - min_overlap + 1, 0)
    prefixes = arrays.to_list_array(
        ngrams[arrays.concat_ranges(starts, prefix_lengths)], prefix_lengths
    )
    batch = pa.record_batch(
        {
            "row": rows,
            "size": sizes,
            "ngrams": arrays.to_list_array(ngrams, counts),
            "prefix": prefixes,
        }
    )
    return batch.filter(prefix_lengths > 0)


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices whose rows are given as lists of column IDs."""
    values = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    column_ids, codes = np.unique(np.concatenate(values), return_inverse=True)
    left_csc = _CscMatrix(left, codes[: len(values[0])], len(column_ids))
    right_csc = _CscMatrix(right, codes[len(values[0]) :], len(column_ids))
    cell_counts = left_csc.counts * right_csc.counts

    sparse_columns = np.flatnonzero((cell_counts > 0) & (cell_counts <= SPARSE_CELLS))
    product = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(sparse_columns), PANEL_COLUMNS):
        panel = sparse_columns[start : start + PANEL_COLUMNS]
        columns = np.repeat(panel, left_csc.counts[panel])
        flat_indices = np.repeat(
            left_csc.rows_in(panel), right_csc.counts[columns]
        ) * len(right) + right_csc.rows_in(columns)
        np.add.at(product.ravel(), flat_indices, 1)

    dense_columns = np.flatnonzero(cell_counts > SPARSE_CELLS)
    for start in range(0, len(dense_columns), PANEL_COLUMNS):
        panel = dense_columns[start : start + PANEL_COLUMNS]
        product += (left_csc.dense(panel) @ right_csc.dense(panel).T).astype(np.int64)
    return product


class _CscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(
        self, row_lists: pa.ChunkedArray, columns: np.ndarray, n_columns: int
    ) -> None:
        self.counts = np.bincount(columns, minlength=n_columns)
        self._height, self._starts = len(row_lists), arrays.lengths_to_offsets(
            self.counts
        )
        self._rows = arrays.lengths_to_run_ids(
            pc.list_value_length(row_lists).to_numpy()
        )[np.argsort(columns)]

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[
            arrays.concat_ranges(self._starts[columns], self.counts[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self._height, len(columns)), np.float32)
        panel[
            self.rows_in(columns), arrays.lengths_to_run_ids(self.counts[columns])
        ] = 1
        return panel


def _link_tile_pair(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply two tiles and return each linked row's local component ``root`` and match count (``partners``).

    A pair that occurs in several blocks is counted only in the first.
    """
    tile, rows, sizes, copies = (
        members[name].to_numpy() for name in ("tile", "row", "size", "copies")
    )
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)

    overlaps = count_overlaps(
        members["ngrams"].take(left), members["ngrams"].take(right)
    )
    size_sums = sizes[left, None] + sizes[right]
    is_match = (
        overlaps * (threshold.numerator + threshold.denominator)
        >= size_sums * threshold.numerator
    )
    i, j = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    is_first_block = (
        count_overlaps(members["earlier"].take(left), members["earlier"].take(right))[
            i, j
        ]
        == 0
    )

    src = np.concatenate([left[i], right[j]])
    dst = np.concatenate([right[j], left[i]])
    match_counts = np.zeros(len(rows), np.int64)
    np.add.at(match_counts, src, copies[dst] * np.tile(is_first_block, 2))
    roots = rows.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    is_linked = np.bincount(src, minlength=len(rows)) > 0
    return pa.table({"row": rows, "root": roots, "partners": match_counts}).filter(
        is_linked
    )
