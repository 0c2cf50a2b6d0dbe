"""Group near-duplicate documents with HyperMinHash LSH, without materialising candidate pairs.

1. Each distinct text gets one sketch, whose registers are split into LSH bands.
2. Each shared band key selects a *pivot*, its text with the most band collisions overall. Texts
   with the same pivot form a *neighbourhood*, so any two that share a band co-occur in one.
3. A task filters a neighbourhood's candidates by band match, estimated Jaccard similarity, then
   exact similarity. It skips texts that are already connected and returns one edge per text.
4. Large neighbourhoods are split into slices, with the pivot replicated to each. Only *outliers*,
   texts not connected to the pivot within their own slice, are compared against other slices.

This keeps the work linear for large near-duplicate groups and for passages shared by many texts.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm import hyperminhash
from tracklake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    segment_ids,
)
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.groups import is_component_representative, with_component_ids
from tracklake.llm.texts import from_bytes, make_text_udf, to_bytes
from tracklake.operators.joins import find_hot_keys, lookup
from tracklake.operators.kernels import to_vectors
from tracklake.operators.ranking import first_per_group
from tracklake.scratch import checkpoint
from tracklake.session import get_shuffle_partitions

# Candidates estimated up to this many standard errors below the threshold still get an exact check.
_STANDARD_ERRORS = 5
# When sizing slices, a text counts as one extra text per this many shingles.
_SHINGLES_PER_PLACE = 4000
# Text hash and id hash. Joining on both avoids skew from exact duplicates and picks the lowest id.
_ROW_KEY = ["key", "copy"]


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return to_bytes(packed)[0].view("<u2").reshape(-1, hyperminhash.NUM_BUCKETS)


def _shared_shingle_bitsets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each shingle set as a bitset, with one bit per shingle found in multiple sets."""
    _, shingle_ids, doc_freq = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    bit_offsets = lengths_to_offsets(doc_freq > 1)
    bit_idx = bit_offsets[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sizes), bit_offsets[-1] // 64 + 1), np.uint64)
    flat_idx = segment_ids(sizes)[is_shared] * bitsets.shape[1] + (bit_idx >> 6)
    np.add.at(bitsets.ravel(), flat_idx, np.uint64(1) << (bit_idx & 63).view(np.uint64))
    return bitsets


@dataclass(frozen=True)
class _SimilarityKernels:
    """Executor-side kernels for a given shingle length and similarity threshold."""

    shingle_words: int
    threshold: Fraction
    band_width: int

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        hashes, sizes = hyperminhash.shingle_sets(texts, self.shingle_words)
        data = hyperminhash.sketch(hashes, sizes).view(np.uint8)
        registers = from_bytes(data.ravel(), np.arange(len(texts) + 1) * data.shape[1])
        return to_struct_array(n_shingles=sizes, registers=registers)

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        hashes, sizes = hyperminhash.shingle_sets(texts, self.shingle_words)
        return to_list_array(hashes.view(np.int64), lengths_to_offsets(sizes))

    def bands(self, registers: pa.Array) -> pa.Array:
        return to_vectors(
            hyperminhash.band_keys(_unpack_registers(registers), self.band_width)
        )

    def reached(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def connect(self, tile: pa.Table) -> pa.Table:
        """Give each query (``asks``) and its similar candidates (``answers``) the same ``label``."""
        registers = _unpack_registers(tile["registers"].combine_chunks())
        bands = hyperminhash.band_keys(registers, self.band_width)
        sizes = tile["n_shingles"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        is_candidate = tile["answers"].to_numpy().copy()
        pivot = tile["pivot"][0].as_py()
        threshold = float(self.threshold)
        bitsets = None
        for query in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate[query] = False
            candidates = np.flatnonzero(is_candidate & (labels != labels[query]))
            candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
            if not candidates.size:
                continue
            estimate, n_used = hyperminhash.estimate_jaccard(
                registers[query], sizes[query], registers[candidates], sizes[candidates]
            )
            std_error = np.sqrt(threshold * (1 - threshold) / n_used)
            candidates = candidates[
                estimate + _STANDARD_ERRORS * std_error >= threshold
            ]
            if not candidates.size:
                continue
            if bitsets is None:
                texts = tile["text"].combine_chunks()
                bitsets = _shared_shingle_bitsets(
                    *hyperminhash.shingle_sets(texts, self.shingle_words)
                )
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[query]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                self.reached(overlap, sizes[candidates] + sizes[query] - overlap)
            ]
            to_merge = np.append(labels[matches], labels[query])
            labels[np.isin(labels, to_merge)] = (
                pivot if pivot in to_merge else to_merge.min()
            )
        return tile.select(["pivot", "node"]).append_column("label", pa.array(labels))


def _build_neighbourhoods(
    sketches: DataFrame, kernels: _SimilarityKernels
) -> DataFrame:
    """Return a (``pivot``, ``node``) row for each neighbourhood member, including the pivot."""
    bands_udf = F.arrow_udf(lambda registers: kernels.bands(registers), "array<bigint>")
    node_bands = sketches.filter("n_shingles > 0").select(
        "node", F.explode(bands_udf("registers")).alias("band")
    )
    bucket_sizes = node_bands.groupBy("band").count().filter("count > 1")
    n_collisions = F.sum("count").over(Window.partitionBy("node")).alias("company")
    shared_bands = checkpoint(
        lookup(node_bands, bucket_sizes, ["band"]).select("band", "node", n_collisions)
    )
    pivots = shared_bands.groupBy("band").agg(
        F.expr("max_by(node, (company, node)) AS pivot")
    )
    return lookup(shared_bands, pivots, ["band"]).select("pivot", "node").distinct()


def _with_slices(members: DataFrame, slice_texts: int) -> DataFrame:
    """Add the neighbourhood's number of ``slices`` and each member's hash-assigned ``slice``."""
    weighted_size = F.sum(1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    slice_counts = members.groupBy("pivot").agg(
        F.ceil(weighted_size / slice_texts).alias("slices")
    )
    sliced = lookup(members.drop("slices"), slice_counts, ["pivot"])
    return sliced.withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _search(
    tiles: DataFrame, texts: DataFrame, kernels: _SimilarityKernels
) -> DataFrame:
    """Label connected components of similar texts within each ``tile`` of each neighbourhood."""
    return checkpoint(
        lookup(
            tiles.select("pivot", "tile", "node", "label", "asks", "answers"),
            texts,
            ["node"],
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "pivot", "tile")
        .groupBy("pivot", "tile")
        .applyInArrow(
            lambda tile: kernels.connect(tile), "pivot long, node long, label long"
        )
    )


def _slices(members: DataFrame) -> DataFrame:
    """Assign each member to its slice's tile and replicate the pivot to every tile."""
    tiles = F.when(F.col("node") == F.col("pivot"), _index_range("slices")).otherwise(
        F.array("slice")
    )
    search_cols = {"label": F.col("node"), "asks": F.lit(True), "answers": F.lit(True)}
    return members.withColumns(search_cols).withColumn("tile", F.explode(tiles))


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, kernels: _SimilarityKernels
) -> DataFrame:
    """Drop members that share too few shingles with their neighbourhood to meet the threshold."""
    shingles_udf = make_text_udf(kernels.shingles, "array<bigint>")
    unshared_counts = (
        members.select("pivot", "node")
        .join(texts, "node")
        .select("pivot", "node", shingles_udf("text").alias("shingles"))
        .select("node", "pivot", F.explode("shingles").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("pivot", "node")
        .count()
    )
    size = F.col("n_shingles")
    can_match = kernels.reached(size - F.coalesce("count", F.lit(0)), size)
    return (
        members.join(unshared_counts, ["pivot", "node"], "left")
        .filter(can_match)
        .drop("count")
    )


def _build_outlier_tiles(members: DataFrame, slice_texts: int) -> DataFrame:
    """Build a tile for every (outlier slice, member slice) pair in each neighbourhood."""
    outliers = members.filter("label <> pivot").withColumnRenamed("slices", "opposite")
    outliers = _with_slices(outliers, slice_texts)
    slice_counts = outliers.selectExpr("pivot", "slices AS opposite").distinct()

    def assign_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        tile = F.array("slice", "other") if is_query else F.array("other", "slice")
        search_cols = {
            "tile": tile,
            "asks": F.lit(is_query),
            "answers": F.lit(not is_query),
        }
        return df.withColumn("other", F.explode(_index_range("opposite"))).withColumns(
            search_cols
        )

    return assign_tiles(outliers, True).unionByName(
        assign_tiles(lookup(members, slice_counts, ["pivot"]), False)
    )


def _build_similarity_edges(
    keyed_docs: DataFrame,
    sketches: DataFrame,
    kernels: _SimilarityKernels,
    slice_texts: int,
) -> DataFrame:
    """Return edges that span each connected component of similar texts."""
    members = _build_neighbourhoods(sketches, kernels).join(sketches, "node")
    members = checkpoint(
        _with_slices(members.select("pivot", "node", "n_shingles"), slice_texts)
    )
    texts = checkpoint(
        lookup(
            keyed_docs.select(*_ROW_KEY, "text"),
            sketches.join(members, "node", "left_semi"),
            _ROW_KEY,
        )
        .select("node", "n_shingles", "registers", "text")
        .dropDuplicates(["node"])
    )
    edges = _search(_slices(members), texts, kernels)
    sliced = members.filter("slices > 1").join(edges, ["pivot", "node"]).distinct()
    pivots_with_outliers = sliced.filter("label <> pivot").select("pivot").distinct()
    sliced = checkpoint(lookup(sliced, pivots_with_outliers, ["pivot"]))
    if not sliced.isEmpty():
        candidates = checkpoint(_prune_unlinkable_members(sliced, texts, kernels))
        tiles = _build_outlier_tiles(
            checkpoint(_with_slices(candidates, slice_texts)), slice_texts
        )
        edges = edges.union(_search(tiles, texts, kernels))
    return edges.selectExpr("node AS a", "label AS b")


def _group_similar_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
    slice_texts: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents with a text hash ``key``, the sketch per key, and the group per key."""
    band_width = hyperminhash.band_width(threshold, miss_rate)
    kernels = _SimilarityKernels(
        shingle_words, Fraction(threshold).limit_denominator(), band_width
    )
    digest = F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)
    keyed_docs = stash_columns(
        docs, id="doc_id", copy=F.xxhash64("doc_id"), text="text", key=digest
    )
    sketch_udf = make_text_udf(
        kernels.sketches, "struct<n_shingles: bigint, registers: binary>"
    )
    sketches = checkpoint(
        keyed_docs.select("key", "id", sketch_udf("text").alias("own"))
        .groupBy("key")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("own").alias("own"),
        )
        .select(
            "key",
            "id",
            "copies",
            "own.*",
            F.monotonically_increasing_id().alias("node"),
        )
    ).withColumn("copy", F.xxhash64("id"))
    edges = _build_similarity_edges(keyed_docs, sketches, kernels, slice_texts)
    return keyed_docs, sketches, with_component_ids(sketches, edges)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    slice_texts: int = 256,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of similar texts.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Two texts match if the exact Jaccard
    similarity of their shingle sets is at least ``threshold``. ``miss_rate`` is the LSH false
    negative rate for a pair exactly at the threshold; it is much lower for more similar pairs.
    Adds ``n_shingles``, ``component_id`` (the lowest id in the group) and ``kept`` (whether that is
    the row's own id).

    Null texts and texts without words match nothing. Duplicate rows are preserved and get the same
    results. A shared id does not link rows, and rows with a null id are never marked as kept.
    ``slice_texts`` limits how many texts a task searches at once and does not affect the result.
    """
    keyed_docs, sketches, groups = _group_similar_documents(
        docs, shingle_words, threshold, miss_rate, slice_texts
    )
    groups = groups.select("key", "n_shingles", "component_id")
    annotated = lookup(
        keyed_docs,
        groups,
        ["key"],
        hot=find_hot_keys(sketches, ["key"], weight="copies"),
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("id")
    )
    annotated = annotated.withColumn("component_id", component_id)
    return restore_columns(
        docs, annotated, "n_shingles", "component_id", is_component_representative()
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    slice_texts: int = 256,
) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row of each ``find_near_duplicates`` group.

    Exactly one row is kept even if it is duplicated or all ids in the group are null. Texts without
    words are kept once per distinct text and id.
    """
    keyed_docs, _, groups = _group_similar_documents(
        docs, shingle_words, threshold, miss_rate, slice_texts
    )
    representatives = groups.filter("node = keeper").select(*_ROW_KEY, "keeper")
    is_blank = ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    retained = keyed_docs.join(representatives, _ROW_KEY, "left").filter(
        F.col("keeper").isNotNull() | is_blank
    )
    return restore_columns(docs, first_per_group(retained, _ROW_KEY, _ROW_KEY))
