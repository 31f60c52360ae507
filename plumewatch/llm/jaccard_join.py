"""Exact Jaccard similarity self-join of documents on their word shingles, with set-relation skipping.

Adapts the algorithm of Wang, Qin, Lin, Zhang and Chang 2017 to Spark:

1. Deduplicate identical sets and apply prefix filtering. Shingles are ordered by corpus frequency, and a set can only
   match if its prefix of rarest shingles contains a shared one. This prunes most sets.
2. Pack highly similar sets into *bundles*, each stored as a leader set plus every member's delta from it.
3. Split posting lists into blocks by set size, ordered by position. A probe scans each block up to the last position
   that can still match and skips the rest. This produces candidate bundle pairs.
4. Verify each bundle pair by intersecting only the leaders and deriving the other overlaps from the deltas. Tasks emit
   link counts and a spanning forest instead of all matching pairs.

A dense group of near-duplicates spanning many bundles would still need a comparison for every bundle pair. To avoid
this, sets that match the group's most typical set form a *family*, which is indexed as one unit and never compared
with itself. Those comparisons are only needed for exact link counts.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.llm import set_relations
from plumewatch.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from plumewatch.llm.corpus_counts import KeyCounts, ShuffleLayout, with_corpus_counts
from plumewatch.llm.frames import (
    join_group_totals,
    explode_salts,
    compute_salt,
    collect_salt_mask,
    settle,
    sliced_udf,
    temp_column_name,
    estimate_corpus_bytes,
    sanitize_text,
    join_findings,
)
from plumewatch.llm.set_relations import BUNDLE_SETS
from plumewatch.llm.words import Words, gram_hashes
from plumewatch.operators.components import connected_components
from plumewatch.session import get_task_count

LIST_ENTRIES = 512
CROWD_SETS = 256
_DENSE_GROUP_PROBES = 3
_MIN_PARTITION_SIZE = 32
_SPARE_BITS = 6
_DUPLICATE_GROUP_COLUMNS = ("digest", "copies", "first_id", "salts")
_SETS_SCHEMA = (
    "digest binary, copies long, first_id long, salts long, "
    "size long, typicality double, shared array<long>, prefix array<long>"
)


def link_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and, if `count_links` is set, `n_links` (the number of other linked rows).

    Rows are linked when their Jaccard similarity is at least `threshold`. Shingles are distinct n-grams of
    `shingle_words` words, split on ASCII whitespace with A-Z lowercased. A shorter text is a single shingle.
    `component_id` is the minimum id in the row's connected component, including its own, and is null only if all of
    those ids are null. Null or blank texts have no shingles or links. Duplicate rows link like any other exact copies.
    """

    def build_result(size: Column, finding: Column) -> Column:
        component_id = F.coalesce(finding["component_id"], F.col("doc_id")).alias(
            "component_id"
        )
        n_links = (
            [F.coalesce(finding["n_links"], F.lit(0)).alias("n_links")]
            if count_links
            else []
        )
        return F.struct(size.alias("n_shingles"), component_id, *n_links)

    return _with_link_fields(docs, shingle_words, threshold, build_result, count_links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each `link_similar` component unchanged, ordering by id (nulls last) and then text.

    Blank texts are deduplicated only when both the id and the text are identical.
    """
    group_col = temp_column_name()
    has_min_id_col = temp_column_name()

    def build_result(_: Column, finding: Column) -> Column:
        """Flag rows with their component's minimum id. Only these reach the tie-breaking window, which avoids skew."""
        has_min_id = finding.isNull() | F.col("doc_id").eqNullSafe(
            finding["component_id"]
        )
        return F.struct(
            finding["component"].alias(group_col), has_min_id.alias(has_min_id_col)
        )

    linked = (
        _with_link_fields(docs, shingle_words, threshold, build_result)
        .filter(has_min_id_col)
        .drop(has_min_id_col)
    )
    fallback_key = F.when(
        F.col(group_col).isNull(), F.struct("doc_id", F.xxhash64("text"))
    )
    window = Window.partitionBy(group_col, fallback_key).orderBy(
        F.asc_nulls_last("doc_id"), "text"
    )
    return (
        linked.withColumn(group_col, F.row_number().over(window))
        .filter(F.col(group_col) == 1)
        .drop(group_col)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
    words = Words.between_spaces(texts, lower=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    starts = concat_ranges(counts_to_offsets(words.counts + padding)[:-1], counts)
    shingles = gram_hashes(padded, shingle_words)[starts].view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, counts_to_row_indices(counts))
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def _with_link_fields(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    build_result: Callable[[Column, Column], Column],
    count_links: bool = False,
) -> DataFrame:
    """Add the fields of `build_result(size, finding)`. `finding` is null unless the set has duplicates or may match."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    summary_col = temp_column_name()
    summarize_udf = sliced_udf(
        lambda texts: _summarize_shingle_sets(texts, shingle_words),
        "digest binary, size long",
    )
    summarized = docs.withColumn(summary_col, summarize_udf(sanitize_text()))

    members = summarized.select(
        F.col(summary_col)["digest"].alias("digest"),
        "doc_id",
        "text",
        compute_salt("doc_id").alias("salt"),
    )
    sets = _find_candidate_sets(
        members,
        ShuffleLayout.for_size(docs.sparkSession, estimate_corpus_bytes(docs)),
        shingle_words,
        min_similarity,
    )
    candidates = sets.filter("size(prefix) > 0")
    families = _assign_families(
        candidates.limit(0) if count_links else candidates, min_similarity
    )
    edges = _answers(
        _build_bundles(candidates.join(families, "node", "left")), min_similarity
    )
    edges = edges.union(families.select("node", "family", F.lit(0)))
    components = explode_salts(_assign_components(sets, edges))
    join_keys = {"digest": F.col(summary_col)["digest"], "salt": compute_salt("doc_id")}
    return join_findings(
        summarized,
        components,
        join_keys,
        lambda finding: build_result(F.col(summary_col)["size"], finding),
    ).drop(summary_col)


def _find_candidate_sets(
    members: DataFrame, layout: ShuffleLayout, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return the distinct sets that have duplicates or pass the prefix filter, each with a unique `node` id."""
    distinct_sets = members.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").cast("long").alias("first_id"),
        collect_salt_mask(),
        F.first(sanitize_text()).alias("text"),
    )
    bits = [layout.fingerprint_bits(_SPARE_BITS)]
    sets = with_corpus_counts(
        distinct_sets,
        F.xxhash64("digest"),
        layout,
        bits,
        lambda table: _ShingleSetBlock(table, shingle_words, least),
        _SETS_SCHEMA,
    )
    return settle(sets.withColumn("node", F.monotonically_increasing_id()))


def _assign_families(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return `node` and `family` for each set that matches the most typical set of a dense group.

    A dense group has more than `CROWD_SETS` sets with a hash in common among their few smallest shared hashes.
    """
    probes = sets.select(
        "node",
        "typicality",
        F.explode(F.slice("shared", 1, _DENSE_GROUP_PROBES)).alias("sketch"),
    )
    aggregates = F.max(F.struct("typicality", "node")).alias("best"), (
        F.count("*") > CROWD_SETS
    ).alias("crowded")
    dense_probes = join_group_totals(
        probes,
        ["sketch"],
        ["node"],
        *aggregates,
        keep=lambda groups: groups.filter("crowded"),
    )
    candidates = settle(
        dense_probes.selectExpr(
            "node", "best.node AS family", "best.typicality"
        ).distinct()
    )
    if candidates.isEmpty():
        return candidates.select("node", "family").limit(0)

    shingle_sets = sets.select("node", "size", "shared")
    anchors = shingle_sets.toDF("family", "anchor_size", "anchor_shared")
    candidates = candidates.join(shingle_sets, "node")
    candidates = join_group_totals(
        candidates,
        ["family"],
        ["node"],
        keep=lambda groups: groups.join(anchors, "family"),
    )
    overlap = F.size(F.array_intersect("shared", "anchor_shared")).cast("long")
    min_ratio = least / (1 + least)
    linked = candidates.filter(
        overlap * min_ratio.denominator
        >= (F.col("size") + F.col("anchor_size")) * min_ratio.numerator
    )
    return settle(
        linked.groupBy("node").agg(
            F.max(F.struct("typicality", "family"))["family"].alias("family")
        )
    )


def _build_bundles(sets: DataFrame) -> DataFrame:
    """Bundle sets by family or smallest shared hash, sorting them so that similar sets are adjacent.

    A large group of n sets is split into about sqrt(n) bounded partitions to keep tasks and bundle comparisons small.
    """
    sketch = F.coalesce("family", F.col("shared")[0]).alias("sketch")
    sets = sets.select("node", "family", "size", "copies", "shared", "prefix", sketch)
    partition_size = F.least(
        F.greatest(F.sqrt(F.count("*")), F.lit(_MIN_PARTITION_SIZE)), F.lit(BUNDLE_SETS)
    )
    sets = join_group_totals(
        sets, ["sketch"], ["node"], F.ceil(F.count("*") / partition_size).alias("parts")
    )
    sets = sets.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    partitioned = sets.repartition(get_task_count(sets.sparkSession), "sketch", "part")
    sorted_sets = partitioned.sortWithinPartitions("sketch", "part", "shared")
    return settle(
        sorted_sets.mapInArrow(set_relations.pack_bundles, set_relations.BUNDLES_SCHEMA)
    )


def _candidates(bundles: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate pairs of index units. Long posting lists are partitioned, and each partition pair is probed once."""
    entries = bundles.select("unit", F.inline("entries")).groupBy(
        "shingle", "size", "unit"
    )
    entries = entries.agg(F.min("position").alias("position"))
    aggregates = F.ceil(F.count("*") / LIST_ENTRIES).alias("parts"), (
        F.min("unit") < F.max("unit")
    ).alias("mixed")
    entries = join_group_totals(
        entries,
        ["shingle"],
        ["unit"],
        *aggregates,
        keep=lambda groups: groups.filter("mixed"),
    )
    entries = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    partition_id = F.pmod(F.xxhash64("unit", "size"), "parts")
    partition_pairs = entries.groupBy(
        "shingle", F.least(partition_id, "other"), F.greatest(partition_id, "other")
    )
    posting_lists = partition_pairs.agg(
        F.collect_list(F.struct("size", "position", "unit")).alias("entries")
    ).select("entries")
    pairs = posting_lists.mapInArrow(
        lambda batches: set_relations.probe_posting_lists(batches, least),
        "one long, other long",
    )
    return pairs.distinct()


def _answers(bundles: DataFrame, least: Fraction) -> DataFrame:
    """Verify candidate pairs and return edges with link counts. An index unit is a family or a standalone bundle."""
    bundles = bundles.withColumn(
        "unit", F.coalesce(F.bitwise_not("family"), F.col("nodes")[0])
    )
    unit_bundles = bundles.select("unit", F.struct(*set_relations.SetBundle._fields))
    self_pairs = bundles.filter("family IS NULL AND size(nodes) > 1").select(
        "unit", "unit"
    )
    pairs = (
        _candidates(bundles, least)
        .union(self_pairs)
        .join(unit_bundles.toDF("one", "left"), "one")
    )
    right_bundles = unit_bundles.toDF("other", "right")
    pairs = join_group_totals(
        pairs,
        ["other"],
        ["left.nodes"],
        keep=lambda groups: groups.join(right_bundles, "other"),
    )
    edges = pairs.select("left", "right").mapInArrow(
        lambda batches: set_relations.verify_bundle_pairs(batches, least),
        "node long, root long, n_links long",
    )
    return settle(edges)


def _assign_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(
        edges.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = (
        sets.select("node", *_DUPLICATE_GROUP_COLUMNS)
        .join(labels, "node", "left")
        .join(link_counts, "node", "left")
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    nodes = settle(
        nodes.withColumns(
            {"component": F.coalesce("component", "node"), "n_links": n_links}
        )
    )
    components = join_group_totals(
        nodes.withColumnRenamed("salts", "mask"),
        ["component"],
        ["node"],
        F.min("first_id").alias("component_id"),
    )
    return components.select(
        "digest", F.col("mask").alias("salts"), "component", "component_id", "n_links"
    )


def _summarize_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    shingles, offsets = build_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return to_struct_array(digest=pa.array(digests, pa.binary()), size=np.diff(offsets))


class _ShingleSetBlock:
    counted = None

    def __init__(self, table: pa.Table, shingle_words: int, least: Fraction) -> None:
        self.table, self.least = table, least
        self.shingles, self.offsets = build_shingle_sets(
            table["text"].combine_chunks(), shingle_words
        )
        self.keys = [self.shingles.view(np.uint64)]

    def results(self, key_counts: KeyCounts) -> pa.Table:
        """Return the sets that have duplicates or pass the prefix filter, with their shared shingles and prefixes.

        Shingles unique to one set sort first in its prefix and cannot match, so only their count is retained.
        `typicality` is proportional to the cosine similarity between a set and the sum of all sets.
        """
        frequency = key_counts.per_key()
        sizes = np.diff(self.offsets)
        n_shared = row_sums(frequency > 1, self.offsets)
        n_prefix = np.clip(
            n_shared - set_relations.ceil_fraction(sizes, self.least) + 1, 0, n_shared
        )
        is_candidate = (n_prefix > 0) | (sizes > 0) & (
            self.table["copies"].to_numpy() > 1
        )

        shared_mask = (frequency > 1) & np.repeat(n_prefix > 0, sizes)
        shared = self.shingles[shared_mask]
        n_shared = (n_shared * (n_prefix > 0))[is_candidate]
        n_prefix = n_prefix[is_candidate]
        rarest_first = shared[
            np.lexsort((frequency[shared_mask], counts_to_row_indices(n_shared)))
        ]
        prefixes = rarest_first[
            concat_ranges(counts_to_offsets(n_shared)[:-1], n_prefix)
        ]
        return pa.table(
            {
                **{
                    name: self.table[name].filter(is_candidate)
                    for name in _DUPLICATE_GROUP_COLUMNS
                },
                "size": sizes[is_candidate],
                "typicality": row_sums(frequency, self.offsets)[is_candidate]
                / np.sqrt(sizes[is_candidate]),
                "shared": to_list_array(shared, counts_to_offsets(n_shared)),
                "prefix": to_list_array(prefixes, counts_to_offsets(n_prefix)),
            }
        )
