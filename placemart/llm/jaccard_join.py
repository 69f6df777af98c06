"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two sets that share ``overlap`` shingles share at least ``m`` among their
first ``size - overlap + m``. Each set chooses its own ``m`` using a cost model, and a candidate pair is verified only
if its prefix overlap reaches the smaller ``m`` of the two (Wang, Li and Feng, "Can We Beat the Prefix Filtering?",
2012).

Exact document frequencies do most of the pruning before any join: a shingle unique to one document cannot match, so a
document whose prefix has only unique shingles is skipped. Identical sets are deduplicated into one record. Prefix
matches are also checked against each set's parity bitmap, since the Hamming distance between bitmaps is a lower bound
on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    log,
    max_by,
    monotonically_increasing_id,
    struct,
)

from placemart.llm.arrays import RaggedArray
from placemart.llm.blocks import KEY_BITS, Block, CountedCorpus
from placemart.llm.frames import store, working_tables
from placemart.llm.shares import parse_exact_fraction
from placemart.llm.words import ngrams, sorted_sets
from placemart.operators.components import connected_components
from placemart.operators.relational import skew_safe_join
from placemart.parameters import require_positive

# Maximum number of prefix matches that a set can require.
MAX_MATCHES = 8
# Each shingle's posting list is distributed across tasks in slices of about this size.
SLICE_POSTINGS = 512

# Approximate cost of verifying one shingle, relative to joining one prefix match.
_VERIFY_COST = 0.1
_BITMAP_WORDS = 4
# Sets are binned into size bands that each span this ratio. One anchor is chosen per shingle and band.
_ANCHOR_BAND = 1.05

_RECORD_FIELDS = {
    "digest": ("binary", pa.binary()),
    "matches": ("bigint", pa.int64()),
    "own": ("bigint", pa.int64()),
    "prefix": ("array<bigint>", pa.list_(pa.int64())),
    "rest": ("array<bigint>", pa.list_(pa.int64())),
    "bitmap": ("array<bigint>", pa.list_(pa.int64())),
}


class JaccardJoin:
    """Matches rows whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``width`` words is one shingle.
    Null or blank text has an empty set and never matches, not even another empty set. Each row is compared by its own
    ``text``, so repeated rows are exact duplicates. Results identify rows by their ``keys``; other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        width: int = 5,
        threshold: float = 0.8,
    ):
        require_positive(width=width)
        self._keys = keys
        self._threshold = parse_exact_fraction("threshold", threshold)
        schema = ", ".join(
            [
                "size bigint",
                *(f"{name} {types[0]}" for name, types in _RECORD_FIELDS.items()),
            ]
        )
        with working_tables(docs.sparkSession) as store_temp:
            corpus = CountedCorpus(
                docs, struct(*keys), [partial(_count_shingles, width)], store_temp
            )
            set_metadata = corpus.measure(
                partial(_describe_sets, width, self._threshold), schema
            )
            sets = store_temp(
                set_metadata.withColumn("node", monotonically_increasing_id())
            )

            records = sets.filter("matches IS NOT NULL").drop("row")
            classes = store_temp(
                records.groupBy("digest").agg(F.min("node").alias("node"))
            )
            self._records = store(
                records.join(classes, "node", "left_semi").drop("digest")
            )
            matchable = skew_safe_join(
                sets.filter("digest IS NOT NULL").select("row", "size", "digest"),
                classes,
                ["digest"],
            )
            singletons = sets.filter("digest IS NULL").select("row", "size", "node")
            self._members = store(matchable.drop("digest").unionByName(singletons))

    def members(self) -> DataFrame:
        """Return each input row's keys, ``n_shingles``, and a ``class_id`` shared by rows with identical sets."""
        return self._members.selectExpr(
            "row.*", "size AS n_shingles", "node AS class_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of classes once: ``class_id``, the smaller ``other_class_id``, and ``jaccard``."""
        edges = self._links_across(self._records.withColumn("root", col("node")))
        return edges.selectExpr(
            "node AS class_id", "parent AS other_class_id", "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each row matches, including exact duplicates.

        Exact duplicates are counted from their class size, without enumerating pairs.
        """
        class_sizes = store(self._members.groupBy("node").count())
        directed_edges = store(self.pairs()).selectExpr(
            "stack(2, class_id, other_class_id, other_class_id, class_id) AS (class_id, node)"
        )
        neighbor_counts = skew_safe_join(
            directed_edges, class_sizes, ["node"], "inner"
        ).select("class_id", "count")
        duplicate_counts = class_sizes.selectExpr(
            "node AS class_id", "count - 1 AS count"
        )
        totals = (
            neighbor_counts.unionByName(duplicate_counts)
            .groupBy("class_id")
            .agg(F.sum("count").alias("n_links"))
        )
        with_counts = skew_safe_join(
            self._members, totals.withColumnRenamed("class_id", "node"), ["node"]
        )
        return with_counts.selectExpr(
            "row.*", "size AS n_shingles", "node AS class_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return each input row's keys, ``n_shingles``, and the smallest keys in its connected component as ``first``.

        Rows whose first key is null sort last. A large near-duplicate cluster has far more edges than are needed to
        connect it, so each set is first compared with only a few anchors, which builds initial components in linear
        work. The full join then runs only across different components to find the remaining edges.
        """
        initial_roots = store(
            connected_components(store(self._links_to_anchors().drop("jaccard")))
        )
        edges = self._links_across(_with_root(self._records, initial_roots))
        root_pairs = _with_root(
            _with_root(edges, initial_roots).selectExpr(
                "root AS one", "parent AS node"
            ),
            initial_roots,
        )
        root_edges = store(
            root_pairs.selectExpr(
                "greatest(one, root) AS node", "least(one, root) AS parent"
            ).distinct()
        )
        assignments = _with_root(self._members, initial_roots).selectExpr(
            "row", "size", "root AS node"
        )
        assignments = store(_with_root(assignments, connected_components(root_edges)))
        min_keys = F.min(struct(col("row")[self._keys[0]].isNull(), "row"))["row"]
        representatives = assignments.groupBy("root").agg(min_keys.alias("first"))
        return skew_safe_join(assignments, representatives, ["root"]).selectExpr(
            "row.*", "size AS n_shingles", "first"
        )

    def _links_to_anchors(self) -> DataFrame:
        """Return verified edges between each set and the anchors of its prefix shingles.

        Per shingle and size band, the anchor is the set with the most shingles at or after it in frequency order.
        """
        postings = _build_postings(self._records)
        band = floor(log(_ANCHOR_BAND, "one.size")).alias("band")
        anchor_expr = expr(
            "max(struct(one.size - one.position, -one.size, one AS other)).other AS other"
        )
        anchors = postings.groupBy("shingle", band).agg(anchor_expr).drop("band")
        return self._verified(
            postings.join(anchors, "shingle").filter("one.node != other.node")
        )

    def _links_across(self, records: DataFrame) -> DataFrame:
        """Return all verified edges between records with different ``root`` values.

        Records in a shingle's largest group are indexed but not used as probes, so they are never joined to each other.
        """
        postings = _build_postings(records, "root")
        groups = postings.groupBy("shingle", "root").agg(
            count("*").alias("n"), F.min("one.size").alias("smallest")
        )
        shingle_stats = groups.groupBy("shingle").agg(
            count("*").alias("groups"),
            max_by("root", "n").alias("largest"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("n") / SLICE_POSTINGS).alias("slices"),
        )
        in_prefix = _within_prefix(
            "one", self._overlap("one.size", "smallest"), col("one.matches")
        )
        candidates = store(
            skew_safe_join(
                postings, shingle_stats.filter("groups > 1"), ["shingle"], "inner"
            ).filter(in_prefix)
        )
        index = candidates.selectExpr(
            "shingle",
            "pmod(xxhash64(one.node), slices) AS slice",
            "one AS other",
            "root AS home",
        )
        probes = candidates.filter("root != largest").withColumn(
            "slice", expr("explode(sequence(0, slices - 1))")
        )
        return self._verified(
            probes.join(index, ["shingle", "slice"]).filter(
                "home = largest OR home < root"
            )
        )

    def _verified(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the set pairs that meet the threshold, given postings ``one`` and ``other`` joined on a shingle."""
        min_overlap = self._overlap("one.size", "other.size")
        min_matches = least("one.matches", "other.matches")
        hamming_distance = " + ".join(
            f"bit_count(one.bits{word} ^ other.bits{word})"
            for word in range(_BITMAP_WORDS)
        )
        hits = posting_pairs.filter(
            (min_overlap <= least("one.size", "other.size"))
            & _within_prefix("one", min_overlap, min_matches)
            & _within_prefix("other", min_overlap, min_matches)
            & (
                expr(
                    f"one.size - one.own + other.size - other.own - ({hamming_distance})"
                )
                >= 2 * min_overlap
            )
        )
        pair = greatest("one.node", "other.node").alias("node"), least(
            "one.node", "other.node"
        ).alias("parent")
        flagged_pairs = hits.groupBy(*pair).agg(
            (count("*") >= F.min(min_matches)).alias("enough")
        )
        candidates = store(flagged_pairs.filter("enough").drop("enough"))

        sets = self._records.selectExpr(
            "node", "size", "concat(prefix, rest) AS shingles"
        )
        joined = skew_safe_join(candidates, sets, ["node"], "inner")
        joined = skew_safe_join(
            joined,
            sets.toDF("parent", "parent_size", "parent_shingles"),
            ["parent"],
            "inner",
        )
        overlap = F.size(array_intersect("shingles", "parent_shingles"))
        jaccard = (overlap / (col("size") + col("parent_size") - overlap)).alias(
            "jaccard"
        )
        return joined.filter(overlap >= self._overlap("size", "parent_size")).select(
            "node", "parent", jaccard
        )

    def _overlap(self, size: str, other_size: str) -> Column:
        """Return the minimum overlap for sets of these sizes to match. Integer arithmetic keeps ties exact."""
        numerator = self._threshold.numerator
        denominator = self._threshold.numerator + self._threshold.denominator
        return expr(
            f"({numerator} * ({size} + {other_size}) + {denominator - 1}) DIV {denominator}"
        )


def choose_required_matches(frequencies: np.ndarray, basic_prefix: int) -> int:
    """Choose the cheapest number of prefix matches to require, given a set's shingle frequencies in ascending order.

    Each additional match extends the prefix by one shingle, which joins with every other set containing it. In return,
    each candidate needs more joined rows to qualify, leaving fewer candidates to verify.
    """
    join_sizes = np.cumsum(frequencies[: basic_prefix + MAX_MATCHES - 1] - 1)[
        basic_prefix - 1 :
    ]
    candidate_counts = join_sizes / np.arange(1, len(join_sizes) + 1)
    return (
        int(np.argmin(join_sizes + candidate_counts * len(frequencies) * _VERIFY_COST))
        + 1
    )


def _shingle_sets(width: int, block: Block) -> RaggedArray:
    shingles = ngrams(block.words, width, short_as_one=True)
    return sorted_sets(
        RaggedArray(shingles.values >> (64 - KEY_BITS), shingles.offsets)
    )


def _count_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_shingle_sets(width, block).values, return_counts=True)


def _describe_sets(
    width: int, threshold: Fraction, block: Block, totals: list[np.ndarray]
) -> dict:
    """Compute the size of each shingle set, plus a digest if it could match another set.

    Only the first set with each digest in the block gets a full record.
    """
    sets = _shingle_sets(width, block)
    frequencies = totals[0][np.unique(sets.values, return_inverse=True)[1]]
    sizes = sets.sizes
    n_unshared = sets.sums(frequencies == 1)
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    records, seen = [{} for _ in sizes], set()
    for index in np.flatnonzero(n_unshared < np.minimum(prefix_lengths, sizes)):
        shingles = sets.values[sets.span(index)].view(np.int64)
        digest = records[index]["digest"] = xxhash.xxh3_128_digest(shingles)
        if digest not in seen:
            seen.add(digest)
            records[index] |= _build_record(
                shingles,
                frequencies[sets.span(index)],
                n_unshared[index],
                prefix_lengths[index],
            )
    columns = {
        name: pa.array([record.get(name) for record in records], types[1])
        for name, types in _RECORD_FIELDS.items()
    }
    return {"size": sizes, **columns}


def _build_record(
    shingles: np.ndarray, frequencies: np.ndarray, own: int, basic_prefix: int
) -> dict:
    """Build a set's join record, splitting its shingles by frequency into ``prefix`` and ``rest``.

    ``own`` is the number of shingles unique to this set. They sort first, and only their count is stored.
    """
    order = np.argsort(frequencies, kind="stable")
    matches = choose_required_matches(frequencies[order], basic_prefix)
    _, prefix, suffix = np.split(shingles[order], [own, basic_prefix + matches - 1])
    n_bits = 64 * _BITMAP_WORDS
    bitmap = np.packbits(
        np.bincount(shingles[frequencies > 1] % n_bits, minlength=n_bits) % 2
    ).view(np.int64)
    return {
        "matches": matches,
        "own": own,
        "prefix": prefix,
        "rest": suffix,
        "bitmap": bitmap,
    }


def _build_postings(records: DataFrame, *columns: str) -> DataFrame:
    """Explode records into one posting per prefix ``shingle``, with the set's filter metadata in the ``one`` struct."""
    bitmap_fields = ", ".join(
        f"bitmap[{word}] AS bits{word}" for word in range(_BITMAP_WORDS)
    )
    posting = f"struct(node, size, own, matches, own + place AS position, {bitmap_fields}) AS one"
    return records.selectExpr("*", "posexplode(prefix) AS (place, shingle)").selectExpr(
        "shingle", posting, *columns
    )


def _within_prefix(posting: str, min_overlap: Column, matches: Column) -> Column:
    return col(f"{posting}.position") < col(f"{posting}.size") - min_overlap + matches


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    return skew_safe_join(rows, roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
