"""Exact Jaccard similarity join on word shingles, using prefix trees over globally ordered sets."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    build_list_array,
    concat_ranges,
    find_group_offsets,
)
from quayside.llm.batches import map_groups
from quayside.llm.counting import (
    BLOCK_BYTES,
    TextBlockStore,
    KeyCounts,
    GlobalCountLookup,
    count_keys,
    lookup_global_counts,
)
from quayside.llm.prefix_tree import PrefixTree
from quayside.llm.words import tokenize_whitespace
from quayside.operators.components import connected_components
from quayside.operators.execution import materialize
from quayside.operators.joins import broadcast_if_small, lookup_join

STRIPE_SHINGLES = 1_000_000

_HASH_BITS = 56
_ORDERED_SETS_SCHEMA = """
    doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, prefix ARRAY<BIGINT>,
    tokens BINARY"""
# Fixed weight added to each set's shingle count, so that stripes of tiny sets also stay bounded.
_PER_SET_OVERHEAD = 200
# Number of sets in a group that are compared with each replica of the group's leader.
_STAR_SIZE = 32


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in
    its connected component), ``n_links`` (the number of other documents it matches), ``kept``
    (whether it is first in its component) and ``text_hash``, which disambiguates duplicate IDs.

    Shingles are counted across the corpus, and each set is sorted rarest first. Matching sets must
    share a shingle in their prefixes, so only sets that pass this prefix filter are grouped and
    joined with a prefix tree. Identical sets are deduplicated first, and large groups are joined in
    tiles that pair two stripes of ``stripe_shingles`` shingles. Each tile emits link counts and a
    spanning forest instead of pairs.

    Counting a cluster's links requires comparing all its pairs. If ``count_links`` is false,
    ``n_links`` is omitted: a large group is first joined against its leader only, and two sets that
    both match the leader are not compared. The components are the same, and a dense cluster takes
    linear time.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``n_words``
    words has one shingle; a text that is null or has no words has no shingles and no links. Each
    row is a separate document, so duplicate rows match each other. Null IDs sort last. Other
    columns are ignored, texts are never truncated, and empty input yields empty output.
    """
    joined_df = _run_similarity_join(
        docs, n_words, threshold, count_links, block_bytes, stripe_shingles
    )
    return joined_df if count_links else joined_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each ``jaccard_join`` component unchanged.

    Linked rows with the same ``doc_id`` and ``text`` are reduced to one. All rows without words
    are kept.
    """
    key = F.struct("doc_id", "text_hash").alias("key")
    matched_df = _run_similarity_join(
        docs, n_words, threshold, count_links=False
    ).filter("n_links > 0")
    duplicates_df = materialize(
        matched_df.groupBy(key, "kept").count().filter("NOT kept OR count > 1")
    )
    keyed_df = docs.select(
        F.struct(*_document_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("key")), "key", "left_anti"
    )
    repeated_keys = duplicates_df.filter("kept").select("key")
    if not repeated_keys.isEmpty():
        exact_duplicates_df = keyed_df.join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        )
        deduped_df = deduped_df.unionByName(exact_duplicates_df.dropDuplicates(["key"]))
    return deduped_df.select("row.*")


def _run_similarity_join(
    docs: DataFrame,
    n_words: int,
    threshold: float,
    count_links: bool,
    block_bytes: int = BLOCK_BYTES,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Run the join. Without ``count_links``, ``n_links`` only indicates whether any links exist."""
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be positive, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(*_document_key_columns(), F.col("text").cast("binary"))
    ordered_sets = materialize(
        _build_ordered_sets(TextBlockStore(texts, block_bytes), n_words, ratio)
    )
    candidates = ordered_sets.filter("digest IS NOT NULL")
    unique_sets = candidates.groupBy("digest", "n_shingles", "prefix").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first"),
    )
    unique_sets = materialize(
        unique_sets.withColumn("node", F.monotonically_increasing_id())
    )
    members = _members(unique_sets)
    if count_links:
        unstarred_df = members.withColumn("starred", F.lit(False))
        forest = _build_spanning_forest(
            _build_tiles(unstarred_df, candidates, stripe_shingles), ratio
        )
    else:
        star_forest = materialize(
            _build_spanning_forest(
                _build_star_tiles(members, candidates), ratio, own_pairs_only=False
            )
        )
        leader_matches = star_forest.select(
            "leader", "node", F.lit(True).alias("starred")
        ).distinct()
        flagged_df = members.join(leader_matches, ["leader", "node"], "left").fillna(
            {"starred": False}
        )
        forest = star_forest.union(
            _build_spanning_forest(
                _build_tiles(flagged_df, candidates, stripe_shingles), ratio
            )
        )
    labelled_df = lookup_join(
        candidates, _assign_components(unique_sets, materialize(forest)), ["digest"]
    )
    singletons = ordered_sets.filter("digest IS NULL")
    return labelled_df.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(first.doc_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
        "first IS NULL OR first.doc_id <=> doc_id AND first.text_hash = text_hash AS kept",
        "text_hash",
    )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their text indices."""
    words = tokenize_whitespace(texts)
    starts, hashes = words.ngrams(n_words)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < n_words))
    hashes = np.concatenate(
        [hashes, words.sequence_hashes(short_indices)]
    ) >> np.uint64(64 - _HASH_BITS)
    text_indices = np.concatenate([words.owners()[starts], short_indices]).astype(
        np.min_scalar_type(len(texts))
    )
    order = np.argsort(hashes)
    order = order[np.argsort(text_indices[order], kind="stable")]
    unique_indices = order[find_group_offsets(text_indices[order], hashes[order])[:-1]]
    return hashes[unique_indices], text_indices[unique_indices]


def _build_ordered_sets(
    blocks: TextBlockStore, n_words: int, threshold: Fraction
) -> DataFrame:
    """Build each document's globally ordered ``tokens``, excluding those unique to the document.

    A token holds the bit length of a shingle's document frequency in its high bits and the hash in
    its low bits. Any matching set contains a ``prefix`` token; if the prefix is empty, the set's
    ``digest`` is null.
    """
    # Counting by leading bits may overcount, which changes the order but keeps it consistent.
    dropped_bits = np.uint64(max(_HASH_BITS - blocks.n_bytes.bit_length() - 4, 0))

    def count_shingles(batch: pa.RecordBatch) -> KeyCounts:
        return count_keys(_hash_shingles(batch["text"], n_words)[0] >> dropped_bits)

    def build_sets(
        _: int, batch: pa.RecordBatch, count_lookup: GlobalCountLookup
    ) -> pa.Table:
        hashes, text_indices = _hash_shingles(batch["text"], n_words)
        freq_buckets = np.frexp(
            lookup_global_counts(hashes >> dropped_bits, count_lookup)
        )[1].astype(np.uint8)
        tokens = freq_buckets.astype(np.int64) << _HASH_BITS | hashes.view(np.int64)
        tokens = tokens[np.lexsort((freq_buckets, text_indices))]
        sizes = np.bincount(text_indices, minlength=len(batch))
        n_exclusive = np.bincount(text_indices[freq_buckets == 1], minlength=len(batch))
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        n_prefix = np.clip(max_unmatched + 1 - n_exclusive, 0, sizes)
        n_shared = np.where(n_prefix > 0, sizes - n_exclusive, 0)
        starts = sizes_to_offsets(sizes)[:-1]
        shared_starts = starts + n_exclusive
        digests = [
            (
                xxhash.xxh3_128_digest(tokens[start : start + size])
                if prefix_length
                else None
            )
            for start, size, prefix_length in zip(
                starts.tolist(), sizes.tolist(), n_prefix.tolist()
            )
        ]
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": build_list_array(
                    tokens[concat_ranges(shared_starts, n_prefix)],
                    sizes_to_offsets(n_prefix),
                ),
                "tokens": build_binary_array(
                    tokens[concat_ranges(shared_starts, n_shared)],
                    sizes_to_offsets(n_shared),
                ),
            }
        )

    return blocks.map_with_totals(count_shingles, build_sets, _ORDERED_SETS_SCHEMA)


def _members(unique_sets: DataFrame) -> DataFrame:
    """Group the sets that share a prefix token.

    Near-duplicates share many tokens, so all tokens with the same minimum node (the ``leader``)
    form one group, and a set is shuffled to each group only once. ``leads`` holds the set's prefix
    tokens that belong to that group.
    """
    postings = unique_sets.select(
        "node", "n_shingles", F.explode("prefix").alias("token")
    )
    token_leaders = postings.groupBy("token").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_postings = lookup_join(
        postings, token_leaders.filter("n > 1"), ["token"], "inner"
    )
    members = shared_postings.groupBy("node", "n_shingles", "leader")
    members = members.agg(F.collect_list("token").alias("leads"))
    return materialize(
        members.join(unique_sets.select("node", "digest", "n_copies"), "node")
    )


def _with_tokens(members: DataFrame, candidates: DataFrame) -> DataFrame:
    return members.join(
        candidates.select("digest", "tokens").dropDuplicates(["digest"]), "digest"
    )


def _build_star_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build tiles that each pair a few sets of a large group with its leader (stripe -1)."""
    stripe_counts = members.groupBy("leader").agg(
        F.ceil(F.count("*") / _STAR_SIZE).alias("n_stripes")
    )
    large_groups = materialize(
        lookup_join(members, stripe_counts.filter("n_stripes > 1"), ["leader"], "inner")
    )
    group_candidates = candidates.join(
        broadcast_if_small(large_groups.select("digest")), "digest", "left_semi"
    )
    stripes_expr = "if(node = leader, sequence(0, n_stripes - 1), array(pmod(xxhash64(node), n_stripes)))"
    tiles = _with_tokens(large_groups, group_candidates).withColumn(
        "low", F.explode(F.expr(stripes_expr))
    )
    return tiles.selectExpr("*", "-1L AS high", "if(node = leader, -1L, low) AS stripe")


def _build_tiles(
    members: DataFrame, candidates: DataFrame, stripe_shingles: int
) -> DataFrame:
    """Hash-partition each group into stripes and pair them, unless both are ``starred``."""

    def count_stripes(condition: Column) -> Column:
        weight = F.sum(
            F.when(condition, F.col("n_shingles") + _PER_SET_OVERHEAD).otherwise(0)
        )
        return F.least(F.ceil(weight / stripe_shingles), F.count_if(condition))

    stripe_counts = members.groupBy("leader").agg(
        count_stripes(~F.col("starred")).alias("n_open"),
        count_stripes(F.col("starred")).alias("n_starred"),
    )
    members_with_counts = lookup_join(
        members, stripe_counts.filter("n_open > 0"), ["leader"], "inner"
    )
    tiles = _with_tokens(members_with_counts, candidates).selectExpr(
        "*",
        "if(starred, n_open, 0) + pmod(xxhash64(node), if(starred, n_starred, n_open)) AS stripe",
        "explode(sequence(0, n_open + if(starred, 0, n_starred) - 1)) AS partner",
    )
    tile_key_cols = {
        "low": F.least("stripe", "partner"),
        "high": F.greatest("stripe", "partner"),
    }
    return tiles.withColumns(tile_key_cols)


def _build_spanning_forest(
    tiles: DataFrame, threshold: Fraction, own_pairs_only: bool = True
) -> DataFrame:
    """Build a spanning forest of the matches in each tile, with link counts.

    With ``own_pairs_only``, a pair that appears in several groups is counted only in the group
    containing its first common token.
    """
    return map_groups(
        tiles,
        ["leader", "low", "high"],
        lambda batch, tile_offsets: _join_tiles(
            batch, tile_offsets, threshold, own_pairs_only
        ),
        "leader BIGINT, node BIGINT, root BIGINT, n_links BIGINT",
    )


def _join_tiles(
    batch: pa.RecordBatch,
    tile_offsets: np.ndarray,
    threshold: Fraction,
    own_pairs_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and minimum reachable node for each set with matches in a tile.

    Link counts include duplicate copies of the matching sets.
    """
    nodes, sizes, n_copies = (
        batch[name].to_numpy() for name in ("node", "n_shingles", "n_copies")
    )
    stripes, lows, highs = (
        batch[name].to_numpy() for name in ("stripe", "low", "high")
    )
    data, offsets = get_bytes_and_offsets(batch["tokens"])
    tokens = data.view(np.int64)
    offsets = offsets // 8
    n_links = np.zeros_like(nodes)
    roots = nodes.copy()
    for start, stop in pairwise(tile_offsets.tolist()):
        build_rows = start + np.flatnonzero(stripes[start:stop] == lows[start])
        probe_rows = start + np.flatnonzero(stripes[start:stop] == highs[start])
        if not (len(build_rows) and len(probe_rows)):
            continue
        unique_tokens, token_ids = np.unique(
            tokens[offsets[start] : offsets[stop]], return_inverse=True
        )
        sets = dict(
            enumerate(
                np.split(token_ids, offsets[start + 1 : stop] - offsets[start]), start
            )
        )
        first_token_mask = np.full(len(unique_tokens), not own_pairs_only)
        first_token_mask[
            np.searchsorted(
                unique_tokens, batch["leads"][start:stop].flatten().to_numpy()
            )
        ] = True
        tree = PrefixTree([sets[row] for row in build_rows], sizes[build_rows])
        probe_sets = [sets[row] for row in probe_rows]
        is_self_join = lows[start] == highs[start]
        for build_idx, matches in tree.join(
            probe_sets, sizes[probe_rows], threshold, first_token_mask, is_self_join
        ):
            row, matched_rows = build_rows[build_idx], probe_rows[matches]
            n_links[row] += n_copies[matched_rows].sum()
            n_links[matched_rows] += n_copies[row]
            roots_to_merge = np.append(roots[matched_rows], roots[row])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[start:stop][
                    np.isin(roots[start:stop], roots_to_merge)
                ] = roots_to_merge.min()
    columns = {
        "leader": batch["leader"],
        "node": nodes,
        "root": roots,
        "n_links": n_links,
    }
    yield pa.record_batch(columns).filter(n_links > 0)


def _assign_components(unique_sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` document for each set ``digest``."""
    components = connected_components(forest.selectExpr("node AS a", "root AS b"))
    link_counts = forest.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined_df = unique_sets.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    labelled_df = materialize(
        joined_df.selectExpr(
            "digest",
            "first",
            "nvl(component, node) AS component",
            "nvl(n_links, 0) + n_copies - 1 AS n_links",
        )
    )
    representatives = labelled_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup_join(labelled_df.drop("first"), representatives, ["component"]).drop(
        "component"
    )
