from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.llm.sharding import interleave, write_shards
from tests.llm.corpus import corpus_table, with_clashing_columns
from tests.support import tuples

SOURCE_SIZES = {"hot": 700, "warm": 210, "cold": 43, None: 50}


def skewed_documents():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return corpus_table(
        "documents", [(n, f"t{n}", "en", name) for n, name in enumerate(sources)]
    )


def test_shards_preserve_source_proportions_and_have_contiguous_slots():
    assignments = tuples(
        interleave(skewed_documents(), 7), "shard", "slot", "source", "doc_id"
    )
    assert sorted(row[3] for row in assignments) == list(range(1003))
    for shard in range(7):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] in (list(range(143)), list(range(144)))
        for prefix in (shard_rows, shard_rows[:50]):
            source_counts = Counter(row[2] for row in prefix)
            assert all(
                abs(source_counts[name] - n * len(prefix) / 1003) < 2
                for name, n in SOURCE_SIZES.items()
            )


def test_shard_assignments_match_global_sort():
    hash_exprs = (
        "xxhash64(0, doc_id, 1L)",
        "pmod(xxhash64(0, struct(source)), 1048576) / 1048576",
    )
    ranks, sort_keys = Counter(), []
    for _, phase, source, doc_id in tuples(
        skewed_documents().selectExpr(*hash_exprs, "source", "doc_id")
    ):
        ranks[source] += 1
        sort_keys.append(((ranks[source] - phase) / SOURCE_SIZES[source], doc_id))
    shard_sizes, expected = Counter(), []
    for position, (_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * 7 // len(sort_keys)
        expected.append((shard, shard_sizes[shard], doc_id))
        shard_sizes[shard] += 1
    assert (
        tuples(interleave(skewed_documents(), 7), "shard", "slot", "doc_id") == expected
    )


def test_assignments_depend_on_seed_but_not_partitioning_or_extra_columns():
    def get_assignments(docs, seed):
        return tuples(interleave(docs, 5, seed=seed), "doc_id", "shard", "slot")

    baseline = get_assignments(skewed_documents(), 1)
    assert baseline == get_assignments(
        with_clashing_columns(skewed_documents()).repartition(5), 1
    )
    assert baseline != get_assignments(skewed_documents(), 2)


def test_edge_case_rows_get_unique_assignments_and_keep_their_columns():
    rows = [(1, "same")] * 3 + [
        (1, "other"),
        (None, None),
        (None, None),
        (2, "x" * 2_000_000),
    ]
    rows += [(3, None, "en"), (3, "en", None), (4, "")]
    docs = corpus_table("documents", rows).withColumn(
        "tags", F.create_map(F.lit("a"), "doc_id")
    )
    sharded = interleave(docs, 40)
    assert tuples(sharded, "doc_id", "text", "lang") == tuples(
        docs, "doc_id", "text", "lang"
    )
    assignments = tuples(sharded, "slot", "shard")
    assert len(set(assignments)) == 10 and all(
        slot == 0 and 0 <= shard < 40 for slot, shard in assignments
    )
    assert interleave(docs.limit(0), 3).count() == 0


def test_duplicate_rows_are_spread_across_tasks_without_changing_assignments():
    docs = skewed_documents().union(
        corpus_table("documents", [(-1, "again", "en", "hot")] * 600)
    )
    batched = interleave(docs, 7, lot_size=16).withColumn(
        "task", F.spark_partition_id()
    )
    assignments = tuples(batched, "shard", "slot", "doc_id", "text", "task")
    expected = tuples(interleave(docs, 7), "shard", "slot", "doc_id", "text")
    assert [row[:4] for row in assignments] == expected and len(assignments) == 1603
    assert max(Counter(row[4] for row in assignments if row[2] == -1).values()) < 200


def test_shard_files_contain_rows_in_slot_order(out):
    sharded = interleave(skewed_documents(), 3)
    write_shards(sharded, out)
    written = [
        (shard, row["slot"], row["text"])
        for shard in range(3)
        for file in sorted(Path(out, f"shard={shard}").glob("part-*"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert written == tuples(sharded, "shard", "slot", "text")
