import hashlib
import math
import zlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from quayside.llm import queries, recipe
from tests.llm.corpus import corpus_table, random_text, with_clashing_columns
from tests.support import with_odd_sample, landed, collect_records, sample_dir, tuples


def read_by_doc_id(data_dir, table_name):
    return {row["doc_id"]: row for row in landed(data_dir, table_name)}


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifier_is_accurate_on_both_held_out_classes(
    spark, query, label, threshold
):
    data_dir = sample_dir("sf0.1")
    labels = read_by_doc_id(data_dir, "labels")
    scored = collect_records(query(spark, data_dir))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= threshold) for row in scored)
    eval_rows = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    confusion = Counter(
        (labels[row["doc_id"]][label], row["predicted"]) for row in eval_rows
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 19 * confusion[0, 1]
    )


def test_identifies_language_of_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    docs = read_by_doc_id(data_dir, "documents")
    eval_rows = [
        row
        for row in collect_records(queries.predicted_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in eval_rows} == {
        n for n in docs if assign_fold(n, 3) == 1
    }
    n_correct = sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in eval_rows
    )
    assert n_correct > 0.98 * len(eval_rows)


@pytest.mark.parametrize("sample", with_odd_sample("sf0.001"))
def test_reported_checksums_and_sizes_match_texts(spark, sample):
    data_dir = sample_dir(sample)
    texts = {n: row["text"] for n, row in read_by_doc_id(data_dir, "documents").items()}
    manifest = tuples(
        queries.shard_manifest(spark, data_dir), "doc_id", "size", "text_crc32"
    )
    assert manifest == [
        (
            (n, 16, 0)
            if text is None
            else (n, len(text.encode()) + 16, zlib.crc32(text.encode()))
        )
        for n, text in sorted(texts.items())
    ]
    for row in collect_records(queries.repeat_removal_report(spark, data_dir)):
        content = (texts[row["doc_id"]] or "").encode()
        is_unchanged = row["kept_sha256"] == hashlib.sha256(content).hexdigest()
        assert row["n_bytes"] == len(content) and is_unchanged == (row["n_spans"] == 0)
        assert 200 * row["n_spans"] <= row["n_removed"] <= len(content)


def test_pipeline_applies_every_stage(spark, out):
    data_dir = sample_dir("sf0.01")
    sharded = corpus_pipeline.run(spark, data_dir, out)
    stages = [spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES]
    assert all(
        stage.columns == corpus_pipeline.DOCUMENT_COLUMNS for stage in stages[:-1]
    )
    filtered, deduplicated, decontaminated, mixed = (
        dict(tuples(stage, "doc_id", "text")) for stage in stages[:-1]
    )
    assert (
        filtered.items() > deduplicated.items() > decontaminated.items() > mixed.items()
    )

    labels = read_by_doc_id(data_dir, "labels")
    assert sum(
        (n in filtered) != row["quality"] for n, row in labels.items()
    ) < 0.01 * len(labels)
    assert len(set(deduplicated.values())) == len(deduplicated)
    benchmark_items = [row["text"] for row in landed(data_dir, "benchmark")]
    assert decontaminated == {
        n: t
        for n, t in deduplicated.items()
        if not any(item in t for item in benchmark_items)
    }
    assert tuples(sharded, "doc_id") == tuples(stages[3], "doc_id")
    shard_sizes = Counter(tuples(sharded, "shard")).values()
    assert len(shard_sizes) == 40 and max(shard_sizes) - min(shard_sizes) <= 1


@pytest.mark.parametrize("n_rows", [0, 7])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, data, n_rows):
    rows = [(1, random_text(50), "en", "a")] * 2 + [
        (None, random_text(60, 1)),
        (2, None),
        (3, ""),
    ]
    rows += [(4, random_text(150_000, 2), None, "b"), (5, random_text(50), "en", "a")]
    docs = with_clashing_columns(corpus_table("documents", rows[:n_rows]))
    docs.write.parquet(f"{data}/documents.parquet")
    for name in ("labels", "benchmark"):
        corpus_table(name, []).write.parquet(f"{data}/{name}.parquet")
    output_ids = {
        doc_id for (doc_id,) in tuples(corpus_pipeline.run(spark, data), "doc_id")
    }
    assert output_ids == ({None, 1, 4} if n_rows else set())


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_quality, [None, 1, 1]),
        (corpus_pipeline.keep_one_of_each, [None, 1, 2, 3]),
        (corpus_pipeline.drop_benchmark_leaks, [1, 1, 2, 3]),
        (corpus_pipeline.mix_to_weights, [None, 1, 1]),
        (corpus_pipeline.assign_shards, [None, 1, 1, 2, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data, stage, kept):
    rows = [(1, random_text(50), "de", "a")] * 2 + [
        (None, random_text(100, 1), None, "b"),
        (2, None),
        (3, ""),
    ]
    corpus_table("labels", []).write.parquet(f"{data}/labels.parquet")
    corpus_table("benchmark", [(1, random_text(30, 1))]).write.parquet(
        f"{data}/benchmark.parquet"
    )
    result = stage(spark, with_clashing_columns(corpus_table("documents", rows)), data)
    assert result.drop("shard", "slot").columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert tuples(result, "doc_id") == list(zip(kept))


def test_interrupted_pipeline_resumes_after_completed_stages(spark, out, monkeypatch):
    def increment_ids(_, docs, __):
        return docs.selectExpr("doc_id + 1 AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", None), ("second", increment_ids)]
    )
    spark.range(1).toDF("doc_id").write.parquet(f"{out}/first")
    Path(out, "second", "_temporary").mkdir(parents=True)
    assert tuples(corpus_pipeline.run(spark, sample_dir("sf0.001"), out)) == [(1,)]


def test_mixture_uses_explicit_domain_and_derives_it_when_null():
    docs = corpus_table(
        "documents", [(n, random_text(50, n), "en", "src10") for n in range(2)]
    )
    mixed = recipe.build_training_mixture(
        docs.selectExpr("*", "if(doc_id = 0, 'code', NULL) AS domain")
    )
    assert set(tuples(mixed, "doc_id", "domain")) == {(0, "code"), (1, "reference")}


def test_training_mixture_meets_token_budget(spark):
    data_dir = sample_dir("sf0.01")
    token_counts = {
        n: len((row["text"] or "").split())
        for n, row in read_by_doc_id(data_dir, "documents").items()
    }
    rows = collect_records(queries.training_mixture(spark, data_dir))
    max_tokens_by_leaf = Counter()
    for row in rows:
        assert row["n_tokens"] == token_counts[row["doc_id"]] and row["epoch"] in (0, 1)
        leaf = row["lang"], row["source"]
        max_tokens_by_leaf[leaf] = max(max_tokens_by_leaf[leaf], row["n_tokens"])
    assert (
        0
        <= sum(row["n_tokens"] for row in rows) - 0.8 * sum(token_counts.values())
        < max_tokens_by_leaf.total()
    )


def test_leak_report_flags_documents_containing_benchmark_items(spark):
    data_dir = sample_dir("sf0.01")
    benchmark_items = [row["text"] for row in landed(data_dir, "benchmark")]
    texts = sorted(
        (n, row["text"] or "")
        for n, row in read_by_doc_id(data_dir, "documents").items()
    )
    expected = [(n, any(item in text for item in benchmark_items)) for n, text in texts]
    assert (
        tuples(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


def test_embeddings_link_only_above_production_similarity_threshold(spark, data):
    angles = [0, math.acos(0.9501), -math.acos(0.9499)]
    vectors = [
        (n, [math.cos(angle), math.sin(angle)]) for n, angle in enumerate(angles)
    ]
    corpus_table("embeddings", vectors).write.parquet(f"{data}/embeddings.parquet")
    actual = tuples(
        queries.embedding_duplicates(spark, data), "n_links", "component_id", "kept"
    )
    assert actual == [(0, 2, True), (1, 0, False), (1, 0, True)]
