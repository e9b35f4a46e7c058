import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from roadlens.llm.frames import materialize
from roadlens.operators.rows import create_local_dataframe
from tests.llm.support import (
    make_documents,
    replace_words,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_text(1, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Data directory with a labels table (``doc_id`` < 20 is toxic) and a single-item benchmark table."""
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(60)]
    create_local_dataframe(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    # "gronk" is a made-up placeholder for toxic language.
    rows = [
        (doc_id, random_text(100 + doc_id, 60) + " gronk" * 3 * (doc_id < 20))
        for doc_id in range(60)
    ]
    rows += [
        (60, f"{random_text(2, 60)} gronk gronk"),
        (61, f"{random_text(3, 60)}\nShare this"),
        (62, "Share this!\nFresh"),
    ]
    rows += [
        (63, random_text(3, 60)),
        (64, random_text(4, 50_000)),
        (65, replace_words(random_text(4, 50_000), 20, 1)),
    ]
    rows += [
        (66, f"{random_text(5, 60)} {BENCHMARK_ITEM}"),
        (67, None),
        (68, ""),
        *[(69, random_text(6, 9))] * 2,
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}

    dropped_ids_by_stage = [{*range(20), 60}, {63}, {65, 68, None}, {66}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids -= dropped_ids
        assert (
            name,
            docs_df.dtypes,
            {row.doc_id for row in docs_df.select("doc_id").collect()},
        ) == (name, expected_dtypes, remaining_ids)

    assert docs_df.count() == len(remaining_ids)
    assert tuple(
        docs_df.filter("doc_id = 62").select("text", "n_chars", "toxic").first()
    ) == ("Fresh", 5, "own toxic")
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_documents(spark, docs_df, folder).collect()
    } == remaining_ids


def test_empty_corpus_produces_no_sequences(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_pipeline_retains_clean_documents(spark, sample, corpus, corpus_labels):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample.folder).collect()
    }
    first_occurrence_ids = set(
        {
            row.text: doc_id for doc_id, row in sorted(corpus.items(), reverse=True)
        }.values()
    )
    clean_ids = {
        doc_id
        for doc_id, label in corpus_labels.items()
        if label.quality and not label.toxic
    } & first_occurrence_ids

    assert packed_ids <= first_occurrence_ids
    assert len(clean_ids & packed_ids) > 0.93 * len(clean_ids)
