import pyarrow as pa
import pytest

import corpus_pipeline
from scoreloom.llm import queries
from scoreloom.llm.__main__ import main
from tests.llm import corpus


def test_each_stage_filters_expected_rows_and_preserves_values(
    spark, odd_corpus_dir, tmp_path
):
    # IDs 0-59 are clean, 60-95 are low quality and 96-98 are exact duplicates. The remaining rows are added below.
    table = corpus.read_table(odd_corpus_dir).slice(0, 99)
    near_duplicate = table["text"][7].as_py() + " kalo"
    extra_docs = corpus.documents(
        [None, "1 2 3", "日本語の文章です " * 5, near_duplicate],
        doc_id=range(99, 103),
        lang=[None] * 4,
    )
    table = pa.concat_tables([table, extra_docs, table.slice(9, 1)])
    for name in ("score", "kept", "row", "n_words"):
        table = table.append_column(name, pa.array(["clash"] * len(table)))
    data_dir = corpus.write_tables(
        tmp_path, documents=table, labels=corpus.read_table(odd_corpus_dir, "labels")
    )

    docs = queries.read_documents(spark, data_dir)
    rows_by_id = {row["doc_id"]: row for row in table.to_pylist()}
    expected_ids_by_stage = [
        [*range(99), 102, 9],
        [*range(60), 96, 97, 98, 102, 9],
        list(range(60)),
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result = stage(spark, docs, data_dir).toArrow()
        assert result.sort_by("doc_id").to_pylist() == [
            rows_by_id[doc_id] for doc_id in sorted(expected_ids)
        ]
        assert result.column_names == table.column_names
        docs = spark.createDataFrame(result)


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = corpus.make_documents_df(spark, ["kalo mitu", None, "1 2"], lang=[None] * 3)
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [0]


def test_pipeline_deduplicates_and_packs_most_high_quality_texts(spark, given_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, given_dir).collect()}
    docs = (
        corpus.read_table(given_dir)
        .join(corpus.read_table(given_dir, "labels"), "doc_id")
        .to_pandas()
    )
    packed_docs = docs[docs.doc_id.isin(packed_ids)]
    assert packed_docs.text.is_unique and (packed_docs.quality == 0).sum() <= 1
    assert (
        docs[(docs.quality == 1) & (docs.n_chars > 200)]
        .text.isin(packed_docs.text)
        .mean()
        >= 0.95
    )


def test_cli_writes_query_output(spark, odd_corpus_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--input",
            odd_corpus_dir,
            "--output",
            f"{tmp_path}/printed.parquet",
        ]
    )
    assert len(corpus.read_table(str(tmp_path), "printed")) == len(
        corpus.read_table(odd_corpus_dir)
    )


@pytest.mark.parametrize(
    "query",
    [*queries.ALL_QUERIES, corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, given_dir, tmp_path, query):
    names = ("documents", "labels", "pages", "embeddings")
    tables = {name: corpus.read_table(given_dir, name).slice(0, 0) for name in names}
    assert query(spark, corpus.write_tables(tmp_path, **tables)).collect() == []
