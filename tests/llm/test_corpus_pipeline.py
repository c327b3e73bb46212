"""Test that each pipeline stage filters out exactly the expected documents."""

import corpus_pipeline
from orderlake.llm.queries import read_table
from tests.compare import collect_sorted
from tests.llm.conftest import random_text

QUESTION = random_text(99, 15)


def write_corpus(table, data_dir, documents):
    schema = "doc_id long, text string, lang string, source string"
    table(schema, documents).write.parquet(f"{data_dir}/documents.parquet")
    table("item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_filters_expected_documents(spark, table, tmp_path):
    clean = [
        (doc_id, random_text(doc_id, 200), "xx", f"source{doc_id % 3}")
        for doc_id in range(10)
    ]
    clean += [
        (10, random_text(10, 20_000), None, None),
        (None, random_text(11, 50), "xx", "source0"),
    ]
    unknown_language = [
        (20, None, "xx", "a"),
        (21, "", "xx", "a"),
        (22, "1 2 3", None, "a"),
    ]
    unknown_language += [(23, "これは日本語です", None, "a")]
    duplicates = [
        (30, clean[0][1], "xx", "a"),
        (31, clean[1][1] + " bako", "xx", "a"),
        clean[2],
    ]
    contaminated = [
        (40, f"{random_text(40, 100)} {QUESTION}", "xx", "a"),
        (None, QUESTION, "xx", "a"),
    ]
    write_corpus(table, tmp_path, clean + unknown_language + duplicates + contaminated)

    input_df = df = read_table(spark, str(tmp_path), "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        stage(spark, df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}.parquet")
        df = read_table(spark, str(tmp_path), name)
        assert df.columns == input_df.columns
        assert sorted(map(repr, collect_sorted(df, *df.columns[:4]))) == sorted(
            map(repr, expected)
        ), name
    chunks = pack(spark, df, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == {document[0] for document in clean}
    assert all(chunk.bin_tokens <= 2048 for chunk in chunks)


def test_empty_corpus_returns_no_rows(spark, table, tmp_path):
    write_corpus(table, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
