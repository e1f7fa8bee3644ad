"""Tests for the corpus pipeline on sample documents with injected edge cases. The injected password is fake."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rentscope.llm.tables import SCHEMAS, read_corpus_table
from rentscope.sources.tables import create_literal_df
from tests.llm.corpora import with_extra_columns
from tests.support import stopped_before_publishing

NO_TEXT, NO_LETTER, OTHER_SCRIPT, COPY, NEAR_COPY, LEAK, SECRET, UNLABELLED = range(
    10_000, 10_008
)


@pytest.fixture(scope="module")
def planted(spark, sample_documents, tmp_path_factory):
    """Return a corpus directory and the texts, keyed by doc_id, that every stage must leave unchanged."""
    docs_by_prefix = {
        row["text"][:8]: row
        for row in sample_documents
        if "token" not in row["text"].lower()
    }
    rows = [row for row in docs_by_prefix.values() if len(row["text"]) > 1_500][:64]
    clean_docs, (contaminated_doc, secret_doc, unlabelled_doc, benchmark_doc) = (
        rows[:60],
        rows[60:],
    )
    question = " ".join(benchmark_doc["text"].split()[20:50])
    edge_cases = {
        NO_TEXT: {},
        NO_LETTER: {"text": "1234 5678 ###", "lang": "en"},
        OTHER_SCRIPT: {"text": "Квартира находится рядом с вокзалом"},
        COPY: clean_docs[0],
        NEAR_COPY: clean_docs[1]
        | {"text": clean_docs[1]["text"].replace(" ", "  ").replace("e", "E")},
        LEAK: contaminated_doc | {"text": f"{contaminated_doc['text']} {question}"},
        SECRET: secret_doc
        | {"text": f"{secret_doc['text']} password = 'made-up-phrase'"},
        UNLABELLED: {"text": unlabelled_doc["text"]},
    }
    tables = {
        "documents": clean_docs
        + [row | {"doc_id": doc_id} for doc_id, row in edge_cases.items()],
        "benchmark": [{"item_id": 1, "text": question}],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table_rows in tables.items():
        create_literal_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir), {row["doc_id"]: row["text"] for row in clean_docs} | {
        UNLABELLED: unlabelled_doc["text"]
    }


def test_stages_handle_injected_cases_and_interrupted_run_resumes(
    spark, planted, tmp_path
):
    corpus_dir, clean_texts = planted
    with stopped_before_publishing("decontamination"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    files_before_resume = sorted((tmp_path / "near_dedup.parquet").iterdir())
    packed_rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    assert sorted((tmp_path / "near_dedup.parquet").iterdir()) == files_before_resume

    language_filtered, deduplicated, decontaminated, masked = (
        {
            row["doc_id"]: row
            for row in pq.read_table(tmp_path / f"{name}.parquet").to_pylist()
        }
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert language_filtered.keys() == clean_texts.keys() | {
        COPY,
        NEAR_COPY,
        LEAK,
        SECRET,
    }
    assert deduplicated.keys() == clean_texts.keys() | {LEAK, SECRET}
    assert (
        decontaminated.keys()
        == masked.keys()
        == {row.doc_id for row in packed_rows}
        == clean_texts.keys() | {SECRET}
    )
    assert {doc_id: masked[doc_id]["text"] for doc_id in clean_texts} == clean_texts
    assert list(masked[SECRET]) == ["doc_id", "text", "lang", "source", "n_chars"]
    assert masked[SECRET]["text"].endswith("'<SECRET>'") and masked[SECRET][
        "n_chars"
    ] == len(masked[SECRET]["text"])


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, planted
):
    corpus_dir, _ = planted
    docs_df = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "lang", lit(None).cast("string")
    )
    dropped_df = docs_df.exceptAll(
        corpus_pipeline.filter_languages(spark, docs_df, corpus_dir)
    )
    assert sorted(row.doc_id for row in dropped_df.collect()) == [NO_TEXT, NO_LETTER]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    corpus_dir, clean_texts = planted
    first_text, second_text = list(clean_texts.values())[:2]
    rows = [
        {},
        {"doc_id": 1, "text": ""},
        *[{"doc_id": 2, "text": first_text, "lang": "a"}] * 2,
    ]
    rows.append({"doc_id": 3, "text": second_text * 300, "lang": "b"})
    docs_df = with_extra_columns(
        create_literal_df(spark, rows, SCHEMAS["documents"]),
        "score",
        "row",
        "fingerprint",
        "length",
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    expected_ids = {"language_id": {2, 3}, "near_dedup": {1, 2, 3}}.get(
        name, {None, 1, 2, 3}
    )
    assert {row.doc_id for row in result_df.collect()} == expected_ids
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
