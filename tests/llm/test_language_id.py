"""Tests for language identification, using held-out accuracy and a pure-Python reference implementation."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from rentscope.llm.language_id import (
    MAX_LANGUAGES,
    identify_language,
    filter_known_languages,
    train_language_profiles,
)
from rentscope.llm.queries import document_languages
from rentscope.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    documents,
    with_extra_columns,
)
from tests.support import create_df

TRAINING_TEXTS = {
    "de": "Die Wohnung liegt in der Nähe des Bahnhofs und hat eine schöne Küche, die nicht sehr groß ist.",
    "en": "The flat is near the station and has a kitchen that is not very large, with the garden behind it.",
    "ru": "Квартира находится рядом с вокзалом, и в ней есть небольшая кухня.",
}


def make_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", list(rows))


def reference_profile(text, profile_size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        counts.update(
            [
                *word,
                *(
                    f" {word} "[i : i + n]
                    for n in (2, 3)
                    for i in range(len(word) + 3 - n)
                ),
            ]
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def test_held_out_accuracy(spark, sample_tables, sample_documents):
    predictions = collect_by_id(document_languages(spark, sample_tables))
    held_out = [
        row
        for row in sample_documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row.doc_id for row in predictions.values() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert len(predictions) == len(sample_documents) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_tables, tmp_path):
    docs_df = read_corpus_table(spark, tiny_tables, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(document_languages(spark, str(tmp_path))) == collect_by_id(
        document_languages(spark, tiny_tables)
    )


@pytest.mark.parametrize("part_characters", [7, 1_000])
def test_scores_match_reference_out_of_place_distance(
    spark, monkeypatch, part_characters
):
    monkeypatch.setattr("rentscope.llm.language_id._PART_CHARACTERS", part_characters)
    texts = [
        "The garden is near the kitchen.",
        "Eine GROSSE Küche, die schön ist",
        "кухня рядом 42",
    ]
    profiles = train_language_profiles(
        make_labelled_df(spark, TRAINING_TEXTS.items()), profile_size=60
    )
    predictions = collect_by_id(
        identify_language(documents(spark, texts), profiles, document_ngrams=25)
    )
    for doc_id, language in enumerate(["en", "de", "ru"]):
        lang_profile, doc_profile = reference_profile(
            TRAINING_TEXTS[language], 60
        ), reference_profile(texts[doc_id], 25)
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 60
            for rank, ngram in enumerate(doc_profile)
        )
        assert predictions[doc_id][1:] == (
            language,
            pytest.approx(1 - distance / (60 * len(doc_profile))),
        )


def test_handles_edge_case_rows(spark):
    training_rows = [
        *TRAINING_TEXTS.items(),
        ("zz", TRAINING_TEXTS["en"]),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123"),
    ]
    profiles = train_language_profiles(
        with_extra_columns(
            make_labelled_df(spark, training_rows), "ngram", "count", "nth"
        )
    )
    assert profiles.languages == ["de", "en", "ru", "zz"]
    texts = [
        None,
        "",
        "12 ² -- \u0301",
        "中文",
        TRAINING_TEXTS["en"],
        TRAINING_TEXTS["en"] * 50 + TRAINING_TEXTS["de"] * 20_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, TRAINING_TEXTS["ru"])]
    docs_df = with_extra_columns(make_documents_df(spark, rows), "score", "guess")
    predictions = {
        row.doc_id: row for row in identify_language(docs_df, profiles).collect()
    }
    assert [predictions[doc_id].lang_pred for doc_id in (0, 1, 2, 3, 4, 5, None)] == [
        "und",
        "und",
        "und",
        "de",
        "en",
        "de",
        "ru",
    ]
    assert [predictions[doc_id].score for doc_id in range(5)] == [0, 0, 0, 0, 1]

    filtered_df = filter_known_languages(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [4, 5, 4, None]
    assert identify_language(docs_df.limit(0), profiles).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    profiles = train_language_profiles(make_labelled_df(spark, []))
    assert identify_language(documents(spark, ["some words"]), profiles).collect() == [
        (0, "und", 0.0)
    ]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_profiles(
            make_labelled_df(
                spark, [(str(i), "text") for i in range(MAX_LANGUAGES + 1)]
            )
        )


def test_training_ignores_standalone_combining_marks_in_mixed_partition(spark):
    rows = [
        ("a", "plain words"),
        ("a", "\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16} " * 9),
    ]
    baseline_profiles, mixed_profiles = (
        train_language_profiles(
            create_df(spark, "lang string, text string", training_rows).repartition(1)
        )
        for training_rows in (rows[:1] * 50, [rows[0]] * 50 + [rows[1]] * 50)
    )
    assert mixed_profiles.ngrams.tolist() == baseline_profiles.ngrams.tolist()
