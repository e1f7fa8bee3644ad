"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import hashlib
import random
import re
import string

import pytest
from rentscope.llm.secret_model import generate_training_samples, train_secret_model
from rentscope.llm.tables import read_corpus_table
from tests.llm.corpora import documents
from tests.support import create_df

HIGH_ENTROPY_KEY = "q7ZpX2vKd9LwRb4TnYc8HsJf"


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_secret_model(
        generate_training_samples(read_corpus_table(spark, sample_tables, "documents"))
    )


def find_known_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(
        spans, key=lambda span: (span[1], ["assign", "access", "hex"].index(span[0]))
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_model_flags_unseen_random_strings(model, alphabet):
    rng = random.Random(1)
    scores = [model.score("".join(rng.choices(alphabet, k=32))) for _ in range(500)]
    assert sum(score >= 0.5 for score in scores) >= 480


@pytest.mark.parametrize(
    "identifier",
    [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS",
        "MAXIMUM_RETRY_BACKOFF_SECONDS",
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "com/articles/2024/how-to-rent-a-flat",
        "usr/local/lib/python3/site-packages",
        "invoice_2024-07-01_000123456789",
        "12345678901234567890123",
    ],
)
def test_model_does_not_flag_unseen_identifiers(model, identifier):
    assert model.score(identifier) < 0.5


def test_model_learns_from_training_labels(spark):
    rows = [("abababab", True), ("cdcdcdcd", False), (None, True), ("abab", None)] * 5
    samples_df = create_df(spark, "sample string, is_random boolean", rows)
    trained_model = train_secret_model(samples_df)
    assert trained_model.score("babab") > 0 > trained_model.score("dcdcd")
    assert train_secret_model(samples_df.limit(0)).score("babab") == 0
