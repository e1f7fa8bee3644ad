"""Classifies strings as random or ordinary identifiers by the log-likelihood ratio of two character Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sha1,
    substr,
    translate,
    unhex,
    upper,
    xxhash64,
)

from rentscope.functions.basics import stack_rows
from rentscope.llm.tables import array_literal, sanitize_text
from rentscope.session import ensure_parallelism

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_INDEX = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))

# Interpolation weight of the character bigram probability. The rest goes to the character-class bigram probability,
# so that an identifier made of unseen words still scores as ordinary.
_BIGRAM_WEIGHT = 0.7

# Words that are common in source code identifiers but may be rare in a prose corpus.
_CODE_KEYWORDS = """
    abstract access account adapter address application array async attribute background buffer builder button cache
    callback change check class client column command component config connection container content context controller
    count create current customer data default delete display document download element error event exception execute
    factory field file filter format function get global group handler header helper http image index initialize input
    instance interface item java json key layout length library link list load local manager map maximum message method
    model module name network number object option output package page parse path policy process property provider proxy
    public query queue read request resource response result schema search security server service session set size
    source start state status stream string system table task test thread time type update user util valid value
    version view window worker write
""".split()
_NUM_CODE_SAMPLES = 4_000


@dataclass(frozen=True)
class SecretModel:
    """Per-bigram log ratios of the transition probability in random strings to that in ordinary identifiers."""

    log_ratios: np.ndarray

    def score(self, token: str) -> float:
        """Return the mean log-likelihood ratio of a token of letters, digits and ``+/_-``. Above 0 means random."""
        indices = np.frombuffer(token.encode().translate(_CHAR_TO_INDEX), np.uint8)
        return float(self.log_ratios[indices[:-1], indices[1:]].mean())


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models on the ``sample`` and ``is_random`` columns. Rows with a null in either are ignored.

    Only bigram counts are collected to the driver, at most 8,712 rows. With no samples, every score is 0.
    """
    bigrams = regexp_extract_all("sample", lit(f"(?=([{_ALPHABET}]{{2}}))"), 1)
    labelled = samples.filter(col("is_random").isNotNull()).select(
        "is_random", explode(bigrams).alias("pair")
    )
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, (first, second), count in (
        labelled.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), _ALPHABET.index(first), _ALPHABET.index(second)] = count
    return SecretModel(
        np.log(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        )
    )


def generate_training_samples(
    docs: DataFrame, sample_documents: int = 200
) -> DataFrame:
    """Generate synthetic training rows for a corpus without labelled secrets.

    Adjacent word pairs from about ``sample_documents`` documents, and pairs of common code keywords, are formatted as
    identifiers in common naming styles. Their digests, in common key encodings, serve as the random strings.
    """
    sampling_interval = max(docs.count() // sample_documents, 1)
    sampled = ensure_parallelism(
        docs.select("doc_id", "text").filter(
            pmod(xxhash64("doc_id"), lit(sampling_interval)) == 0
        )
    )
    word_pairs = regexp_extract_all(
        lower(sanitize_text()), lit(r"(?<!\S)[a-z]+ [a-z]+(?!\S)"), 0
    )
    corpus_pairs = sampled.select(explode(word_pairs).alias("words"))

    vocabulary = array_literal(_CODE_KEYWORDS, "array<string>")
    sampled_keywords = (
        get(vocabulary, pmod(F.hash("id", lit(salt)), lit(len(_CODE_KEYWORDS))))
        for salt in range(2)
    )
    keyword_pairs = docs.sparkSession.range(_NUM_CODE_SAMPLES, numPartitions=1).select(
        concat_ws(" ", *sampled_keywords)
    )

    words = col("words")
    labelled_rows = [
        {"sample": _generate_identifier(words), "is_random": False},
        {"sample": _generate_random_string(words), "is_random": True},
    ]
    return corpus_pairs.union(keyword_pairs).select(stack_rows(labelled_rows))


def _generate_identifier(words: Column) -> Column:
    def join_words(text: Column, separator: str) -> Column:
        return replace(text, lit(" "), lit(separator))

    digits = crc32(words.cast("binary")).cast("string")
    pascal_case = join_words(initcap(words), "")
    return _choose_by_hash(
        words,
        pascal_case,
        concat(left(words, lit(1)), substr(pascal_case, lit(2))),
        join_words(words, "_"),
        join_words(upper(words), "_"),
        concat_ws(
            "/", join_words(words, "-"), right(digits, lit(4)), join_words(words, "/")
        ),
        concat_ws("-", concat(join_words(words, ""), right(digits, lit(1))), digits),
    )


def _generate_random_string(words: Column) -> Column:
    digest = sha1(words)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    return _choose_by_hash(
        words,
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    )


def _choose_by_hash(seed: Column, *choices: Column) -> Column:
    return elt(pmod(F.hash(seed), lit(len(choices))) + 1, *choices)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed character transition matrix, interpolating bigram and character-class probabilities."""
    class_sizes = np.array([len(char_class) for char_class in _CHAR_CLASSES])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    bigram_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return _BIGRAM_WEIGHT * bigram_probs + (1 - _BIGRAM_WEIGHT) * class_probs
