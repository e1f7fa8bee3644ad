"""Language identification using rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-gram-based text categorization", 1994.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from rentscope.llm.byte_arrays import (
    CharacterClassifier,
    iter_chunks,
    to_code_points,
    iter_texts,
)
from rentscope.llm.tables import prepare_for_udf, limit_arrow_batch_size, sanitize_text
from rentscope.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Limits the size of the model, which is shipped to every task.
MAX_LANGUAGES = 256

# Long texts are processed in chunks of this many characters to limit the memory used by their n-grams.
_PART_CHARACTERS = 2**16

_CODE_POINT_BITS = 21
_LETTER, _MARK = 1, 2


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-gram profiles, one per language.

    ``ranks[i, j]`` is the rank of ``ngrams[i]`` in the profile of ``languages[j]``, or -1 if it is absent.
    ``ngrams`` and ``languages`` are both sorted.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def distances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from a document's ranked n-grams to each language, scaled to [0, 1]."""
        indices = np.minimum(np.searchsorted(self.ngrams, ngrams), len(self.ngrams) - 1)
        ranks = self.ranks[indices]
        in_profile = (ranks >= 0) & (self.ngrams[indices] == ngrams)[:, None]
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(ngrams))[:, None]), self.size
        )
        return np.where(in_profile, rank_diffs, self.size).mean(axis=0) / self.size


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script. Null text gives false."""
    return sanitize_text().rlike(r"\p{L}")


def train_language_profiles(
    labelled_df: DataFrame, profile_size: int = 1_000
) -> LanguageProfiles:
    """Rank the ``profile_size`` most frequent n-grams of each ``lang``, counted over the full ``text`` of every row.

    N-grams are one to three characters of a lowercased word, padded with a space at each end. Ties are broken by code
    point. Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    """
    labelled_df = labelled_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts_df = (
        prepare_for_udf(labelled_df.filter(has_letter()))
        .mapInArrow(
            _count_ngrams_by_language, "lang string, ngram bigint, count bigint"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_n_per_group(
        counts_df, ["lang"], [desc("count"), "ngram"], profile_size
    ).toArrow()
    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["ngram"].to_numpy(), return_inverse=True
    )
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_indices, language_indices] = top_ngrams["nth"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_ngrams: int = 300
) -> DataFrame:
    """Return each row's ``doc_id``, its predicted language as ``lang_pred``, and a ``score`` from 0 to 1.

    N-grams are counted over the full text, and the ``document_ngrams`` most frequent are compared with each profile.
    The score is 1 if their ranks match the profile exactly and 0 if the profile contains none of them. Ties go to the
    language that sorts first by name. Text that is null or has no letters gets ``und`` with score 0, as does all text
    if ``profiles`` is empty. Rows are processed independently, regardless of id.
    """
    prediction = _predict_language(profiles, document_ngrams).alias("guess")
    return (
        prepare_for_udf(docs.select("doc_id", "text"))
        .select("doc_id", prediction)
        .select("doc_id", "guess.*")
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    document_ngrams: int = 300,
) -> DataFrame:
    """Return the rows, unchanged, that ``identify_language`` assigns a language scoring at least ``min_score``."""
    limit_arrow_batch_size(docs.sparkSession)
    prediction = _predict_language(profiles, document_ngrams)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(profiles: LanguageProfiles, document_ngrams: int) -> Column:
    def find_nearest_language(
        text: str, classifier: CharacterClassifier
    ) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, classifier)
        if not (len(ngrams) and profiles.languages):
            return UNDETERMINED, 0.0
        distances = profiles.distances(
            ngrams[np.argsort(-counts, kind="stable")[:document_ngrams]]
        )
        return profiles.languages[distances.argmin()], 1 - distances.min()

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        classifier = CharacterClassifier(_class_of)
        predictions = [
            find_nearest_language(text, classifier) for text in iter_texts(texts)
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return predict_language_udf(sanitize_text())


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    classifier = CharacterClassifier(_class_of)
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()), classifier)
                yield pa.record_batch(
                    [pa.repeat(language, len(ngrams)), ngrams, counts],
                    ["lang", "ngram", "count"],
                )


def _count_ngrams(
    text: str, classifier: CharacterClassifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. Each n-gram's code points are packed into one integer."""
    code_points = to_code_points(f" {text.lower()}  ")
    char_classes = classifier.of_code_points(code_points)
    in_word = (char_classes > 0) & (char_classes == _LETTER).any()
    chunks = (
        slice(start, start + _PART_CHARACTERS + 2)
        for start in range(0, len(code_points) - 2, _PART_CHARACTERS)
    )
    chunk_counts = [
        np.unique(
            _extract_ngrams(code_points[chunk], in_word[chunk]), return_counts=True
        )
        for chunk in chunks
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(code_points: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Return the unigram, the bigram ending at and the trigram centred on each character but the first and last."""
    unigrams = np.where(in_word, code_points, np.int64(ord(" ")))
    bigrams = unigrams[:-2] << _CODE_POINT_BITS | unigrams[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | unigrams[2:]
    centre_in_word = in_word[1:-1]
    return np.concatenate(
        [
            unigrams[1:-1][centre_in_word],
            bigrams[in_word[:-2] | centre_in_word],
            trigrams[centre_in_word],
        ]
    )


def _class_of(character: str) -> int:
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(character)[0], 0)
