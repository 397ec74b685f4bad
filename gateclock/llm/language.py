"""Label each word with its language using a linear-chain conditional random field (CRF).

Word features are affixes, byte n-grams and lexicon membership. Each document has only one label, so code-switched
training sequences are synthesised by concatenating spans from different languages. The model is fitted on a bounded
sample and has a bounded size; inference is a single pass over the full texts with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from gateclock.llm import chain
from gateclock.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
    sum_by_group,
)
from gateclock.llm.frames import bounded_sample
from gateclock.llm.tasks import map_text_column
from gateclock.llm.words import Words

UNDETERMINED = "und"

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (2, 3)
_LEXICON_MIN_COUNT = 3
_MEAN_STRETCH_WORDS = 16
_STRETCHES_PER_SEQUENCE = 4
_SEQUENCES_PER_STEP = 80
_LEARNING_RATE = 0.3
_SPAN_FIELDS = ("start_byte", "end_byte", "n_words", "lang", "score")


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights and lexicon. `lexicon` holds sorted word hashes and `listed` their per-language membership mask."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listed: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transition_weights: np.ndarray


class _Features:
    """Features of the distinct words in a sequence. `types` maps each position to its distinct word's index."""

    def __init__(self, words: Words, model: LanguageModel):
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.types = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        positions = np.empty(len(hashes), np.int64)
        positions[self.types] = np.arange(len(self.types))
        self._words = words
        self._starts = words.starts[positions]
        self._sizes = (words.ends - words.starts)[positions]
        self.owners, self.spellings = self._spellings()
        entries = np.minimum(
            np.searchsorted(model.lexicon, hashes), len(model.lexicon) - 1
        )
        self.listed = (
            model.listed[entries] & (model.lexicon[entries] == hashes)[:, None]
        ).astype(np.float32)

    def _spellings(self) -> tuple[np.ndarray, np.ndarray]:
        read = self._words.read
        starts = self._starts
        sizes = self._sizes
        feature_groups = []
        for size in _AFFIX_BYTES:
            long_enough = np.flatnonzero(sizes >= size)
            feature_groups.append((long_enough, read(starts[long_enough], size)))
            feature_groups.append(
                (long_enough, read((starts + sizes)[long_enough] - size, size))
            )
        for size in _GRAM_BYTES:
            counts = np.maximum(sizes - size + 1, 0)
            feature_groups.append(
                (
                    sizes_to_segment_ids(counts),
                    read(concat_ranges(starts, counts), size),
                )
            )
        features = [
            mix64(content, seed) >> 64 - _FEATURE_BITS
            for seed, (_, content) in enumerate(feature_groups)
        ]
        return np.concatenate(
            [word_ids for word_ids, _ in feature_groups]
        ), np.concatenate(features).view(np.int64)

    def potentials(self, model: LanguageModel) -> np.ndarray:
        spelling_scores = [
            np.bincount(self.owners, row[self.spellings], len(self.listed))
            for row in model.spelling_weights
        ]
        scores = np.column_stack(spelling_scores) + self.listed @ model.lexicon_weights
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -30)
        return np.exp(scores, dtype=np.float32).take(self.types, axis=0)

    def has_letter(self) -> np.ndarray:
        content = self._words.data[concat_ranges(self._starts, self._sizes)]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self._sizes)),
            pa.py_buffer(content),
        ]
        word_strings = pa.Array.from_buffers(
            pa.large_string(), len(self._sizes), buffers
        )
        return pc.match_substring_regex(word_strings, r"\pL").to_numpy(
            zero_copy_only=False
        )[self.types]


def _init_model(languages: tuple[str, ...], corpora: Words) -> LanguageModel:
    n_langs = len(languages)
    hashes, word_ids = np.unique(corpora.hashes(), return_inverse=True)
    frequencies = np.zeros((len(hashes), n_langs), np.int32)
    np.add.at(frequencies, (word_ids, sizes_to_segment_ids(np.diff(corpora.bounds))), 1)
    weights = (
        np.zeros(shape, np.float32)
        for shape in (
            (n_langs, 2**_FEATURE_BITS),
            (n_langs, n_langs),
            (n_langs, n_langs),
        )
    )
    return LanguageModel(languages, hashes, frequencies >= _LEXICON_MIN_COUNT, *weights)


def _sample_code_switched(
    corpora: Words, rng: np.random.Generator
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Sample sequences of spans from random languages and return their words, labels and sequence start mask."""
    lengths = rng.geometric(
        1 / _MEAN_STRETCH_WORDS, _STRETCHES_PER_SEQUENCE * _SEQUENCES_PER_STEP
    )
    sizes = np.diff(corpora.bounds)
    languages = rng.integers(len(sizes), size=len(lengths))
    labels = np.repeat(languages, lengths)
    indices = (
        corpora.bounds[labels]
        + concat_ranges(rng.integers(sizes[languages]), lengths) % sizes[labels]
    )
    start_mask = run_start_mask(
        sizes_to_segment_ids(lengths) // _STRETCHES_PER_SEQUENCE
    )
    return (
        replace(corpora, starts=corpora.starts[indices], ends=corpora.ends[indices]),
        labels,
        start_mask,
    )


def _gradients(
    model: LanguageModel, words: Words, labels: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the log-likelihood gradient as observed minus expected feature counts."""
    features = _Features(words, model)
    expected, expected_transitions = chain.expectations(
        features.potentials(model), start_mask, np.exp(model.transition_weights)
    )
    observed = np.eye(len(model.languages))[labels]
    non_starts = np.flatnonzero(~start_mask)
    errors = sum_by_group(features.types, observed - expected, len(features.listed))
    spelling_grad = sum_by_group(
        features.spellings, errors[features.owners], 2**_FEATURE_BITS
    ).T
    return (
        spelling_grad,
        features.listed.T @ errors,
        observed[non_starts - 1].T @ observed[non_starts] - expected_transitions,
    )


def fit_language_model(
    docs: DataFrame, sample_bytes: int = 4 * 2**20, steps: int = 60
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling at most `sample_bytes` of whole texts split equally by language.

    Rows with no language or no letters are ignored, and duplicate rows count once. If no rows remain, the model has
    no languages. The result is deterministic regardless of partitioning.
    """
    valid_docs = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample = bounded_sample(valid_docs, col("lang"), octet_length("text"), sample_bytes)
    languages = tuple(sorted({row.lang for row in sample}))
    corpus_texts = [
        "\n".join(row.text for row in sample if row.lang == language).encode()
        for language in languages
    ]
    corpora = Words.of(pa.array(corpus_texts, pa.large_binary()))
    model = _init_model(languages, corpora)
    rng = np.random.default_rng(0)
    weights = model.spelling_weights, model.lexicon_weights, model.transition_weights
    grad_sq_sums = [np.ones_like(w) for w in weights]
    for _ in range(steps if languages else 0):
        for weight, grad_sq_sum, gradient in zip(
            weights,
            grad_sq_sums,
            _gradients(model, *_sample_code_switched(corpora, rng)),
        ):
            grad_sq_sum += gradient**2
            weight += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return model


def _word_probabilities(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, text index and language probabilities of each word that contains a letter."""
    if not model.languages or not len(words.starts):
        return words.starts[:0], words.starts[:0], np.zeros((0, 1))
    features = _Features(words, model)
    text_indices = sizes_to_segment_ids(np.diff(words.bounds))
    probs = chain.marginals(
        features.potentials(model),
        run_start_mask(text_indices),
        np.exp(model.transition_weights),
    )
    word_indices = np.flatnonzero(features.has_letter())
    return word_indices, text_indices[word_indices], probs.take(word_indices, axis=0)


def _decode_labels(model: LanguageModel, labels: np.ndarray) -> pa.Array:
    return pa.array([*model.languages, UNDETERMINED]).take(labels)


def predict_languages(
    texts: pa.LargeBinaryArray, model: LanguageModel
) -> pa.StructArray:
    """Predict each text's dominant language and the expected fraction of its words in that language."""
    _, text_indices, probs = _word_probabilities(Words.of(texts), model)
    lang_counts = sum_by_group(text_indices, probs, len(texts))
    totals = lang_counts.sum(axis=1)
    labels = np.where(totals > 0, lang_counts.argmax(axis=1), len(model.languages))
    scores = lang_counts.max(axis=1) / np.where(totals > 0, totals, 1)
    return pa.StructArray.from_arrays(
        [_decode_labels(model, labels), pa.array(scores.round(4))],
        ["lang_pred", "score"],
    )


def find_language_spans(
    texts: pa.LargeBinaryArray, model: LanguageModel
) -> pa.ListArray:
    """Return each text's spans of consecutive words with the same predicted language."""
    words = Words.of(texts)
    word_indices, text_indices, probs = _word_probabilities(words, model)
    labels = probs.argmax(axis=1)
    span_starts = np.flatnonzero(run_start_mask(text_indices) | run_start_mask(labels))
    span_sizes = np.diff(span_starts, append=len(labels))
    text_offsets = words.origins[text_indices[span_starts]]
    fields = (
        words.starts[word_indices[span_starts]] - text_offsets,
        words.ends[word_indices[span_starts + span_sizes - 1]] - text_offsets,
        span_sizes,
        _decode_labels(model, labels[span_starts]),
        np.add.reduceat(probs.max(axis=1), span_starts, dtype=np.float64) / span_sizes,
    )
    list_offsets = np.searchsorted(
        text_indices[span_starts], np.arange(len(texts) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_column(
        docs,
        lambda texts: predict_languages(texts, broadcast_model.value),
        "lang_pred string, score double",
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the full text's dominant language, and `score`, its expected fraction of words (0 to 1).

    Only words containing a letter count, and ties go to the first language by name. The result is `und` with score 0
    if the text is null or has no letters, or if the model has no languages. Each row is scored on its text alone.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `language_spans`: single-language spans with their zero-based UTF-8 byte offsets and mean probability.

    Texts that `with_language` labels `und` have no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "array<struct<start_byte long, end_byte long, n_words long, lang string, score double>>"
    return docs.withColumn(
        "language_spans",
        map_text_column(
            docs,
            lambda texts: find_language_spans(texts, broadcast_model.value),
            return_type,
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where the fraction of words in one known language exceeds `min_score`. Columns are unchanged."""
    return docs.filter(_prediction_column(docs, model)["score"] > min_score)
