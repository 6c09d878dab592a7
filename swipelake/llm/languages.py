"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its byte n-grams, the word itself, and the
languages whose lexicon contains it. Learned transition weights model how likely a text is to stay
in a language or switch to another, and forward-backward combines both into marginal probabilities
per word and language. Training needs only document-level labels: short runs of words are spliced
into synthetic code-switched sequences.

A word is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake.llm import arrays
from swipelake.llm.frames import SAMPLE_FILES, store, text_or_empty
from swipelake.llm.texts import (
    Spans,
    Texts,
    keep_first_bytes,
    rebatch_by_size,
    is_ascii_letter,
    lower_case,
)
from swipelake.llm.training import train_with_parameter_mixing
from swipelake.sources.literals import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (1, 3)
# Size budget per block, measured as bytes of text times the number of languages.
_BLOCK_CELLS = 16 << 20
_SWITCH_RATE = 1 / 12
_SEQUENCE_WORDS = 32
_BATCH_WORDS = 2048
_LEARNING_RATE = 0.15

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of frequent words, each with a code identifying the set of languages that list it."""

    words: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters, with one row of hashed feature weights and transition weights per language."""

    languages: list[str]
    lexicon: Lexicon
    features: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    lexicon_words: int = 1000,
    buckets: int = 1 << 17,
    epochs: int = 3,
) -> LanguageModel:
    """Train a model on the full ``text`` and the ``lang`` label of a sample of the documents.

    At most ``docs_per_language`` distinct texts per language are sampled by hash. Each language's
    lexicon holds its top ``lexicon_words`` words by document frequency. Rows with a null language
    or no letters are ignored. Raises ``ValueError`` if there are more than 256 languages.
    """
    labelled_df = docs.select(text_or_empty(), "lang").filter(
        F.isnotnull("lang") & _has_letter()
    )
    lang_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages.")
    train_df = store(
        _sample_per_language(labelled_df, lang_counts, docs_per_language).coalesce(
            SAMPLE_FILES
        )
    )
    lexicon = _build_lexicon(train_df, lexicon_words)

    def train_shard(
        state: np.ndarray, shard: pa.Table, rng: np.random.Generator
    ) -> None:
        words = _WordFeatures(Texts.of(shard["text"]), lexicon, buckets)
        labels = np.repeat(shard["label"].to_numpy(), words.spans.counts)
        shuffled_indices = _shuffle_word_runs(words.spans, rng)
        for start in range(0, len(shuffled_indices), _BATCH_WORDS):
            batch = shuffled_indices[start : start + _BATCH_WORDS]
            _apply_adagrad_step(state, *words.features_of(batch), labels[batch])

    # Weights and accumulated squared gradients. Each row holds the features, then the transitions.
    state = np.zeros((2, len(lang_counts), buckets + len(lang_counts)), np.float32)
    weights = train_with_parameter_mixing(train_df, state, train_shard, epochs)[0]
    features, transitions = (part.copy() for part in np.hsplit(weights, [buckets]))
    return LanguageModel(
        [lang for lang, _ in lang_counts], lexicon, features, transitions
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row of ``docs``, using its full text.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken by
    name, and ``score`` is that share. ``spans`` holds the runs of same-language words as UTF-8 byte
    offsets. A text that is null or has no letters gets ``und`` with score 0 and no spans, as does
    every text if the model has no languages. Existing columns with those three names are replaced,
    and all others pass through.
    """
    block_bytes = _BLOCK_CELLS // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        blocks = rebatch_by_size([pa.record_batch({"text": texts})], block_bytes)
        return pa.concat_arrays(
            [_predict_languages(Texts.of(block["text"]), model) for block in blocks]
        )

    prediction = predict(
        F.when(_has_letter() & F.lit(bool(model.languages)), text_or_empty()).otherwise(
            ""
        )
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-word label marginals and the expected transition counts.

    ``emissions`` has one row per word, for concatenated sequences of the given ``lengths``. Words
    are packed by position, longest sequence first, so each step is vectorised across sequences.
    """
    positions = arrays.concat_ranges(0, lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    ones = np.ones((len(transitions), 1))
    potentials = np.empty(emissions.shape)
    potentials[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True, initial=-np.inf)
    )

    # ``forward`` covers a word and all preceding words; ``backward`` a word and all following words.
    forward, backward = potentials.copy(), potentials
    bounds = step_offsets.tolist()
    step_pairs = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:])
    ]
    for prev_step, next_step in step_pairs:
        message = forward[prev_step].dot(exp_transitions)
        forward[next_step] *= message / message.dot(ones)
    for prev_step, next_step in reversed(step_pairs):
        message = backward[next_step].dot(exp_transitions.T)
        backward[prev_step] *= message / message.dot(ones)

    forward = forward.take(np.roll(packed_indices, 1), axis=0)
    backward = backward.take(packed_indices, axis=0)
    forward[positions == 0] = 0
    marginals = forward @ exp_transitions
    marginals[positions == 0] = 1
    backward /= (marginals * backward) @ ones
    marginals *= backward
    return marginals, exp_transitions * (forward.T @ backward)


class _WordFeatures:
    """Hashed features for the words in a batch of texts, computed once per distinct word."""

    def __init__(self, texts: Texts, lexicon: Lexicon, buckets: int):
        texts = lower_case(texts)
        self.spans = _find_word_spans(texts)
        hashes = texts.hashes(self.spans)
        first_indices, self.distinct = arrays.group_hashes(hashes)
        starts = self.spans.starts[first_indices]
        lengths = self.spans.lengths[first_indices]
        octets = texts.octets()

        codes = arrays.take_or_default(
            lexicon.codes, arrays.find_indices(hashes[first_indices], lexicon.words), 0
        )
        word_features = [hashes[first_indices], codes]
        for size in _AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, size)
            word_features.append(keep_first_bytes(octets[starts], affix_lengths))
            word_features.append(
                keep_first_bytes(
                    octets[starts + lengths - affix_lengths], affix_lengths
                )
            )
        byte_indices = arrays.concat_ranges(starts, lengths)
        lookahead = octets[byte_indices]
        remaining = np.repeat(starts + lengths, lengths) - byte_indices
        ngram_features = [
            keep_first_bytes(lookahead, np.minimum(remaining, size))
            for size in _NGRAM_BYTES
        ]

        self.offsets = arrays.lengths_to_offsets(
            len(word_features) + len(ngram_features) * lengths
        )
        self.buckets = np.empty(self.offsets[-1], np.int32)
        write_offsets = self.offsets[:-1].copy()
        salts = arrays.mix64(np.arange(len(word_features) + len(ngram_features)))
        for feature_index, (values, salt) in enumerate(
            zip(word_features + ngram_features, salts)
        ):
            is_word_feature = feature_index < len(word_features)
            slots = (
                write_offsets
                if is_word_feature
                else arrays.concat_ranges(write_offsets, lengths)
            )
            self.buckets[slots] = arrays.scale(
                (values ^ salt) * arrays.GOLDEN_GAMMA, buckets
            )
            write_offsets += 1 if is_word_feature else lengths

    def features_of(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature buckets of the given words as a ragged array of values and offsets."""
        starts, stops = (
            self.offsets[self.distinct[word_indices] + shift] for shift in (0, 1)
        )
        counts = stops - starts
        return self.buckets[
            arrays.concat_ranges(starts, counts)
        ], arrays.lengths_to_offsets(counts)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _find_word_spans(texts: Texts) -> Spans:
    return texts.runs(is_ascii_letter(texts.data) | (texts.data >= 0x80))


def _compute_emissions(
    weights: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum each word's feature weights into a (languages, words) matrix of emission scores."""
    sums = [np.add.reduceat(row[buckets], offsets[:-1]) for row in weights]
    return np.array(sums, np.float32).reshape(len(weights), len(offsets) - 1)


def _predict_languages(texts: Texts, model: LanguageModel) -> pa.StructArray:
    words = _WordFeatures(texts, model.lexicon, model.features.shape[1])
    spans = words.spans
    lang_names = pa.array([UNDETERMINED, *model.languages])
    emissions = _compute_emissions(model.features, words.buckets, words.offsets).take(
        words.distinct, axis=1
    )
    marginals, _ = forward_backward(emissions.T, model.transitions, spans.counts)
    shares = (
        arrays.row_sums(marginals, spans.offsets) / np.maximum(spans.counts, 1)[:, None]
    )
    shares = np.pad(shares, [(0, 0), (1, 0)])

    labels = marginals.argmax(axis=1) + 1 if marginals.size else np.zeros(0, np.int64)
    row_ids = arrays.offsets_to_row_ids(spans.offsets)
    run_starts = np.flatnonzero(arrays.changes(labels) | arrays.changes(row_ids))
    run_ends = np.append(run_starts, len(labels))[1:] - 1
    text_offsets = texts.offsets[row_ids[run_starts]]
    runs = {
        "start": pa.array(spans.starts[run_starts] - text_offsets, pa.int32()),
        "end": pa.array(
            spans.starts[run_ends] + spans.lengths[run_ends] - text_offsets, pa.int32()
        ),
        "lang": lang_names.take(labels[run_starts]),
    }
    run_offsets = np.searchsorted(run_starts, spans.offsets)
    prediction = {
        "lang_pred": lang_names.take(shares.argmax(axis=1)),
        "score": np.minimum(shares.max(axis=1), 1),
        "spans": arrays.to_list_array(
            pa.record_batch(runs).to_struct_array(), run_offsets
        ),
    }
    return pa.record_batch(prediction).to_struct_array()


def _sample_per_language(
    labelled_df: DataFrame, lang_counts: list, limit: int
) -> DataFrame:
    """Return ``label`` and ``text`` for the distinct texts with the lowest hashes per language."""
    labels = [
        {"lang": lang, "label": label} for label, (lang, _) in enumerate(lang_counts)
    ]
    labels = create_literal_df(
        labelled_df.sparkSession, labels, "lang string, label int"
    )
    hashed_df = labelled_df.join(F.broadcast(labels), "lang").withColumn(
        "ticket", F.xxhash64("text")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
    ranked_df = hashed_df.select("label", "ticket").distinct().withColumn("place", rank)
    sample_keys_df = F.broadcast(ranked_df.filter(F.col("place") <= limit))
    return (
        hashed_df.join(sample_keys_df, ["label", "ticket"], "left_semi")
        .select("label", "text")
        .distinct()
    )


def _build_lexicon(train_df: DataFrame, words_per_language: int) -> Lexicon:
    def extract_distinct_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, 1 << 20):
            texts = lower_case(Texts.of(block["text"]))
            spans = _find_word_spans(texts)
            hashes = texts.hashes(spans)
            row_ids = arrays.offsets_to_row_ids(spans.offsets)
            first_indices, _ = arrays.group_hashes(arrays.extend(hashes, row_ids))
            labels = block["label"].take(row_ids[first_indices])
            yield pa.record_batch(
                {"label": labels, "word": hashes[first_indices].view(np.int64)}
            )

    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("count"), "word")
    )
    lexicon_table = (
        train_df.mapInArrow(extract_distinct_words, "label int, word long")
        .groupBy("label", "word")
        .count()
        .withColumn("place", rank)
        .filter(F.col("place") <= words_per_language)
        # A word that occurs in only one text would leak that text's label during training.
        .filter(F.col("count") > 1)
        .groupBy("word")
        .agg(F.bit_xor(F.xxhash64("label")).alias("code"))
        .toArrow()
    )
    return Lexicon(
        *(column.to_numpy().view(np.uint64) for column in lexicon_table.columns)
    )


def _shuffle_word_runs(words: Spans, rng: np.random.Generator) -> np.ndarray:
    """Split each text into short runs of words, shuffle the runs, and return the word indices."""
    is_run_start = rng.random(len(words.starts)) < _SWITCH_RATE
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    order = rng.permutation(len(starts))
    return arrays.concat_ranges(
        starts[order], np.diff(starts, append=len(is_run_start))[order]
    )


def _apply_adagrad_step(
    state: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
):
    """Take one AdaGrad step along the log-likelihood gradient (observed minus expected counts)."""
    weights, squared_grads = state
    num_languages = len(weights)
    transition_offset = weights.shape[1] - num_languages
    lengths = np.diff(np.arange(0, len(labels), _SEQUENCE_WORDS), append=len(labels))
    emissions = _compute_emissions(weights, buckets, offsets).T
    marginals, expected = forward_backward(
        emissions, weights[:, transition_offset:], lengths
    )

    first_indices, group_ids = arrays.group_hashes(arrays.mix64(buckets))
    errors = np.eye(num_languages)[labels] - marginals
    word_indices = arrays.offsets_to_row_ids(offsets)
    feature_gradient = np.array(
        [np.bincount(group_ids, column[word_indices]) for column in errors.T]
    )
    observed = np.zeros_like(expected)
    next_indices = np.flatnonzero(np.arange(len(labels)) % _SEQUENCE_WORDS)
    np.add.at(observed, (labels[next_indices - 1], labels[next_indices]), 1)

    active_columns = np.append(
        buckets[first_indices], transition_offset + np.arange(num_languages)
    )
    gradient = np.hstack([feature_gradient, observed - expected])
    squared_grads[:, active_columns] += gradient**2
    weights[:, active_columns] += (
        _LEARNING_RATE * gradient / np.sqrt(1 + squared_grads[:, active_columns])
    )
