"""Toxicity scoring with a subsequence string kernel SVM trained on labelled sentences.

A window of ``SPAN_LETTERS`` letters, not counting spaces and punctuation, slides over each sentence, and the sentence
takes the maximum score of its spans. Every span of a clean sentence must therefore be classified as clean, and at least
one span of a toxic sentence as toxic. The SVM is fitted on the Nystroem features of a few hundred landmark spans, then
refitted with the clean spans it misclassified (hard negative mining).

The labelled texts may be sentences or whole documents. All sentences of a clean text are labelled clean. A sentence of
a toxic text is labelled toxic if it contains a *cue*: a character n-gram that is common in toxic texts and rare in
clean ones. A logistic regression over a text's sentence margins gives the final probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendspark.llm.arrays import (
    distinct,
    mix64,
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    records,
)
from trendspark.llm.labelled import LabelledTexts, sigmoid
from trendspark.llm.string_kernel import KernelSum, Landmarks, LetterSequences
from trendspark.llm.tasks import Columns, annotate, iter_text_batches
from trendspark.llm.words import NON_WHITESPACE, TokenizedTexts

SPAN_LETTERS = 16
CUE_LENGTHS = (4, 5, 6, 8, 10, 13, 16)
# Assumed ratio of a cue's frequency in toxic texts to its frequency in clean texts.
CUE_ODDS = 1000
# Cap on how many times one text counts towards an n-gram's frequency.
MAX_OCCURRENCES_PER_TEXT = 4
# Shorter cues occur inside harmless words by chance, so they are only used in training with their word boundaries.
MIN_LETTERS_INSIDE_WORDS = 7
# Matching sequences of this many letters are treated as duplicate passages and counted once.
DUPLICATE_RUN_LETTERS = 48
# The margin of a span that resembles no landmark, and the margin below which all spans count as equally harmless.
BIAS, HARMLESS = -1.5, -1.0
BATCH_BYTES = 1 << 18

_OCCURRENCE_BITS = (MAX_OCCURRENCES_PER_TEXT * BATCH_BYTES).bit_length()
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "margin": pa.float64()})
_RESULT_SCHEMA = pa.schema(
    {"toxicity": pa.float64(), "toxic_sentences": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    ``cost`` weights the squared hinge loss. Each pass adds the top spans of the highest-scoring clean sentences as
    hard negatives.
    """

    landmarks: int = 512
    cost: float = 0.1
    passes: int = 5
    spans_per_pass: int = 1500
    disguises_per_cue: int = 4
    seed: int = 42


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences, one per string in ``letters``. ``starts`` and ``ends`` are per-text byte offsets."""

    letters: LetterSequences
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Sentences:
        """Split at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace. Sentence length is unbounded."""
        words = TokenizedTexts.of(texts, NON_WHITESPACE)
        data = np.frombuffer(bytearray(words.data), np.uint8)
        line_feeds = np.flatnonzero(data == ord("\n"))
        is_sentence_start = np.append(True, np.isin(data[words.ends - 1], list(b".!?")))
        is_sentence_start[words.starts.searchsorted(line_feeds)] = True
        bounds = np.flatnonzero(is_sentence_start)
        starts = words.starts[bounds[:-1]]
        ends = words.ends[bounds[1:] - 1]
        data[line_feeds], data[ends] = ord(" "), ord("\n")
        lines = data.tobytes().replace(b"\n", b" \n ").decode(errors="replace")
        per_text = np.diff(starts.searchsorted(words.text_starts))
        text_offsets = np.repeat(words.text_starts[:-1], per_text)
        return cls(
            LetterSequences.of_lines(lines),
            starts - text_offsets,
            ends - text_offsets,
            per_text,
        )

    def worst(self, position_scores: np.ndarray) -> np.ndarray:
        """Return the maximum score in each sentence."""
        return np.maximum.reduceat(position_scores, self.letters.bounds[:-1])

    def worst_place(self, position_scores: np.ndarray, sentence_id: int) -> int:
        start, end = self.letters.bounds[sentence_id : sentence_id + 2]
        return start + position_scores[start:end].argmax()

    def worst_by_text(self, sentence_scores: np.ndarray) -> np.ndarray:
        max_scores = np.full(len(self.per_text), -np.inf)
        np.maximum.at(max_scores, get_segment_ids(self.per_text), sentence_scores)
        return max_scores

    def summaries(self, margins: np.ndarray) -> np.ndarray:
        """Build each text's calibration features from its maximum margin, soft toxic sentence count and length."""
        toxic_counts = np.bincount(
            get_segment_ids(self.per_text),
            (margins + 0.5).clip(0, 1),
            len(self.per_text),
        )
        max_margins = self.worst_by_text(margins).clip(HARMLESS, 1)
        return np.stack(
            [
                max_margins,
                np.log1p(toxic_counts),
                np.log1p(self.per_text),
                np.ones(len(max_margins)),
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and calibration coefficients for :meth:`Sentences.summaries`. The landmarks bound its size."""

    machine: KernelSum
    calibration: np.ndarray

    def assess(self, texts: list[bytes]) -> Columns:
        sentences = Sentences.of(texts)
        margins = sentences.worst(_compute_margins(self.machine, sentences))
        toxic_ids = np.flatnonzero(margins > 0)
        spans = records(
            start=sentences.starts[toxic_ids],
            end=sentences.ends[toxic_ids],
            margin=margins[toxic_ids],
        )
        return {
            "toxicity": sigmoid(
                (sentences.summaries(margins) * self.calibration).sum(axis=1)
            ),
            "toxic_sentences": to_list_array(
                spans, toxic_ids.searchsorted(lengths_to_offsets(sentences.per_text))
            ),
        }


def fit_toxicity(sample: LabelledTexts, config: Training = Training()) -> ToxicityModel:
    """Fit a model on texts labelled 1 for toxic. If no cue separates the classes, it always predicts the prior."""
    clean_texts, toxic_texts = (
        list(compress(sample.texts, sample.labels == label)) for label in (0, 1)
    )
    # The SVM overfits its clean training texts, so hold out every third one for calibration.
    toxic_batches, clean_holdout, clean_train = map(
        _build_sentence_batches,
        (toxic_texts, clean_texts[::3], clean_texts[1::3] + clean_texts[2::3]),
    )
    cue_matches = list(_extract_toxic_cues(toxic_batches, clean_holdout + clean_train))
    if not cue_matches:
        return ToxicityModel(
            KernelSum(np.empty(0, np.uint64), np.empty(0)),
            np.array([0, 0, 0, sample.prior_logit]),
        )

    rng = np.random.default_rng(config.seed)
    cues, spans = (Counter(values) for values in zip(*cue_matches))
    toxic_spans, clean_spans = (
        Counter(dict(spans.most_common(config.spans_per_pass))),
        Counter(),
    )
    for cue, frequency in cues.most_common((config.landmarks + 1) // 2):
        toxic_spans[cue] += frequency + 1
        toxic_spans.update(
            {
                variant: frequency / 8
                for variant in _generate_obfuscations(
                    cue, config.disguises_per_cue, rng
                )
            }
        )
    for pass_index in range(config.passes):
        weights = np.array(
            [*toxic_spans.values(), *(-frequency for frequency in clean_spans.values())]
        )
        svm = _fit_svm(
            np.array([*toxic_spans, *clean_spans], object),
            config.cost * weights,
            config.landmarks,
        )
        if pass_index + 1 < config.passes:
            clean_spans |= _find_top_margin_spans(
                svm, clean_train, config.spans_per_pass
            )
    features = np.concatenate(
        [
            batch.summaries(batch.worst(_compute_margins(svm, batch)))
            for batch in clean_holdout + toxic_batches
        ]
    )
    labels = np.repeat([0, 1], [len(features) - len(toxic_texts), len(toxic_texts)])
    return ToxicityModel(svm, _calibrate(features, labels, sample.prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (a probability) and ``toxic_sentences`` (byte spans and margins of positive-margin sentences).

    Scores depend only on the text, and every span is scored the same way regardless of text, sentence or word length.
    Null and empty texts have no sentences and score as harmless. Duplicate rows get identical results, existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    return annotate(docs, model.assess, _RESULT_SCHEMA, portion_bytes=BATCH_BYTES)


def _compute_margins(svm: KernelSum, sentences: Sentences) -> np.ndarray:
    """Compute span margins, rounded because cumulative sums carry floating-point error from neighbouring texts."""
    return svm.slide(sentences.letters, SPAN_LETTERS).round(6) + BIAS


def _build_sentence_batches(texts: list[bytes]) -> list[Sentences]:
    return [
        Sentences.of(batch)
        for _, batch in iter_text_batches(pa.array(texts, pa.binary()), BATCH_BYTES)
    ]


def _extract_toxic_cues(
    toxic: list[Sentences], clean: list[Sentences]
) -> Iterator[tuple[str, str]]:
    """Yield the cue, extended to word boundaries, and its surrounding span for each sentence labelled toxic.

    A cue's score must reach the maximum expected by chance across all n-grams. A text's top cue needs only half that.
    """
    cue_scores = _score_cues(toxic, clean)
    chance_threshold = np.log1p(
        sum(len(batch.letters.codes) for batch in toxic + clean)
    )
    min_threshold = min(
        chance_threshold / 2,
        max((scores.max(initial=0) for scores, _ in cue_scores), default=0),
    )
    for batch, (scores, lengths) in zip(toxic, cue_scores):
        letters = batch.letters
        ends = batch.letters.ends
        max_scores = batch.worst(scores)
        thresholds = batch.worst_by_text(max_scores).clip(
            min_threshold, chance_threshold
        )[get_segment_ids(batch.per_text)]
        for sentence_id in np.flatnonzero(
            (max_scores > 0) & (max_scores >= thresholds)
        ):
            start = batch.worst_place(scores, sentence_id)
            end = start + lengths[start]
            span_start = max(
                letters.bounds[sentence_id], (start + end - SPAN_LETTERS) // 2
            )
            span_end = min(span_start + SPAN_LETTERS, ends[sentence_id])
            breaks = span_start + np.flatnonzero(
                letters.breaks[span_start : span_end + 1]
            )
            start = max(breaks[breaks <= start], default=start)
            end = min(breaks[breaks >= end], default=end)
            yield letters.spell(start, end), letters.spell(span_start, span_end)


def _score_cues(
    toxic: list[Sentences], clean: list[Sentences]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the log-likelihood ratio and length of the best candidate cue at each position of each toxic batch."""
    cue_scores = [
        (
            np.zeros(len(batch.letters.codes), "f"),
            np.zeros(len(batch.letters.codes), np.uint8),
        )
        for batch in toxic
    ]
    batches_by_class = [
        list(zip(batches, _mark_first_occurrences(batches)))
        for batches in (toxic, clean)
    ]
    for length in CUE_LENGTHS:
        occurrences = [
            _collect_ngram_occurrences(batches, length) for batches in batches_by_class
        ]
        if not all(map(len, occurrences)):
            continue
        occurrence_penalty = np.log1p(
            (CUE_ODDS - 1) * len(occurrences[0]) / sum(map(len, occurrences))
        )
        for (batch, mask), (scores, lengths) in zip(batches_by_class[0], cue_scores):
            positions, hashes = _hash_ngrams(batch.letters, mask, length)
            hashes, inverse = np.unique(hashes, return_inverse=True)
            toxic_counts, clean_counts = (
                class_hashes.searchsorted(hashes, "right")
                - class_hashes.searchsorted(hashes)
                for class_hashes in occurrences
            )
            # Break ties between n-grams with equal counts in favour of the longest.
            ratios = (
                (
                    toxic_counts * np.log(CUE_ODDS)
                    - (toxic_counts + clean_counts) * occurrence_penalty
                )
                * (1 + length / 1000)
            )[inverse]
            is_better = ratios > scores[positions]
            scores[positions[is_better]], lengths[positions[is_better]] = (
                ratios[is_better],
                length,
            )
    return cue_scores


def _hash_ngrams(
    letters: LetterSequences, mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of valid n-grams in ``mask``. The low ``_OCCURRENCE_BITS`` hash bits are zero."""
    ((_, hashes),), blank_counts = letters.runs([length]), lengths_to_offsets(
        letters.codes == 0
    )
    positions = np.flatnonzero(
        (blank_counts[length:] == blank_counts[:-length])[: len(hashes)]
        & mask[: len(hashes)]
    )
    return positions, mix64(hashes[positions]).view(np.int64) << _OCCURRENCE_BITS


def _collect_ngram_occurrences(
    batches: list[tuple[Sentences, np.ndarray]], length: int
) -> np.ndarray:
    """Return all n-gram hashes, sorted, with each repeated at most ``MAX_OCCURRENCES_PER_TEXT`` times per text."""
    occurrences = [np.empty(0, np.int64)]
    for batch, mask in batches:
        positions, hashes = _hash_ngrams(batch.letters, mask, length)
        text_ids = get_segment_ids(batch.per_text).repeat(
            np.diff(batch.letters.bounds)
        )[positions]
        occurrences.append(
            distinct(
                hashes
                + MAX_OCCURRENCES_PER_TEXT * text_ids
                + positions % MAX_OCCURRENCES_PER_TEXT
            )
            >> _OCCURRENCE_BITS
            << _OCCURRENCE_BITS
        )
    return np.sort(np.concatenate(occurrences))


def _mark_first_occurrences(batches: list[Sentences]) -> Iterator[np.ndarray]:
    """Yield a mask per batch that excludes duplicates of earlier passages. One n-gram in eight is sampled by hash."""
    seen = np.empty(0, np.uint64)
    for batch in batches:
        ((_, hashes),) = batch.letters.runs([DUPLICATE_RUN_LETTERS])
        sampled = np.flatnonzero(mix64(hashes) % 8 == 0)
        is_duplicate = np.zeros(len(batch.letters.codes), bool)
        previous_count, (seen, first_indices) = len(seen), np.unique(
            np.append(seen, hashes[sampled]), return_index=True
        )
        is_duplicate[
            np.delete(
                sampled, first_indices[first_indices >= previous_count] - previous_count
            )
        ] = True
        duplicate_counts = np.pad(is_duplicate, (DUPLICATE_RUN_LETTERS, 0)).cumsum()
        yield duplicate_counts[DUPLICATE_RUN_LETTERS:] == duplicate_counts[
            :-DUPLICATE_RUN_LETTERS
        ]


def _generate_obfuscations(
    cue: str, count: int, rng: np.random.Generator
) -> Iterator[str]:
    """Yield variants of the cue: with letters spaced out, with spaces removed, and with a space or letter inserted."""
    letters = cue.replace(" ", "")
    yield f" {' '.join(letters)} "
    if len(letters) >= MIN_LETTERS_INSIDE_WORDS:
        yield letters
    for position in rng.integers(2, max(len(cue) - 1, 3), count):
        for inserted in (" ", chr(rng.integers(ord("a"), ord("z") + 1))):
            yield cue[:position] + inserted + cue[position:]


def _find_top_margin_spans(
    svm: KernelSum, batches: list[Sentences], count: int
) -> Counter:
    """Return the ``count`` highest-margin spans, at most one per sentence, and how often each was selected."""
    span_counts, span_margins = Counter(), {}
    for batch in batches:
        margins = _compute_margins(svm, batch)
        ends = batch.letters.ends
        max_margins = batch.worst(margins)
        for sentence_id in _top_positive_indices(max_margins - HARMLESS, count):
            start = batch.worst_place(margins, sentence_id)
            span = batch.letters.spell(
                start, min(start + SPAN_LETTERS, ends[sentence_id])
            )
            span_counts[span], span_margins[span] = (
                span_counts[span] + 1,
                max_margins[sentence_id],
            )
    return Counter(
        {
            span: span_counts[span]
            for span in sorted(span_margins, key=span_margins.get, reverse=True)[:count]
        }
    )


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest positive values."""
    positive = np.flatnonzero(values > 0)
    return positive[np.argsort(-values[positive], kind="stable")[:count]]


def _fit_svm(
    spans: np.ndarray, signed_weights: np.ndarray, landmark_count: int
) -> KernelSum:
    """Fit with the highest-weight toxic spans as landmarks, then add the strongest support vectors and refit."""
    signs = np.sign(signed_weights)
    weights = np.abs(signed_weights)
    importance = signed_weights
    landmark_indices = np.empty(0, np.int64)
    for count in ((landmark_count + 1) // 2, landmark_count):
        landmark_indices = np.append(
            landmark_indices,
            _top_positive_indices(importance, count - len(landmark_indices)),
        )
        landmarks = Landmarks(spans[landmark_indices])
        features = landmarks.embed(spans)
        coefficients = _minimise_hinge_loss(
            features * signs[:, None], 1 - signs * BIAS, weights
        )
        importance = weights * (1 - signs * (features @ coefficients + BIAS))
        importance[landmark_indices] = 0
    return landmarks.fold(coefficients)


def _minimise_hinge_loss(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise ``|w|^2 + sum(weights * max(0, targets - features @ w)^2)``.

    Uses Newton's method in the primal (Chapelle, 2007).
    """
    coefficients, residuals = np.zeros(features.shape[1]), targets
    for _ in range(20):
        support_vectors = features[residuals > 0]
        weighted = support_vectors.T * weights[residuals > 0]
        newton_step = (
            np.linalg.solve(
                weighted @ support_vectors + np.eye(len(coefficients)),
                weighted @ targets[residuals > 0],
            )
            - coefficients
        )
        margin_delta = features @ newton_step
        candidates = [
            (
                coefficients + step_size * newton_step,
                residuals - step_size * margin_delta,
            )
            for step_size in (0, *0.5 ** np.arange(12))
        ]
        losses = [
            w @ w + weights @ np.maximum(slack, 0) ** 2 for w, slack in candidates
        ]
        coefficients, residuals = candidates[np.argmin(losses)]
        if losses[0] - min(losses) <= 1e-3 * losses[0]:
            break
    return coefficients


def _calibrate(features: np.ndarray, labels: np.ndarray, prior: float) -> np.ndarray:
    """Fit a ridge logistic regression with the classes reweighted to match ``prior``."""
    weights = np.where(
        labels == 1, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    ridge = np.diag([0.5, 0.5, 5.0, 0.01])
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            weights * (probabilities - labels)
        ) @ features + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (weights * probabilities * (1 - probabilities)) @ features
            + ridge,
            gradient,
        )
    return coefficients
