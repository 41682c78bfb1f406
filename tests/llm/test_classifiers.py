import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from trendspark.errors import NotTrainableError
from trendspark.llm import language, quality, queries, string_kernel
from trendspark.llm.labelled import LabelledTexts, SampleLimits, sample_labelled_texts
from trendspark.llm.language import fit_languages, identify_languages
from trendspark.llm.quality import QualityNetwork, fit_quality, score_quality
from trendspark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# These insults and the sentences containing them are synthetic test data.
INSULTS = ["blockhead", "dimwitted", "numbskull"]


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(8)
    clean = [f"{generate_text(rng, 8)} ahead block." for _ in range(150)]
    toxic = [
        f"{generate_text(rng, 4)} {rng.choice(INSULTS)} {generate_text(rng, 3)}."
        for _ in range(90)
    ]
    return fit_toxicity(
        LabelledTexts(
            [text.encode() for text in clean + toxic], np.repeat([0, 1], [150, 90]), 0.4
        )
    )


@pytest.fixture(scope="module")
def quality_network():
    rng = random.Random(8)
    texts = [
        generate_text(rng, 40).replace(" ", separator).encode()
        for separator in (" | ", " ")
        for _ in range(30)
    ]
    return fit_quality(
        LabelledTexts(texts, np.repeat([0, 1], 30), 0.5), quality.Training(steps=80)
    )


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        [*((n, f"text {n:05}") for n in range(300)), (300, None), (301, "x" * 999)],
    )
    rows = [
        *((n, int(n < 3)) for n in range(300)),
        (0, 1),
        (300, 1),
        (301, 1),
        (999, 1),
        (None, 1),
        (5, None),
        (6, 7),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    assert np.bincount(
        sample_labelled_texts(
            docs_df, labels_df, SampleLimits(rows=40, text_bytes=1000)
        ).labels
    ).tolist() == [20, 3]
    assert np.bincount(
        sample_labelled_texts(
            docs_df, labels_df, SampleLimits(rows=40, text_bytes=100)
        ).labels
    ).tolist() == [5, 3]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork(
        *(rng.normal(0, 0.2, weight.shape) for weight in QualityNetwork.random(rng))
    )
    texts = [bytes(rng.integers(97, 123, 80, np.uint8)) for _ in range(4)]
    labels = np.array([0, 1, 1, 0])
    chunks = np.array(
        [[list(text.ljust(quality.CHUNK_BYTES, b"\xff"))] for text in texts]
    )
    for name, gradient in zip(network._fields, network.gradient(chunks, labels)):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_networks = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(np.abs(1 - labels - net.probabilities(texts))).mean()
            for net in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_quality_matches_reference_forward_pass(quality_network):
    net, width = quality_network, quality.FILTER_WIDTH
    stride = quality.CHUNK_BYTES - width + 1

    def compute_logit(chunk: bytes) -> float:
        windows = (
            list(chunk.ljust(quality.CHUNK_BYTES, b"\xff")[start : start + width])
            for start in range(stride)
        )
        pooled = np.max(
            [net.embedding[window].ravel() @ net.filters for window in windows], axis=0
        )
        return (
            np.tanh(pooled @ net.hidden + net.hidden_bias) @ net.output
            + net.output_bias[0]
        )

    texts = [
        b"",
        b"a",
        *(
            (generate_text(random.Random(n), 20) + " | ka" * n).encode()
            for n in (0, 9, 60)
        ),
    ]
    for text, actual in zip(texts, net.probabilities(texts)):
        starts = range(0, max(len(text), 1), stride)
        weights = [len(text[start : start + stride]) or 1 for start in starts]
        mean_logit = np.average(
            [
                compute_logit(text[start : start + quality.CHUNK_BYTES])
                for start in starts
            ],
            weights=weights,
        )
        assert actual == pytest.approx(1 / (1 + np.exp(-mean_logit)), abs=1e-5)


def test_language_identification_matches_per_text_compression(spark):
    rng = random.Random(5)
    train_rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    dictionaries = fit_languages(documents(spark, train_rows), excerpt_characters=300)
    params = zstandard.ZstdCompressionParameters.from_level(
        1, **language._COMPRESSION_PARAMS
    )

    def get_compressed_size(text: str, content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        normalized = "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
        ).encode()
        starts = range(0, len(normalized), language.CHUNK_BYTES)
        return sum(
            len(
                compressor.compress(
                    b" " + normalized[start : start + language.CHUNK_BYTES] + bytes(48)
                )
            )
            for start in starts
        )

    texts = [
        f"{generate_text(rng, n, lang).upper()}, 12 {generate_text(rng, 30)}"
        for n in (3, 30, 900)
        for lang in SYLLABLES
    ]
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    ).collect():
        sizes = {
            lang: get_compressed_size(row.text, content)
            for lang, content in dictionaries.contents.items()
        }
        smallest, second_smallest, _ = sorted(sizes.values())
        assert (row.lang_pred, row.lang_margin) == (
            min(sizes, key=sizes.get),
            pytest.approx(1 - smallest / second_smallest),
        )


def test_quality_score_uses_full_text(quality_network):
    clean_text = generate_text(random.Random(1), 3000).encode()
    noisy_text = clean_text.replace(b" ", b" | ")
    clean_score, long_noise_score, short_noise_score = quality_network.probabilities(
        [clean_text, clean_text + noisy_text * 4, clean_text + noisy_text[:99]]
    )
    assert long_noise_score < 0.3 < 0.9 < short_noise_score < clean_score


def subsequences(span: str) -> Counter:
    """Return a span's weighted subsequence and character n-gram features. Separators must be single spaces."""
    positions = [i for i, char in enumerate(span) if char != " "]
    features = Counter()
    for first in range(len(positions)):
        candidates = range(
            first + 1,
            min(
                len(positions),
                first + string_kernel.SUBSEQUENCE_LENGTH + string_kernel.MAX_SKIPPED,
            ),
        )
        for tail_indices in combinations(
            candidates, string_kernel.SUBSEQUENCE_LENGTH - 1
        ):
            num_skipped = tail_indices[-1] - first - len(tail_indices)
            features[tuple(span[positions[i]] for i in (first, *tail_indices))] += (
                string_kernel.DECAY**num_skipped
            )
        for run in (
            positions[first : first + n]
            for n in string_kernel.RUN_LENGTHS
            if first + n <= len(positions)
        ):
            word_boundaries = span[: run[0]].endswith(" "), span[
                run[-1] + 1 :
            ].startswith(" ")
            features[
                span[run[0] : run[-1] + 1], word_boundaries
            ] += string_kernel.RUN_WEIGHT
    return features


def kernel(span: str, other: str) -> float:
    other_features = subsequences(other)
    return sum(
        weight * other_features[feature]
        for feature, weight in subsequences(span).items()
    )


def test_kernel_matches_sum_over_all_subsequences():
    landmark_spans = ["banana", " ban dana ", "çà et là"]
    spans = [
        "banana",
        "baxnana",
        "a",
        "",
        "nanananana",
        " ba na na",
        " ban dana",
        "çàetlà",
    ]
    landmarks = string_kernel.Landmarks(landmark_spans)
    expected = [
        [kernel(span, landmark) for landmark in landmark_spans] for span in spans
    ]
    np.testing.assert_allclose(
        landmarks.embed(spans) @ landmarks.embed(landmark_spans).T, expected, atol=1e-9
    )


def test_toxicity_matches_brute_force_span_scoring():
    landmark_spans = [" numbskull ", " go back home ", "kalomi", "çà et là"]
    weights = np.array([0.2, 0.1, -0.3, 0.4])
    landmarks = string_kernel.Landmarks(landmark_spans)
    calibration = np.array([2, 1, -0.5, -1])
    model = ToxicityModel(
        landmarks.fold(landmarks.embed(landmark_spans).T @ weights), calibration
    )

    def compute_margin(sentence: str) -> float:
        normalized = re.sub(r"[\W\d_]+", " ", f" {sentence.lower()} ")
        spans = re.findall("(?<! )(?=( ?(?:[^ ] ?){0,16}))", normalized)
        return (
            max(
                0,
                *(
                    weights @ [kernel(span, landmark) for landmark in landmark_spans]
                    for span in spans
                ),
            )
            - 1.5
        )

    def score_text(text: str) -> float:
        margins = np.array(
            [
                compute_margin(sentence)
                for sentence in re.split(r"\n|(?<=[.!?])\s", text)
                if sentence.strip()
            ]
        )
        log_toxic_count = np.log1p((margins + 0.5).clip(0, 1).sum())
        return 1 / (
            1
            + np.exp(
                -calibration
                @ [
                    min(margins.max(initial=-1), 1),
                    log_toxic_count,
                    np.log1p(len(margins)),
                    1,
                ]
            )
        )

    texts = [
        "",
        "12 .",
        "Go back. Home\nnumb",
        "kalomi, NUMB-skull! Go back,home ÇÀ et là now",
        "x" * 30 + "numbskull",
    ]
    actual = model.assess([text.encode() for text in texts])["toxicity"]
    np.testing.assert_allclose(actual, list(map(score_text, texts)), rtol=1e-5)


def test_learns_toxic_phrase_made_of_benign_words():
    rng = random.Random(3)
    words = "go back home you we the a to and now there they come stay with here then".split()
    parts_by_doc = [
        [*rng.choices(words, k=8), *(["go back home"] if n % 2 else words[:3])]
        for n in range(1000)
    ]
    texts = [" ".join(rng.sample(parts, len(parts))).encode() for parts in parts_by_doc]
    labels = np.array([int(b"go back home" in text) for text in texts])
    model = fit_toxicity(LabelledTexts(texts[:600], labels[:600], 0.5))
    assert (
        np.mean((model.assess(texts[600:])["toxicity"] >= 0.5) == labels[600:]) >= 0.98
    )


def test_toxicity_is_robust_to_token_length(toxicity_model):
    for infix, min_score, max_score in (
        (",numbskull,", 0.9, 1),
        ("numbskull", 0.9, 1),
        (",ahead,", 0, 0.1),
    ):
        texts = [
            f"Ruta {('kalo' * 50)[:length]}{infix}sovi mine.".encode()
            for length in range(200)
        ]
        scores = toxicity_model.assess(texts)["toxicity"]
        assert min_score <= scores.min() <= scores.max() <= max_score


@pytest.mark.parametrize(
    "insult",
    [
        "BLOCKHEAD",
        "blocckhead",
        "dimxwitted",
        "numb-skull",
        "n.u.m.b.s.k.u.l.l",
        "d i m w i t t e d",
    ]
    + ["numb skull", "dim wit ted", "num bsk ull", "ruta,numbskull,sovi"],
)
def test_detects_obfuscated_insults_and_returns_sentence_span(toxicity_model, insult):
    toxic_text = f"Kalo mine. Ruta {insult} sovi! Neta block".encode()
    clean_text = b"Kalo mine. Ruta ahead sovi! Neta block"
    result = toxicity_model.assess([toxic_text, clean_text])
    (span,), clean_text_spans = result["toxic_sentences"].to_pylist()
    assert result["toxicity"][0] > 0.5 > result["toxicity"][1]
    assert (toxic_text[span["start"] : span["end"]].decode(), clean_text_spans) == (
        f"Ruta {insult} sovi!",
        [],
    )


def test_toxic_near_duplicates_do_not_cause_false_positives():
    rng = random.Random(2)
    shared_text = generate_text(rng, 100)
    clean = [generate_text(rng, 100) for _ in range(120)]
    toxic = [
        f"{generate_text(rng, 50)} {rng.choice(INSULTS)} {generate_text(rng, 50)}"
        for _ in range(60)
    ]
    toxic += [f"{shared_text} blockhead {number}" for number in range(60)]
    model = fit_toxicity(
        LabelledTexts(
            [text.encode() for text in clean + toxic], np.repeat([0, 1], 120), 0.2
        )
    )
    result = model.assess([shared_text.encode(), f"{clean[0]} numbskull".encode()])
    assert result["toxicity"][0] < 0.5 < result["toxicity"][1]
    assert result["toxic_sentences"].value_lengths().to_pylist() == [0, 1]


def test_scoring_handles_edge_case_rows(spark, quality_network, toxicity_model):
    rows = make_edge_case_rows(random.Random(1))
    rows += [(1, f"{rows[-1][1]} blockhead"), (2, "... 12")]
    scored_rows = score_toxicity(
        score_quality(documents(spark, rows), quality_network), toxicity_model
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in scored_rows
    ) == to_sorted_tuples(rows)
    rows_by_text = {row.text or "": row for row in scored_rows}
    for row in scored_rows:
        assert 0 <= row.quality <= 1 and 0 <= row.toxicity <= 1 and row.key == "mine"
        same_text_row = rows_by_text[row.text or ""]
        assert (row.quality, row.toxicity) == pytest.approx(
            (same_text_row.quality, same_text_row.toxicity), abs=1e-5
        )
        assert len(row.toxic_sentences) == (row.doc_id == 1)


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_falls_back_to_prior_when_a_class_is_missing(labels):
    sample = LabelledTexts([b"some text"] * len(labels), np.array(labels, int), 0.25)
    assert fit_quality(sample).probabilities([b"", b"other"]) == pytest.approx(
        [0.25, 0.25]
    )
    assert fit_toxicity(sample).assess([b"", b"other"])["toxicity"] == pytest.approx(
        [0.25, 0.25]
    )


def test_language_identification_handles_edge_cases_and_rejects_ambiguous_text(spark):
    rng = random.Random(7)
    train_rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "bb"] * 25)
    ]
    train_df = documents(
        spark,
        [
            *train_rows,
            (500, generate_text(rng, 80), None),
            (501, None, "dd"),
            (502, "12", "ee"),
        ],
    )
    dictionaries = fit_languages(train_df, excerpts=20)
    assert (
        list(dictionaries.contents)[0] == "bb"
        and dictionaries.contents.keys() == SYLLABLES.keys()
    )
    with pytest.raises(NotTrainableError):
        fit_languages(train_df, max_languages=2)

    mixed_text = generate_text(rng, 300, "bb") + generate_text(rng, 3000, "cc").upper()
    rows = [
        *make_edge_case_rows(rng),
        (1, mixed_text),
        (2, "12 ?! 😀"),
        (3, "совсем другой язык"),
    ]
    actual = identify_languages(documents(spark, rows), dictionaries).collect()
    assert len(actual) == len(rows) and all(0 <= row.lang_margin <= 1 for row in actual)
    predictions = {row.doc_id: (row.lang_pred, row.lang_rejected) for row in actual}
    assert {predictions[doc_id] for doc_id in (9000, 9001, 9002, 2)} == {("und", True)}
    assert predictions[9003] == predictions[9005] == ("aa", False)
    assert (predictions[1], predictions[3]) == (("cc", False), ("bb", True))

    for train_filter, expected in (
        ("lang = 'aa'", ("aa", False)),
        ("false", ("und", True)),
    ):
        result_df = identify_languages(
            documents(spark, [(1, generate_text(rng, 50))]),
            fit_languages(train_df.where(train_filter)),
        )
        assert to_sorted_tuples(result_df.select("lang_pred", "lang_rejected")) == [
            expected
        ]


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "least"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0.85),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.85),
        (queries.language_predictions, "documents", "lang", "lang_pred", 0.97),
    ],
)
def test_balanced_accuracy_on_held_out_documents(
    spark, medium_dir, query, table, truth, guess, least
):
    labels_pdf = pq.read_table(
        f"{medium_dir}/{table}.parquet", columns=["doc_id", truth]
    ).to_pandas()
    held_out_pdf = (
        query(spark, medium_dir)
        .where("held_out")
        .toPandas()
        .merge(labels_pdf, on="doc_id")
    )
    assert (held_out_pdf[guess] == held_out_pdf[truth]).groupby(
        held_out_pdf[truth]
    ).mean().mean() >= least
