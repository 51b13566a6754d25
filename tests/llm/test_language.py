import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketwatch.llm import language, queries
from tests.llm import corpora
from tests.llm.corpora import generate_text

EXAMPLES = [
    (i, generate_text(i, 3 + i % 90, lang), lang)
    for i, lang in enumerate(["aa", "bb", "cc"] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(corpora.make_table_df(spark, EXAMPLES, "documents"))


def predict_languages(spark, language_model, texts):
    rows = (
        language.with_languages(corpora.make_documents_df(spark, texts), language_model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.rejected) for row in rows]


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = dict(corpora.read(sample, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.05
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def collect_predictions(name, label):
        rows = [
            (doc_id, text, label if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
            for doc_id, text, lang in EXAMPLES
        ]
        return sorted(
            queries.language_predictions(
                spark, corpora.write(tmp_path / name, documents=rows)
            ).collect()
        )

    assert collect_predictions("unlabelled", None) == collect_predictions(
        "mislabelled", "zz"
    )


def test_rejects_out_of_distribution_texts(spark, model):
    known_texts = [
        generate_text("new", 2),
        generate_text("new", 50, "bb").upper(),
        generate_text("new", 30_000, "cc"),
    ]
    assert predict_languages(spark, model, known_texts) == [
        ("aa", False),
        ("bb", False),
        ("cc", False),
    ]
    assert (
        predict_languages(spark, model, [None, "", "12 ?! 😀"]) == [("und", True)] * 3
    )
    outlier_predictions = predict_languages(
        spark, model, ["これは日本語の文章です。" * 20, "xqj vvy qqx jyv " * 20]
    )
    assert all(
        lang in corpora.SYLLABLES and rejected for lang, rejected in outlier_predictions
    )


def test_accepts_short_texts_in_known_languages(spark, model):
    texts = [
        generate_text(-i, 1 + i % 5, lang)
        for i, lang in enumerate(["aa", "bb", "cc"] * 300)
    ]
    assert not any(rejected for _, rejected in predict_languages(spark, model, texts))


def test_prediction_uses_full_text(spark, model):
    assert predict_languages(
        spark, model, [f"{generate_text(1, 2000)} {generate_text(2, 40_000, 'bb')}"]
    ) == [("bb", False)]


def test_language_with_two_scripts_gets_centroids_for_each(spark):
    examples = [
        (doc_id, text, "aa" if lang == "cc" else lang)
        for doc_id, text, lang in EXAMPLES
    ]
    documents_df = corpora.make_documents_df(
        spark, [generate_text("new", 500), generate_text("new", 500, "cc")]
    )

    def compute_scores(num_centroids):
        model = language.fit(
            corpora.make_table_df(spark, examples, "documents"),
            num_centroids,
            sample_per_language=80,
        )
        identified_df = language.with_languages(documents_df, model).filter(
            "lang_pred = 'aa'"
        )
        return dict(identified_df.select("doc_id", "score").collect())

    multi_centroid_scores = compute_scores(4)
    single_centroid_scores = compute_scores(1)
    assert all(
        multi_centroid_scores[doc_id] > single_centroid_scores[doc_id] + 0.15
        for doc_id in (0, 1)
    )


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    model = language.fit(
        corpora.make_table_df(
            spark, [(1, "some words", None), (2, None, "aa")], "documents"
        )
    )
    assert predict_languages(spark, model, ["some words", "12"]) == [
        ("und", False),
        ("und", True),
    ]


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["Ab, ab!", "", "é", "x", "ab " * 200_000]
    batch_counts, sizes = language.ngram_counts(pa.array(texts))
    assert sizes.tolist() == [7, 1, 4, 3, 600_001]
    assert batch_counts.sum(axis=1).tolist() == [
        6 + 5 + 4,
        0,
        3 + 2 + 1,
        2 + 1,
        3 * 599_999,
    ]
    assert all(
        (language.ngram_counts(pa.array([text]))[0] == counts).all()
        for text, counts in zip(texts, batch_counts)
    )


@pytest.mark.parametrize(("lang", "words"), [("aa", 4), ("aa", 14), ("bb", 14)])
def test_near_duplicates_of_short_text_do_not_affect_rejection_of_other_texts(
    spark, lang, words
):
    # The languages, near-duplicates and junk texts are synthetic.
    rng = random.Random(1)
    alphabets = {"aa": "abcdefghijklmnopqrstuvwxyz", "bb": "абвгдежзиклмнопрстуфхцчшэя"}
    vocabulary = ["".join(rng.choices(alphabets[lang], k=5)) for _ in range(400)]
    valid_texts = [
        " ".join(rng.choices(vocabulary, k=size))
        for size in [words] * 20 + [100, 600] * 190
    ]
    junk_texts = [f"{word} " * 600 for word in vocabulary[:4]]
    original_words = rng.choices(vocabulary, k=words)
    near_duplicates = [
        " ".join([*original_words[:-1], "".join(rng.choices(alphabets[lang], k=5))])
        for _ in range(202)
    ]

    def get_accepted_texts(texts):
        documents_df = corpora.make_table_df(
            spark, [(i, text, lang) for i, text in enumerate(texts)], "documents"
        )
        return {
            row.text
            for row in language.drop_rejected(
                documents_df, language.fit(documents_df)
            ).collect()
        }

    assert get_accepted_texts(valid_texts + junk_texts) == set(valid_texts)
    assert get_accepted_texts(valid_texts + junk_texts + near_duplicates) == set(
        valid_texts + near_duplicates
    )


def compute_reference_vector(text):
    """Return the square root of each hashed n-gram count in the text, keyed by feature index."""
    letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = (
        letters[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(letters) - size + 1)
    )
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams
    )
    return {feature: math.sqrt(count) for feature, count in counts.items()}


def test_predictions_and_scores_match_reference_cosine_similarity(spark, model):
    doc_frequencies = Counter(
        feature for _, text, _ in EXAMPLES for feature in compute_reference_vector(text)
    )
    texts = [
        f"{generate_text(i, 1 + i, lang)}, 42 {generate_text(i, 3).upper()}!"
        for i in range(9)
        for lang in ("aa", "bb", "cc")
    ]
    for row in language.with_languages(
        corpora.make_documents_df(spark, texts), model
    ).collect():
        vector = {
            feature: value
            * (1 + math.log((1 + len(EXAMPLES)) / (1 + doc_frequencies[feature])))
            for feature, value in compute_reference_vector(row.text).items()
        }
        dot_products = [
            sum(value * centroid[feature] for feature, value in vector.items())
            for centroid in model.centroids
        ]
        assert row.lang_pred == model.languages[dot_products.index(max(dot_products))]
        assert row.score == pytest.approx(
            max(dot_products) / math.hypot(*vector.values()), abs=1e-4
        )


def test_max_languages_is_configurable_and_ties_break_alphabetically(spark):
    rows = [
        (i, generate_text(i, 30), f"l{i:03}") for i in range(language.MAX_LANGUAGES)
    ]
    examples_df = corpora.make_table_df(
        spark, [*rows, (0, "ж", "zy"), (0, "ж", "zx")], "documents"
    )
    with pytest.raises(ValueError, match="max_languages"):
        language.fit(examples_df)
    model = language.fit(examples_df, max_languages=502)
    assert [
        lang for lang, _ in predict_languages(spark, model, [rows[499][1], "ж"])
    ] == ["l499", "zx"]
