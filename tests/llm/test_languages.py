import pytest
from pyspark.sql.functions import avg, col, expr

from cupel.llm import queries
from cupel.llm.languages import DICTIONARY_BYTES, LanguageIdentifier
from cupel.sources.datasets import read_table
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import rows

# Syllables for each synthetic language.
SYLLABLES = {
    "kk": "ka ki lo mu ne pa ri so tu ve",
    "zz": "zor éth qui bla dré yx fö",
    "дд": "да жи ко ль ще ны",
}
EXAMPLE_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    records = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    return documents(
        spark,
        [*records, (None, "kk"), ("", "none"), ("1 2", "none"), ("unlabelled", None)],
        EXAMPLE_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(examples):
    return LanguageIdentifier.fit(examples)


def run_language_identifier(spark, identifier, texts, **options):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", identifier.identify(col("text"), **options)
    )
    return [tuple(result.values()) for _, result in rows(predictions_df)]


def test_fit_builds_bounded_dictionary_per_non_empty_language_regardless_of_partitioning(
    examples, identifier
):
    assert identifier.languages == ("kk", "zz", "дд")
    assert all(
        len(dictionary) <= DICTIONARY_BYTES + 2
        for dictionary in identifier.dictionaries
    )
    assert LanguageIdentifier.fit(examples.repartition(5)) == identifier


def test_sample_size_limits_training_data(examples, identifier):
    sampled_model = LanguageIdentifier.fit(examples, sample_documents=5)
    assert (
        0
        < len(b"".join(sampled_model.dictionaries))
        < len(b"".join(identifier.dictionaries)) / 2
    )


def test_identifies_unseen_texts_ignoring_case_and_symbols(spark, identifier):
    texts = [generate_text("unseen", 40, syllables) for syllables in SYLLABLES.values()]
    predictions = run_language_identifier(
        spark,
        identifier,
        [*texts, *[text.upper().replace(" ", "!! 7 ") for text in texts]],
    )
    assert [(lang, accepted) for lang, _, accepted in predictions] == [
        (lang, True) for lang in SYLLABLES
    ] * 2


def test_rejects_low_margin_predictions_and_scores_full_text(spark, identifier):
    kk_text = generate_text(0, 3_000, SYLLABLES["kk"])
    zz_text = generate_text(0, 3_000, SYLLABLES["zz"])
    texts = [
        "梦里花落知多少",
        f"{kk_text} {zz_text[: len(zz_text) // 2]}",
        f"{kk_text} {zz_text * 9}",
    ]
    predictions = run_language_identifier(spark, identifier, texts, min_margin=0.1)
    assert [accepted for *_, accepted in predictions] == [False, False, True]
    assert predictions[0][:2] == ("kk", 0) and predictions[2][0] == "zz"


def test_handles_edge_case_documents(spark, identifier):
    texts = [text for _, text in edge_case_documents()] + ["1234 !? 🙂"]
    for text, (lang, margin, accepted) in zip(
        texts, run_language_identifier(spark, identifier, texts)
    ):
        if any(character.isalpha() for character in text or ""):
            assert (
                lang in SYLLABLES
                and 0 <= margin < 1
                and (len(text) < 100 or (lang, accepted) == ("kk", True))
            )
        else:
            assert (lang, margin, accepted) == ("und", 0, False)


def test_single_language_model_uses_no_dictionary_baseline_and_empty_model_returns_undetermined(
    spark, examples
):
    single_language_model, empty_model = (
        LanguageIdentifier.fit(examples.filter(condition))
        for condition in ("lang = 'kk'", "false")
    )
    assert [
        result[::2]
        for result in run_language_identifier(
            spark, single_language_model, [generate_text(99, 40), "梦里"]
        )
    ] == [("kk", True), ("kk", False)]
    assert run_language_identifier(spark, empty_model, ["some words"]) == [
        ("und", 0, False)
    ]
    assert run_language_identifier(spark, single_language_model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    metrics = [
        avg(expr(condition).cast("int"))
        for condition in ("lang_pred = lang", "accepted", "score BETWEEN 0 AND 1")
    ]
    accuracy, acceptance_rate, in_range_rate = (
        predictions_df.filter("held_out").agg(*metrics).first()
    )
    assert accuracy > 0.98 and acceptance_rate > 0.97 and in_range_rate == 1
