"""Quality scores, languages and tokens: held-out accuracy, exact round trips, odd rows."""

import os
import random

import pytest

from tessera.llm import language, quality, tokens

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: plain prose of two languages, and shouted or repeated junk."""
    rng, rows = random.Random(5), []
    words = {"en": "the of and house river bread light morning walk under".split(),
             "de": "der und das straße über licht morgen gehen brücke schön".split()}
    for i in range(400):
        lang = "en" if i % 2 else "de"
        text = made_up_text(rng, words[lang], rng.randint(20, 80))
        if i % 5 == 3:
            text = text.upper().replace(" ", "!! ") if i % 3 else " ".join([text.split()[0]] * 60)
        rows.append((i, text, lang, "made up", len(text)))
    rows += [(1000, None, None, None, None), (1001, "", "en", None, 0), (1002, "12 34 ½ ²", None, "", 9)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def test_quality_scores_of_unseen_documents(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 5 != 3), 0) for i in range(400)]
                                   + [(1, None, 0), (7, 9, 1), (4, 1, 0), (5000, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    forest = quality.fit_quality(corpus, labels.filter("doc_id < 200"))
    scores = {r.doc_id: r.quality_score for r in quality.with_quality_score(corpus, forest).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= quality.MIN_SCORE) == (i % 5 != 3) for i in range(200, 400))
    assert right >= 190
    kept = quality.keep_good_documents(corpus, labels)
    assert kept.columns == corpus.columns and kept.count() < 345


def test_quality_without_labels_or_documents(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    forest = quality.fit_quality(corpus, labels)
    assert {r.quality_score for r in quality.with_quality_score(corpus, forest).collect()} == {0.5}
    none = corpus.limit(0)
    assert quality.with_quality_score(none, quality.fit_quality(none, labels)).count() == 0


def test_language_of_unseen_documents(corpus):
    model = language.fit_languages(corpus.filter("doc_id < 200"))
    got = {r.doc_id: r for r in language.with_language(corpus, model).collect()}
    assert sum(got[i].predicted_lang == ("en" if i % 2 else "de") for i in range(200, 400)) >= 195
    for i in (1000, 1001, 1002):
        assert (got[i].predicted_lang, got[i].lang_score) == ("und", 0.0)
    assert all(0 <= r.lang_score <= 1 for r in got.values())


def test_language_with_nothing_to_learn(corpus):
    model = language.fit_languages(corpus.filter("lang is null"))
    assert {r.predicted_lang for r in language.with_language(corpus, model).collect()} == {"und"}


def odd_texts():
    rng = random.Random(11)
    letters = "ab  \n\t'st're.,<|>éß中文字 😀  ٣12"
    texts = ["", " ", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "x" * 3000, " " * 700,
             "don't  stop\r\n\r\n  now ", "�\u0000end"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 2500))) for _ in range(60)]
    passage = " ".join(rng.choice(["river", "stone", "glass,", "won't", "7th"]) for _ in range(900))
    return texts + [passage[k:] + " tail " * k + passage for k in range(12)]


def test_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = tokens.Encoder(folder)
    for text in odd_texts():
        ids = whole.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text[:80]
        assert own.decode(own.encode(text)) == whole.decode(ids, skip_special_tokens=False)
    assert own.reused > own.encoded / 2


def test_very_long_runs_of_space_and_letters():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = tokens.Encoder(folder)
    for run in (" " * 2_000_000, "\n" * 1_200_000, "\t \u3000" * 400_000, "ab" * 600_000, "#!" * 600_000):
        for text in (run, f"one{run}two", f"{run}\n"):
            assert own.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_columns(spark, corpus):
    folder = os.environ["TOKENIZER_DIR"]
    coded = tokens.with_decoded_text(tokens.with_token_ids(corpus, folder), folder)
    rows = coded.collect()
    assert len(rows) == 403
    assert sorted(map(str, rows)) == sorted(map(str, tokens.with_round_trip(corpus, folder).collect()))
    assert all(r.decoded_text == (r.text or "") for r in rows)
    assert {r.doc_id for r in rows if not r.token_ids} == {1000, 1001}
