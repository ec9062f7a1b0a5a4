"""Benchmark questions found in documents, as they are and with other values."""

import random

from pyspark.sql import functions as F

from tessera.llm import benchmarks

#: Made-up questions.
QUESTIONS = [
    (1, "A farmer named Anna sells 12 eggs to Paul and 7 eggs to Anna every week for 3 dollars each, how much is that?"),
    (2, "Which river runs through the old town below the northern hills and into the grey sea at last?"),
    (3, "Too short."), (4, None), (5, ""),
    (6, "Which river runs through the old town below the northern hills and into the grey sea at last?")]


def test_template_words(spark):
    texts = ["He met Anna, then Paul at 12 km. The end.", "", "5 kg of Rice"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(benchmarks.template(F.col("t"))).collect()
    assert [r[0] for r in got] == ["he met ℕ then ℕ at 0 ℤ the end", "", "0 ℤ of ℕ"]


def test_contaminated_documents(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice("stone light walk bread under morning".split()) for _ in range(n))
    q1, q2 = QUESTIONS[0][1], QUESTIONS[1][1]
    other_values = q1.replace("Anna", "Maria").replace("12", "450").replace("3 dollars", "9 euros")
    inconsistent = other_values.replace("to Maria every", "to Petra every")
    texts = {1: filler(30) + ". " + q1 + " " + filler(9), 2: filler(31) + " " + q2.upper(), 3: other_values,
             4: inconsistent, 5: filler(400), 6: None, 7: "", 8: q1 + "\n" + q2 + q1,
             9: "Which river runs through the old",
             10: filler(8) + q2 * 40}
    rows = [(i, t, "x", 0) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, window string, place int")
    items = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    got = {r.doc_id: r.item_ids for r in benchmarks.find_contaminated(df, items).collect()}
    assert got == {1: [1], 2: [2], 3: [1], 8: [1, 2], 10: [2]}
    left = benchmarks.drop_contaminated(df, items)
    assert left.columns == df.columns and {r.doc_id for r in left.collect()} == {4, 5, 6, 7, 9}


def test_nothing_to_search_for_or_in(spark):
    df = spark.createDataFrame([(1, QUESTIONS[0][1])], "doc_id long, text string")
    items = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    assert benchmarks.find_contaminated(df, items.limit(0)).count() == 0
    assert benchmarks.find_contaminated(df.limit(0), items).count() == 0


def found(spark, texts, questions):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {r.doc_id: r.item_ids for r in benchmarks.find_contaminated(documents, items).collect()}


def test_short_questions_are_found_at_every_word(spark):
    questions = ["What is the capital city of France?", "Who wrote the long book about the whale?",
                 "Add 3 4 5 6 7 8 9 10 11 12 and 13"]  # made up
    texts = [f"{'so ' * n}{q} yes" for q in questions for n in (1, 2)] + ["What is the capital city of Spain?"]
    assert found(spark, texts, questions) == {0: [0], 1: [0], 2: [1], 3: [1], 4: [2], 5: [2]}


def test_questions_of_one_template_keep_their_own_conditions(spark):
    question = "A boy puts 3 apples and then another {} pears into the big basket by the door"  # made up
    # Two values may become one, as in the second text, but one never becomes two.
    texts = [question.format(5), question.format(3), question.format(5).replace("3", "8")]
    assert found(spark, texts, [question.format(3), question.format(5)]) == {0: [1], 1: [0, 1], 2: [1]}


def test_copies_are_found_whatever_their_case_and_line_breaks(spark):
    q = QUESTIONS[0][1]
    broken = q.replace(" Anna", "\nAnna").replace(" Paul", " \n Paul").replace("12", "15")
    assert found(spark, [q.lower(), q.upper(), broken], [q]) == {0: [0], 1: [0], 2: [0]}


def test_a_quote_counts_alike_wherever_it_stands(spark):
    """Every part of a question, at every offset, is judged as a plain search for its windows judges it."""
    words = "which river runs through the old town below the northern hills and into the grey sea at last".split()
    texts, expected = [], {}
    for before in range(4):
        for length in range(6, len(words) + 1, 2):
            for start in (0, len(words) - length):
                quote = words[start:start + length]
                shared = sum(quote[i:i + 8] == words[start + i:start + i + 8] for i in range(length - 7))
                if shared >= 0.5 * (len(words) - 7):
                    expected[len(texts)] = [0]
                texts.append(" ".join(["so"] * before + quote + ["yes"] * 3))
    assert found(spark, texts, [" ".join(words)]) == expected


def test_many_quotes_in_one_text(spark):
    q = QUESTIONS[0][1]
    texts = ["\n".join(q.replace("12", str(n)) for n in range(3000)), None]
    assert found(spark, texts, [q]) == {0: [0]}
