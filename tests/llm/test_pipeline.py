"""The stages of the corpus pipeline, one after the other, on made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: rng.choice("river stone glass light walk bread".split()) + rng.choice(["", "s", "ing", "er", "ly"])
    prose = lambda n: " ".join(word() for _ in range(n))
    question = "Which ferry leaves the northern harbour first when the tide is low and the wind turns west?"
    rows = [(i, prose(rng.randint(60, 90)).capitalize() + ".") for i in range(120)]
    junk = [(200 + i, " ".join([word().upper() + "!!!"] * 70)) for i in range(40)]
    copy = [(300, rows[5][1] + " End."), (301, rows[5][1])]
    leak = [(302, prose(30) + ". " + question + " " + prose(20))]
    private = [(303, prose(60) + " mail a.b@c.de now")]
    odd = [(304, None), (305, "")]
    documents = rows + junk + copy + leak + private + odd
    table = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table([(i, t, None, "made up", len(t or "")) for i, t in documents],
          "doc_id long, text string, lang string, source string, n_chars long", "documents")
    table([(i, int(i < 200), 0) for i, _ in rows[::2] + junk[::2]] + [(304, 1, 0), (305, 1, 0)],
          "doc_id long, quality int, toxic int", "labels")
    table([(1, question)], "item_id long, text string", "benchmark")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/out{i}")
        docs = spark.read.parquet(f"{tmp_path}/out{i}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns[:5] == columns and (docs.columns == columns or name == "tokens")
    clean = {i for i, _ in rows}
    assert clean <= set(kept["quality"]) and not {i for i, _ in junk} & set(kept["quality"])
    assert set(kept["quality"]) - set(kept["near duplicates"]) == {300, 301}
    assert set(kept["near duplicates"]) - set(kept["benchmarks"]) == {302}
    assert kept["personal data"][303].text.endswith(" mail [EMAIL] now")
    assert all(kept["personal data"][i].text == t for i, t in rows)
    assert kept["tokens"][1].n_tokens * 4 == len(kept["tokens"][1].token_ids) > 0
    whole = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert whole == kept["tokens"]
