"""The toxicity lexicon on made-up texts and on held-out labels. The insults
are invented words."""

import random

import pytest

from rankforge.llm.toxicity import Lexicon, document_toxicity, fold, learn, score_texts


def test_disguised_words_are_folded():
    assert fold("Grуmbl3, GRUMBLE!") == " grymble grumble "
    assert fold("gr​um­ble Ｇrumble 5nark $nark 42 a$$") == " grumble grumble snark snark a "
    assert fold(None) == fold("") == fold("12 -") == " "


def test_lexicon_search_and_exceptions():
    lexicon = Lexicon({"snark": 2.0, "grum": 1.0}, ["snark hunt"], -3.0, 2.0)
    weights = lambda text: [weight for _, weight in lexicon.hits(fold(text))]
    assert weights("Snarks and grumbles, but no asnark") == [2.0, 1.0]
    assert weights("the snark hunt; snark hunters") == [2.0]
    few, many = lexicon.score("snark " + "word " * 50), lexicon.score("snark " * 5 + "word " * 50)
    assert lexicon.score(None) == lexicon.score("word") < few < many < 1
    assert few > lexicon.score("snark " + "word " * 5000)
    assert Lexicon().score("snark") == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))
    common = [word() for _ in range(3000)]
    rows = []
    for i in range(900):
        words = rng.choices(common, k=rng.randrange(30, 200))
        if i % 9 == 0:
            words[::20] = [rng.choice(["snarkle", "Snarkled", "5narkling", "grumwort"]) for _ in words[::20]]
        elif i % 9 == 1:
            words[3:5] = ["grumwort", "tea"]
        rows.append((i, " ".join(words), int(i % 9 == 0)))
    copied = "bad " + " ".join(word() for _ in range(60))
    rows += [(1000 + i, f"{copied} {word()}", 1) for i in range(300)]
    return spark.createDataFrame(rows + [(1, None, 0), (2, "", None)], "doc_id long, text string, toxic int")


def test_learning(spark, labelled):
    lexicon = learn(labelled.where("doc_id % 4 > 0"))
    assert {"snarkl", "grumwort"} <= lexicon.terms.keys() and len(lexicon.terms) < 5
    assert "grumwort tea" in lexicon.exceptions
    held_out = score_texts(labelled.where("doc_id % 4 = 0 and doc_id < 1000"), lexicon).collect()
    assert all((r.toxicity >= 0.3) == (r.toxic == 1) for r in held_out)
    again = learn(labelled.where("doc_id % 4 > 0").repartition(7))
    assert again == lexicon


def test_odd_tables(spark, labelled):
    assert learn(labelled.limit(0)) == Lexicon()
    assert learn(labelled.where("toxic = 0")).terms == {}
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (1, "w " * 200_000, "x")], "id int, text string, toxicity string")
    scored = score_texts(docs, Lexicon({"snark": 1.0}, [], -2.0, 1.0)).collect()
    assert len(scored) == 3 and len({r.toxicity for r in scored}) == 1
    assert score_texts(docs.limit(0), Lexicon()).count() == 0


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = document_toxicity(spark, folder).collect()
    held = [(r.predicted, labels[r.doc_id]) for r in scored if r.held_out and r.doc_id in labels]
    assert len(scored) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert sum(p == t for p, t in held) >= 0.95 * len(held)
    assert sum(p and t for p, t in held) >= 0.8 * sum(t for _, t in held)
