"""Operators that learn, by held-out accuracy on made-up texts with odd rows among them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinemetric.llm import personal_data, quality, secrets, toxicity
from cinemetric.llm.subwords import collect_bags, fit

PLAIN = ["river", "stone", "cloud", "window", "garden", "letter", "winter", "bridge", "market", "silver"]


def _line(draw: random.Random, size: int = 40) -> list[str]:
    return draw.choices(PLAIN, k=size)


def test_misspelt_insults_are_toxic(spark):
    # Made up for the test: the second list holds misspellings that training never sees.
    draw, rows = random.Random(2), []
    for i in range(800):
        text = _line(draw)
        if i % 3 == 0:
            text[5] = text[20] = text[30] = draw.choice(["worthless", "disgusting"] if i < 600 else ["worthlesss", "disgustingg"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    bags, sample = collect_bags(docs.where("doc_id < 600").select("text", "label"))
    model = fit(bags, sample.column("label").to_numpy())
    scored = toxicity.with_toxicity(docs.where("doc_id >= 600").withColumn("score", docs.label), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "river " * 50_000)], "doc_id bigint, text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.with_toxicity(odd, model).collect())
    assert toxicity.with_toxicity(odd.limit(0), model).count() == 0


def test_quality_from_few_labels(spark):
    draw, rows = random.Random(4), []
    for i in range(300):
        text, good = _line(draw), i % 4 > 0
        label = float(good) if i < 120 else None
        rows.append((i, " ".join(text) + "." if good else " | ".join(w.upper() + "!!" for w in text), "a", None, label))
    sample = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, label double")
    labelled, others = sample.where("label is not null"), sample.where("label is null")
    scored = quality.with_quality(sample, quality.co_train(labelled, others)).collect()
    assert np.mean([(r["quality"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in scored]) > 0.97
    for found in (quality.co_train(labelled.limit(0), others), quality.co_train(labelled.where("label = 1"), others)):
        assert all(r["quality"] > 0.5 for r in quality.with_quality(sample.limit(5), found).collect())
    alone = quality.co_train(labelled, others.limit(0))
    odd = spark.createDataFrame([(None, None, None), ("", "a", ""), ("river " * 50_000, "a", "en")], "text string, source string, lang string")
    assert all(0 <= r["quality"] <= 1 for r in quality.with_quality(odd, alone).collect())


def test_views_teach_each_other(spark):
    """Junk words that no labelled text has are learnt from unlabelled texts of pages known to be bad."""
    draw = random.Random(5)
    # Made up for the test.
    known, new = ["jackpot", "freebies", "clickbait"], ["qwzzkpt", "vvopxrrs", "yyrubbokt"]

    def rows(size: int, junk: list[str], source: str | None) -> list[tuple]:
        found = []
        for i in range(size):
            text = _line(draw)
            if i % 3 == 0:
                text[::4] = draw.choices(junk, k=10)
            found.append((" ".join(text), source and (source if i % 3 else "linkfarm"), "en", float(i % 3 > 0)))
        return found

    schema = "text string, source string, lang string, label double"
    labelled, others, unseen = (spark.createDataFrame(r, schema) for r in (rows(300, known, "site"), rows(600, known + new, "site"), rows(150, new, None)))
    accepted = {}
    for rounds in (0, quality.ROUNDS):
        scored = quality.with_quality(unseen, quality.co_train(labelled, others.drop("label"), rounds)).collect()
        accepted[rounds] = sum(r["quality"] >= 0.5 for r in scored if r["label"] == 0)
        assert all(r["quality"] >= 0.5 for r in scored if r["label"] == 1)
    assert accepted[0] > 25 and accepted[quality.ROUNDS] == 0


# Texts made up for the test; none of the addresses and numbers belongs to anyone.
@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("a@b@c.de x@y a.b+c@d-e.fg@h.ij", [("email", 2, 8), ("email", 13, 25)]),
        ("1.2.3.4.5.6.7.8 999.1.1.1 12.3.4", [("ip", 0, 7), ("ip", 8, 15)]),
        ("4111-1111 1111 1111, 4111111111111112", [("card", 0, 19)]),
        ("é +1 (017) 555-7713 +12 ", [("phone", 2, 19)]),
        ("", []),
    ],
)
def test_patterns(text, spans):
    assert personal_data.pattern_spans(text) == spans


# Made up for the test, as above.
@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "jane at example dot org"),
        ("email", "JANE (AT) EXAMPLE (DOT) ORG"),
        ("email", "jane at example.org"),
        ("ip", "one two seven dot zero dot zero dot one"),
        ("phone", "plus one five five five oh one seven seven"),
    ],
)
def test_spelt_out_data_is_read(kind, value):
    text = f"{'river ' * 20}{value}{' stone' * 20}"
    start = text.index(value)
    assert any(a <= start and start + len(value) <= b for a, b in personal_data.stretches(text))
    assert personal_data.is_plausible(kind, value)
    assert not personal_data.is_plausible(kind, "look at one river")


def test_tagger_finds_disguised_addresses(spark):
    draw, rows = random.Random(6), []
    for i in range(600):
        text = _line(draw, 12)
        text[5] = f"{draw.choice(PLAIN)}.{i}@mail{i % 9}.example.com" if i % 2 else f"{i % 200}.{i % 7}.{i % 99}.12"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    examples = personal_data.labelled_stretches(docs)
    tagger = personal_data.train_tagger(*personal_data.windows_of(examples))
    hidden = [personal_data.disguised(t, s, np.random.default_rng(i)) for i, (t, s) in enumerate(examples[:60])]
    found = personal_data.tagged_spans(tagger, [t for t, _ in hidden])
    assert np.mean([set(s) <= set(f) for (_, s), f in zip(hidden, found, strict=True)]) > 0.8
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "7" * 20_000)], "doc_id bigint, text string")
    assert personal_data.with_personal_data(odd, tagger).count() == 3


def test_forest_tells_keys_from_serial_numbers(spark):
    # Keys and serial numbers are made up for the test.
    draw, rows = random.Random(8), []
    for i in range(200):
        key = "".join(draw.choices("0123456789abcdef", k=40))
        value = f'token = "{key}"' if i % 2 else "serial " + "".join(draw.choices("0123456789", k=18))
        rows.append((i, f"river stone {value} cloud", "src"))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "src")], "doc_id bigint, text string, source string")
    found = secrets.known_formats(secrets.with_features(secrets.candidates(docs), secrets.dictionary(docs)))
    assert found.count() == 200
    model = secrets.train_forest(found.where("doc_id < 120"))
    judged = model.transform(found.where("doc_id >= 120")).collect()
    assert np.mean([r["prediction"] == r["doc_id"] % 2 for r in judged]) > 0.95
    assert all(rows[r["doc_id"]][1][r["start"] :].startswith(r["value"]) for r in judged)


# Keys made up for the test.
AMAZON, GITHUB, HEX = "AKIA" + "Q7Z2" * 4, "ghp_" + "a1B2c3" * 6, "0a1b2c3d" * 4


@pytest.mark.parametrize(
    ("text", "values"),
    [
        (f"API_KEY={HEX} end", {HEX: 1}),
        (f"see host.org/a?token={HEX}&x=1", {HEX: 1}),
        (f"AWS_SECRET_ACCESS_KEY={HEX}==", {HEX + "==": 1}),
        (f"log: {AMAZON} was used, or {GITHUB}.", {AMAZON: 1, GITHUB: 1}),
        (f"s3.org/bucket/{AMAZON}/folder-of-2020-01-31", {AMAZON: 1, "/folder-of-2020-01-31": 0}),
        (f"serial {HEX}", {HEX: 0}),
        ("password = 'hunter2!' and", {"hunter2!": 1}),
        ('{"passwd": "p@ss, w0rd#%"}', {"p@ss, w0rd#%": 1}),
        ("db?password=x$9&user=me", {"x$9": 0}),
        ("secret: " + "qwErtZui" * 3, {"qwErtZui" * 3: 1}),
        ("id " + "abcdefgh" * 6 + "1234", {"abcdefgh" * 6 + "1234": 0}),
        ("id " + "abcdefgh" * 3, {"abcdefgh" * 3: 0}),
        ("-" * 40 + " " + "a" * 200_000, {"a" * 200_000: 0}),
    ],
)
def test_secrets_without_their_names(spark, text, values):
    docs = spark.createDataFrame([(1, text, "src")], "doc_id bigint, text string, source string")
    found = secrets.known_formats(secrets.candidates(docs)).collect()
    assert {r["value"]: r["label"] for r in found} == values
    assert all(text[r["start"] :].startswith(r["value"]) for r in found)


def test_endless_zeros_in_an_address_are_read():
    text = "see " + "0" * 5_000 + "1.2.3.4 and 1.2.3.256"
    assert personal_data.pattern_spans(text) == [("ip", 4, 4 + 5_007)]
