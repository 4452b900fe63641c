"""Test deobfuscation and held-out accuracy. The insults and their obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from geneweft.llm import deobfuscation
from geneweft.llm.character_model import compute_histories, to_symbols
from geneweft.llm.deobfuscation import (
    EPSILON,
    decode_best_paths,
    build_lattice,
    deobfuscate,
    deobfuscate_texts,
    viterbi,
)
from geneweft.llm.toxicity import ToxicityModel, held_out
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import CONFLICTING_COLUMNS, documents, generate_text, words

INSULTS = ("idiot", "loser", "stupid")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0S3R": "loser",
    "$tup1d": "stupid",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "s t u p i d!": "stupid!",
    "idiooooot": "idiot",
    "stuupid": "stupid",
    "l-0-s-3-rrr": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        tokens = words(rng, rng.randint(5, 80)) + [rng.choice(INSULTS)] * (
            doc_id % 4 == 0
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
    ]
    docs = documents(spark, [*rows, rows[0], (2, None), (None, "")])
    return ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id int, toxic int")
    )


def test_viterbi_finds_minimum_cost_path(model):
    segments = ["1d10t ", "l.0 ss3 ", "!!a| "]
    code_points = np.array([ord(char) for char in "".join(segments)], np.uint32)
    offsets = np.cumsum([0, *map(len, segments)])
    is_start = np.isin(range(len(code_points)), offsets)
    candidates, costs = build_lattice(code_points, is_start)
    decoded = viterbi(candidates, costs, is_start, model.characters)

    def compute_cost(positions, arcs):
        symbols = to_symbols(
            candidates[positions, arcs][candidates[positions, arcs] != EPSILON]
        )
        model_costs = model.characters.cost(compute_histories(symbols), symbols)
        return costs[positions, arcs].sum() + model_costs.sum()

    for positions in map(np.arange, offsets[:-1], offsets[1:]):
        paths = product(*(np.flatnonzero(np.isfinite(costs[i])) for i in positions))
        viterbi_path = (candidates[positions] == decoded[positions, None]).argmax(
            axis=1
        )
        assert compute_cost(positions, viterbi_path) == pytest.approx(
            min(compute_cost(positions, list(p)) for p in paths)
        )


def test_deobfuscates_insults_and_only_lowercases_plain_text(spark, model):
    plain_texts = ["Bake 2024 miru, (note)\n\n dar 3.50 ", "字 😀", " ", ""]
    texts = (
        [f"shate {obfuscated} bano" for obfuscated in OBFUSCATED_INSULTS]
        + plain_texts
        + [None]
    )
    expected = [f"shate {original} bano" for original in OBFUSCATED_INSULTS.values()]
    deobfuscated_df = deobfuscate(
        documents(spark, list(enumerate(texts))), model.characters
    )
    actual = [
        text for _, text in collect_sorted_rows(deobfuscated_df["doc_id", "text"])
    ]
    assert actual == [*expected, *map(str.lower, plain_texts), ""]


@pytest.mark.parametrize("filler", ["bake,", "b4ke "])
def test_deobfuscates_at_every_offset_of_long_lattice(model, filler, monkeypatch):
    monkeypatch.setattr(deobfuscation, "_POINTS_PER_DECODE", 100)
    texts = [f"{(filler * 90)[:offset]},s.t.u.p.1.d,bake" for offset in range(450)]
    deobfuscated = deobfuscate_texts(pa.array(texts), model.characters).to_pylist()
    assert all(text.endswith(",stupid,bake") for text in deobfuscated)


def test_long_and_short_lattice_decoding_match(model, monkeypatch):
    rng = random.Random(3)
    texts = pa.array(["".join(rng.choices("idotsup10$.- ", k=40)) for _ in range(300)])
    expected = deobfuscate_texts(texts, model.characters)
    monkeypatch.setattr(deobfuscation, "_LONGEST_IN_STEP", 0)
    monkeypatch.setattr(deobfuscation, "_POINTS_PER_DECODE", 7)
    assert deobfuscate_texts(texts, model.characters) == expected


def test_segmented_decoding_recovers_insults_found_by_full_text_decoding(model):
    def obfuscate(word):
        leet_map = dict(zip("ioets", "1037$"))
        letters = [
            rng.choice([leet_map.get(char, char), char, char, char * 3])
            for char in word
        ]
        sep = rng.choice(["", ".", "-", " "])
        return "".join(letter + rng.choice([sep, sep, ""]) for letter in letters).strip(
            sep
        )

    rng = random.Random(4)
    insults = rng.choices(INSULTS, k=1000)
    texts = [
        f"{generate_text(rng, 6)} {obfuscate(word)} {generate_text(rng, 6)}"
        for word in insults
    ]
    segmented = deobfuscate_texts(pa.array(texts), model.characters).to_pylist()
    code_points = np.array(
        [ord(char) for text in texts for char in text + "\n"], np.uint32
    )
    is_start = np.roll(code_points == ord("\n"), 1)
    decoded = decode_best_paths(
        code_points, is_start, code_points == ord(" "), model.characters
    )
    reference = "".join(map(chr, decoded[decoded != EPSILON])).splitlines()
    recovered = [
        word in actual
        for word, actual, expected in zip(insults, segmented, reference)
        if word in expected
    ]
    assert len(recovered) > 700 and sum(recovered) >= 0.98 * len(recovered)


def test_document_with_null_id_is_not_held_out(spark):
    assert collect_sorted_rows(documents(spark, [(None, "")]).select(held_out())) == [
        (False,)
    ]


def test_classifies_unseen_texts_after_deobfuscation(spark, model):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 30)} dar {word} len {generate_text(rng, 30)}"
        for word in (*INSULTS, *OBFUSCATED_INSULTS)
    ]
    toxic.append(f"{generate_text(rng, 50_000)} idiot")
    clean = [
        *(generate_text(rng, 60) for _ in range(50)),
        generate_text(rng, 50_000),
        "x1" * 5000,
        "",
        None,
    ]
    rows = [*((1, text) for text in toxic), *((0, text) for text in clean), (None, "")]
    docs = documents(spark, rows)

    scores = model.score(docs).collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 1) for doc_id, score in scores
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 1")
    )


def test_deobfuscates_symbol_only_and_split_words(spark):
    # The texts, insults and obfuscations are synthetic test data.
    obfuscations = {
        "@$$": "ass",
        "455": "ass",
        "@ $ $": "ass",
        "4.5.5,": "ass,",
        "id iot": "idiot",
    }
    obfuscations |= {
        "i. d. i. o. t.": "idiot.",
        "1d 10t": "idiot",
        "st up - id": "stupid",
    }
    rng, insults = random.Random(2), (*INSULTS, "ass")
    rows = [
        (i, generate_text(rng, 20) + f" {rng.choice(insults)}" * (i % 2))
        for i in range(400)
    ]
    labels = spark.createDataFrame(
        [(i, i % 2) for i, _ in rows], "doc_id int, toxic int"
    )
    model = ToxicityModel.fit(documents(spark, rows), labels.coalesce(1))

    plain_texts = [
        "shate 1455 bano 1000 !!! $$$ 45 dar - len",
        "shate id",
        "iot bano",
        "id\niot",
    ]
    texts = [f"shate {obfuscated} bano" for obfuscated in obfuscations] + plain_texts
    docs = documents(spark, list(enumerate(texts)))
    actual = [
        text
        for _, text in collect_sorted_rows(
            deobfuscate(docs, model.characters)["doc_id", "text"]
        )
    ]
    assert (
        actual
        == [f"shate {original} bano" for original in obfuscations.values()]
        + plain_texts
    )
    is_toxic = [score >= 0.5 for _, score in collect_sorted_rows(model.score(docs))]
    assert is_toxic == [text not in plain_texts for text in texts]


def test_model_fit_without_labels_scores_zero(spark):
    labels = spark.createDataFrame([], "doc_id int, toxic int")
    empty_model = ToxicityModel.fit(documents(spark, []), labels)
    assert collect_sorted_rows(empty_model.score(documents(spark, [(1, "1d10t")]))) == [
        (1, 0.0)
    ]
    assert empty_model.score(documents(spark, [])).count() == 0
