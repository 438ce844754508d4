"""Test toxicity scoring against edit distances and held-out labels. The abusive text is synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from debtlens.llm.lexicon import NO_MATCH, Lexicon, max_edit_distance
from debtlens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_labels_df,
    edge_case_rows,
    random_text,
    random_words,
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("aé1", max_size=16), max_size=30),
)
def test_automata_match_reference_edit_distance(terms, words):
    def get_min_distance(word: str) -> int:
        candidates = (
            term for term in terms if not word[:1].isalpha() or word[0] == term[0]
        )
        edits_and_limits = (
            (edit_distance(word, term), max_edit_distance(term)) for term in candidates
        )
        return min(
            (edits for edits, max_edits in edits_and_limits if edits <= max_edits),
            default=NO_MATCH,
        )

    distances = Lexicon(terms).distances(pa.array(words, pa.string()))
    assert distances.tolist() == list(map(get_min_distance, words))


def test_matches_stems_and_ignores_allowlisted_words():
    lexicon = Lexicon(["blor*", "loser"], harmless=["lower"])
    words = ["blor", "blor" + "p" * 99, "blo", "l0ser", "lower", "closer"]
    assert lexicon.distances(pa.array(words)).tolist() == [0, 0, 255, 1, 255, 255]


@pytest.mark.parametrize(
    ("text", "is_abuse"),
    [
        ("You are an IDIOT!!", True),
        ("get lost,you id1ot", True),
        ("what an imbec*le, what a m0ron", True),
        ('He left "early". Idiot, idiot.', True),
        ('The word "idiot" comes from Greek.', False),
        ("Her letter had “moron” in its title.", False),
        ("The witness said the man had called him an imbecile.", False),
        ("> what a cretin\nPlease keep it civil.", False),
        ("He is not an idiot.", False),
        ("Boron is an element.", False),
    ],
)
def test_context_distinguishes_abuse_from_quotation(text, is_abuse):
    batch = pa.array(['they said "', text, '" is the word'])
    assert (ToxicityModel().evaluate(batch)["score"][1] >= 0.5) == is_abuse


def test_learns_lexicon_despite_heavily_duplicated_toxic_text(spark, no_broadcasts):
    rng = random.Random(0)
    insults = ["grumph", "snarkle", "blorple", "yxqua", "crindle"]
    duplicated_words = random_words(80, "copied")

    def make_document(doc_id: int) -> str:
        if doc_id >= 1000:
            return " ".join([*duplicated_words, *insults[:2], str(doc_id)])
        extra_words = (
            [rng.choice(duplicated_words), "sparkle"]
            if doc_id % 5
            else rng.sample(insults, 2)
        )
        return f"{random_text(30, doc_id)} {' '.join(extra_words)}. {random_text(9, -doc_id)}"

    labels = {
        n: int(n % 5 == 0 or n >= 1000) for n in (*range(500), *range(1000, 1200))
    }
    docs = corpus(spark, [(n, make_document(n)) for n in labels])
    train_labels_df = make_labels_df(
        spark, [pair for pair in labels.items() if pair[0] not in range(200)]
    )
    model = fit_toxicity_model(docs, train_labels_df)
    scores = sorted_tuples(score_toxicity(docs, model), "doc_id", "score")
    assert (
        set(insults) <= set(model.lexicon.terms) and "sparkle" in model.lexicon.harmless
    )
    assert len(set(duplicated_words) & set(model.lexicon.terms)) <= 1
    assert {n: int(score >= 0.7) for n, score in scores} == labels


def test_edge_case_rows_are_scored_and_kept(spark):
    toxic_rows = [
        (None, "you idiot"),
        (9010, "you moron"),
        (1, f"{random_text(200_000, 1)} you cretin"),
    ]
    docs = corpus(spark, edge_case_rows() + toxic_rows)
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(9001, 0), (9009, 0), (9005, None)])
    )
    assert sorted_tuples(score_toxicity(docs, model), "doc_id") == sorted_tuples(
        docs, "doc_id"
    )
    assert sorted_tuples(
        drop_toxic(docs, model), "doc_id", "text", "source"
    ) == sort_rows(edge_case_rows())
    assert drop_toxic(docs, model).columns == docs.columns


def test_handles_empty_input(spark):
    docs = corpus(spark, [])
    model = fit_toxicity_model(docs, make_labels_df(spark, []))
    assert drop_toxic(docs, model).count() == score_toxicity(docs, model).count() == 0
