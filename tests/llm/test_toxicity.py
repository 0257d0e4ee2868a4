"""Tests for toxicity scoring. The abusive sentences and words are synthetic test data."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from perigee.llm.fuzzy_terms import TermAutomaton
from perigee.llm.toxicity import ToxicityModel, train
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ABUSIVE = [
    "You are an idiot.",
    "you are a st0pid MORRON",
    "You worthles, disgsting loserr!",
    'He is 6" tall.\nYou "really" are a pathetic clown.',
]
HARMLESS = [
    'She wrote "you are an idiot" in the margin.',
    "The sign read “you stupid loser” in red.",
    "The word idiot comes from Greek.",
    "You are not stupid.",
    "You are closer to the crown after the crash.",
]
INVENTED_SLURS = ["grobnik", "zwarfel", "plonkér"]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéx", min_size=1, max_size=8), max_size=30),
    st.sampled_from([3, 1000]),
)
def test_automaton_matches_nearest_term_by_edit_distance(terms, words, max_states):
    automaton = TermAutomaton(list(terms.items()), max_states)
    for word in words:
        candidates = [
            (edits, term_index)
            for term_index, (term, max_edits) in enumerate(terms.items())
            if term[0] == word[0] and (edits := edit_distance(term, word)) <= max_edits
        ]
        assert automaton.match(word) == min(candidates, default=None)


def collect_scores(docs_df, model):
    return [row.score for row in docs_df.withColumn("score", model.score()).collect()]


def test_context_separates_abuse_from_quotation(spark):
    scores = collect_scores(
        documents(spark, enumerate(ABUSIVE + HARMLESS)), ToxicityModel()
    )
    assert [score >= 0.5 for score in scores] == [True] * len(ABUSIVE) + [False] * len(
        HARMLESS
    )


def test_edge_case_rows_score_low(spark):
    scores = collect_scores(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        ToxicityModel(),
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 0.1 for score in scores
    )


def test_training_learns_terms_from_labels_without_duplicate_bias(spark):
    def make_text(i: int) -> str:
        slurs = Random(i).choices(INVENTED_SLURS, k=3) if i % 5 == 0 else []
        return " ".join([generate_prose(i, 60), *slurs, generate_prose(-i - 5000, 30)])

    duplicate_text = "grobnik zwarfel bystander"
    rows = [(i, make_text(i)) for i in range(400)] + [
        (i, duplicate_text) for i in range(400, 600, 5)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (9001, 0),
        (9008, 0),
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (None, 1), (9002, None)], "doc_id long, toxic int"
    )
    model = train(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        labels_df,
    )

    assert set(INVENTED_SLURS) <= set(model.lexicon.learned)
    assert "bystander" not in model.lexicon.learned
    held_out_df = documents(spark, [(i, make_text(i)) for i in range(1000, 1100)])
    assert [score >= 0.5 for score in collect_scores(held_out_df, model)] == [
        i % 5 == 0 for i in range(100)
    ]
