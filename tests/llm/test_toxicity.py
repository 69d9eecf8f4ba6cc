"""Tests for the toxicity clause grammar, lexicon learning and scoring. All abusive text is synthetic test data."""

import random
import re
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import jobs
from orderpulse.llm.rows import read_corpus_table
from orderpulse.llm.toxicity import grammar
from orderpulse.llm.toxicity.grammar import WordRole, GrammarWeights
from orderpulse.llm.toxicity.lexicon import Lexicon
from orderpulse.llm.toxicity.model import ToxicityModel, match_clauses
from orderpulse.llm.toxicity.transducers import Transducer, compose, compile_transducer
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

GRAMMAR = grammar.build_clause_grammar()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("What an idiot", [("insult", 1)]),
        ("You’re such a TOTAL idiot!", [("aimed_insult", 3)]),
        ("You are not an idiot", [("aimed_insult", 0.3)]),
        ("The witness said: “you are an idiot”", [("aimed_insult", 0.45)]),
        ("That is not what was said. Idiot!", [("insult", 1)]),
        ("You are a pig. You feed the pig.", [("aimed_insult", 3)]),
        ("I will kill you", [("threat", 4.5)]),
        ("I will never hurt you", [("threat", 0.45)]),
        ("This will kill the process for you", []),
        (
            "Du bist ein Trottel; tu es un abruti\neres un idiota",
            [("aimed_insult", 3)] * 2 + [("insult", 1)],
        ),
        (
            "No, you idiot. No you idiot. Don't touch it you idiot",
            [("aimed_insult", 3)] * 3,
        ),
        ("I don't think you are an idiot", [("aimed_insult", 0.3)]),
        (
            "I told you I will kill you. She told me she will kill you",
            [("threat", 4.5), ("threat", 0.675)],
        ),
        ("I will kill your whole family. I will kill your process", [("threat", 4.5)]),
        ("Can you empty the trash? I gave you a dog", []),
        ("Are you a moron? Your mother is a cow", [("aimed_insult", 3)] * 2),
        ("An idiotype is a scumble", []),
        (
            "Shut up, moron! Back off, little loser. Prices went up, fat margins too",
            [("aimed_insult", 3)] * 2,
        ),
        ("What an idiot you are", [("aimed_insult", 4)]),
        (
            "Aren't you an idiot? You people are all worthless",
            [("aimed_insult", 3)] * 2,
        ),
        (
            "You are nothing but a rat. You are not only fat but also a fool",
            [("aimed_insult", 3), ("aimed_insult", 6)],
        ),
        ("You aren't an idiot", [("insult", 0.1)]),
        ("Don't eat it, it will kill you. This will really hurt your kids", []),
        (
            "If you do that I'll kill you. I swear that I will hurt your people",
            [("threat", 4.5)] * 2,
        ),
    ],
)
def test_clause_weights_depend_on_context(text, expected):
    preceding_parse, parse = match_clauses(
        pa.array(["you never said", text], pa.large_string()), Lexicon(), GRAMMAR
    ).to_pylist()
    assert preceding_parse == {"n_words": 3, "evidence": 0, "peak": 0, "clauses": []}
    assert [
        (clause["kind"], round(clause["weight"], 9)) for clause in parse["clauses"]
    ] == expected


def test_composed_transducer_matches_sequential_application():
    transducers = grammar.target(3), grammar.insult(2), grammar.threat(5, 7)
    transducers += grammar.negation(0.5), grammar.reported_speech(11)
    symbols = np.random.default_rng(0).integers(0, WordRole.INSULT + 1, 20_000)
    composed_output, weights = compile_transducer(
        compose(*transducers), len(WordRole)
    ).run(symbols)
    for transducer in transducers:
        symbols, step_weights = compile_transducer(transducer, len(WordRole)).run(
            symbols
        )
        weights = weights / step_weights
    assert (composed_output == symbols).all() and np.allclose(weights, 1)


# Maps each role's single-character code to an example word.
WORD_BY_ROLE = dict(
    zip(
        "o,fcadstyphnrivSLI",
        "table , very are a the i you youre your him not said will kill pig trash idiot".split(),
        strict=True,
    )
)


def reference_clause_weight(clause: str, weights: GrammarWeights) -> float:
    """Compute the weight of a clause of role codes by matching regexes against each word's left context."""
    total = 0.0
    for position, role_code in enumerate(clause):
        prefix = clause[:position]
        addressee_pattern = r"(?:t|pf*h)[fSLI]*"
        aimed = re.search(
            rf"(?:{addressee_pattern}|(?:y|ct|(?<!c)t[fSLI]*c|pf*h[fSLI]*c)[fadnSLI]*)$",
            prefix,
        )
        verb_match = re.search(r"v[fadpI]*$", prefix)
        if role_code in "SLI" and aimed:
            weight = weights.insult * weights.aimed
        elif role_code == "I" or role_code == "L" and not prefix.endswith(("d", "p")):
            weight = weights.insult
        elif role_code in "th" and verb_match:
            intended = re.search(r"i[^o,v]*o?[^o,v]*$", prefix[: verb_match.start()])
            weight = weights.threat * (weights.intended if intended else 1)
        else:
            continue
        negated = re.search(r"n[^o,sty]*(?:o(?:[^o,st]|tc)*)?$", prefix)
        self_report_ends = {
            match.end() for match in re.finditer(r"s[^o,thcr]*o?[^o,thcr]*r", prefix)
        }
        reported = any(
            match.end() not in self_report_ends for match in re.finditer("r", prefix)
        )
        total += (
            weight
            * (weights.negated if negated else 1)
            * (weights.reported if reported else 1)
        )
    return total


def test_grammar_matches_regex_reference_on_random_clauses():
    rng = random.Random(3)
    weights = GrammarWeights(1.1, 1.3, 1.7, 1.9, 0.23, 0.29)
    suffixes = ["S", "L", "I", "tS", "tfI", "tcaL", "tcnaI", "vt", "vph", "vfdh"]
    clauses = [
        "".join(rng.sample("o,fcadsyphnri", i % 6)) + rng.choice(suffixes)
        for i in range(6000)
    ]
    texts = pa.array(
        [" ".join(map(WORD_BY_ROLE.get, clause)) for clause in clauses],
        pa.large_string(),
    )
    actual = (
        match_clauses(texts, Lexicon(), grammar.build_clause_grammar(weights))
        .field("evidence")
        .to_pylist()
    )
    assert dict(zip(clauses, actual)) == pytest.approx(
        {clause: reference_clause_weight(clause, weights) for clause in clauses}
    )


ABUSIVE_TEXTS = [
    "Get lost, you filthy rat.",
    "Your wife is a snake.",
    "Nobody cares, you are a joke.",
    "We are going to stab them.",
    "I'll shoot your kids.",
    "We already said you're garbage.",
    "Morons and scumbag losers everywhere.",
    "It is not my fault but you are useless.",
]
HARMLESS_TEXTS = [
    "You are not a loser.",
    "I would never punch you.",
    "The caller shouted that he will strangle her.",
    "A student wrote: you are all idiots.",
    "Did you see the clown beside the trash?",
    "The dog chased a fat rat past the cow.",
    "I will shoot the scene for you.",
]


def count_misclassified() -> int:
    parses = match_clauses(
        pa.array(ABUSIVE_TEXTS + HARMLESS_TEXTS, pa.large_string()),
        Lexicon(),
        grammar.build_clause_grammar(),
    )
    intercept, slope, _ = ToxicityModel().calibration
    flagged = intercept + slope * np.log1p(
        parses.field("evidence").to_numpy()
    ) >= np.log(0.7 / 0.3)
    return int((flagged != (np.arange(len(flagged)) < len(ABUSIVE_TEXTS))).sum())


@pytest.mark.parametrize(
    "part", ["target", "insult", "threat", "negation", "reported_speech"]
)
def test_disabling_any_transducer_causes_misclassification(monkeypatch, part):
    assert count_misclassified() == 0
    role_overrides = {WordRole.INSULT: WordRole.OTHER} if part == "insult" else {}
    stub_transducer = Transducer(
        None, lambda state, role: (state, role_overrides.get(role, role), 1.0)
    )
    monkeypatch.setattr(grammar, part, lambda *_weights: stub_transducer)
    assert count_misclassified() > 0


def test_fit_learns_grammar_weights_from_labels(spark):
    # This synthetic corpus labels reported abuse as toxic and a violent verb without intent as non-toxic.
    label_by_sentence = {
        "He said you idiot.": 1,
        "You idiot.": 1,
        "Words hurt you.": 0,
        "I will hurt you.": 1,
        "Fine.": 0,
    }
    texts = [
        f"{generate_text(n)} {sentence}"
        for n in range(150)
        for sentence in label_by_sentence
    ]
    labels = table(
        spark,
        "doc_id bigint, label int",
        enumerate(list(label_by_sentence.values()) * 150),
    )
    model = ToxicityModel().fit(documents(spark, enumerate(texts)), labels)
    weight_ratios = GrammarWeights(
        *np.divide(astuple(model.weights), astuple(GrammarWeights()))
    )
    assert (
        weight_ratios.reported > 2
        and weight_ratios.threat < 0.5
        and weight_ratios.negated == pytest.approx(1)
    )
    scores = collect_sorted(
        model.with_scores(documents(spark, enumerate(label_by_sentence))),
        "doc_id",
        "score",
    )
    assert [int(score >= 0.7) for _, score in scores] == list(
        label_by_sentence.values()
    )


def test_state_resets_at_end_of_clause():
    assert {row[WordRole.END] for row in GRAMMAR.following} == {0}


def test_fit_learns_new_stems_and_ignores_incidental_words_in_duplicates(spark):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(n)} zorg{rng.choice(SYLLABLES)} zorg{rng.choice(SYLLABLES)}x"
        for n in range(30)
    ]
    duplicates = [f"{generate_text(99)} lighthouse idiot moron loser scum"] * 12
    clean = [f"{generate_text(n)} Take out the trash." for n in range(100, 400)]
    texts = [*toxic, *duplicates, *clean]
    labels = table(
        spark, "doc_id bigint, label int", [(n, int(n < 42)) for n in range(len(texts))]
    )
    model = ToxicityModel().fit(documents(spark, enumerate(texts)), labels)
    assert list(model.lexicon.learned) == ["zorg*"]
    unseen = [
        f"{generate_text(7)} zorgon zorgling",
        "You are trash",
        "The lighthouse trash is trash",
    ]
    scores = collect_sorted(
        model.with_scores(documents(spark, enumerate(unseen))), "doc_id", "score"
    )
    assert [score >= 0.7 for _, score in scores] == [True, True, False]


def test_peak_sums_clause_weights_within_one_passage_per_document():
    texts = [
        "Idiot. Moron.",
        f"Loser. {generate_text(1, 5000)} You idiot. {generate_text(2, 50)} Scum.",
        "",
        "Jerk",
    ]
    parses = match_clauses(pa.array(texts, pa.large_string()), Lexicon(), GRAMMAR)
    assert parses.field("evidence").to_pylist() == [2, 5, 0, 1]
    assert parses.field("peak").to_pylist() == [2, 4, 0, 1]


def test_flags_padded_abuse_but_not_scattered_insults(spark):
    abuse = "You are an idiot. I will kill you."
    padding = generate_text(1, 20_000)
    texts = [
        abuse,
        f"{padding} {abuse} {padding}",
        " What a clown. ".join([padding] * 8),
    ]
    scored_df = ToxicityModel(calibration=(-4.0, 6.0, -2.5)).with_scores(
        documents(spark, enumerate(texts))
    )
    assert [
        score >= 0.7 for _, score in collect_sorted(scored_df, "doc_id", "score")
    ] == [True, True, False]


def test_edge_case_rows(spark):
    rows = [
        (None, "you idiot"),
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 200_000)} You idiot"),
        *[(4, "you idiot")] * 2,
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "score clauses label word parse"
    )
    model = ToxicityModel().fit(
        docs, table(spark, "doc_id bigint, label int", [(4, 1), (1, None)])
    )
    assert model == ToxicityModel()
    scored_df = model.with_scores(docs).select(
        "doc_id", F.expr("score >= 0.7 AS toxic"), "clauses.words", "label"
    )
    assert collect_sorted(scored_df) == [
        (doc_id, bool(text), ["you idiot"] * bool(text), "clash")
        for doc_id, text in rows
    ]


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = table(spark, "doc_id bigint, toxic int", [])
    assert collect_sorted(jobs.fit_toxicity_model(docs, labels).with_scores(docs)) == []


def test_held_out_f1_meets_threshold_without_label_leakage(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = jobs.toxicity_scores(spark, medium_dir)
    labelled_df = scored_df.join(labels, "doc_id")
    f1 = F.expr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
    assert labelled_df.filter("held_out").agg(f1).first()[0] >= 0.85
    flipped_labels = labelled_df.select(
        "doc_id", F.expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    rescored_df = jobs.fit_toxicity_model(docs, flipped_labels).with_scores(docs)
    assert collect_sorted(rescored_df, "doc_id", "score") == collect_sorted(
        scored_df, "doc_id", "score"
    )
