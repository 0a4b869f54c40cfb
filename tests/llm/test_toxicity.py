"""Tests for the abuse grammar and its learned lexicon. All insults and threats are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import expr

from farelens.llm import abuse_grammar
from farelens.llm.abuse_grammar import (
    INTENSIFIED,
    NEGATED,
    REPORTED,
    TARGETED,
    THREAT_WEIGHT,
)
from farelens.llm.queries import toxicity_scores
from farelens.llm.tables import read_table
from farelens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from farelens.llm.transducers import Transducer
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator
from tests.support import dense
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

NON_TOXIC_TEXTS = [
    "We will send you the invoice",
    "Kill your darlings",
    "Do not hurt yourself",
    "Wir werden dir die Rechnung schicken",
    "Ich will dir die Stadt zeigen",
    "Die dich kennen, mögen dich",
    "Nous allons vous envoyer la facture",
    "Je crève de faim, et toi",
    "Te vamos a enviar la factura",
]


def test_transducer_composition_matches_sequential_application():
    def first_transitions(is_odd: bool, symbol: str):
        return [(not is_odd, symbol, 2.0), (is_odd, "b", 0.5 + is_odd)]

    def second_transitions(b_count: int, symbol: str):
        return (
            [(b_count + (symbol == "b"), symbol, 3.0)]
            if b_count < 2 or symbol == "a"
            else []
        )

    first = Transducer(False, first_transitions, lambda is_odd: 1.0 + is_odd)
    second = Transducer(0, second_transitions, float)
    for word in product("ab", repeat=4):
        paths = [(False, "", 1.0)]
        for symbol in word:
            paths = [
                (next_state, output + emitted, weight * factor)
                for state, output, weight in paths
                for next_state, emitted, factor in first_transitions(state, symbol)
            ]
        expected = sum(
            weight * (1 + is_odd) * second.total_weight([(s, 1.0)] for s in output)
            for is_odd, output, weight in paths
        )
        actual = first.compose(second).total_weight([(s, 1.0)] for s in word)
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "clause, weight",
    [
        ("What an idiot", 1),
        ("You are an IDIOT", TARGETED),
        ("You total idiot", TARGETED * INTENSIFIED),
        ("A stupid, worthless plan", 2),
        ("You aren't an idiot", TARGETED * NEGATED),
        ("No, you are an idiot", TARGETED),
        ("She said that he is an idiot", REPORTED),
        ("I said you are an idiot", TARGETED),
        ("I've already said I will kill you", THREAT_WEIGHT * TARGETED),
        ("J'ai dit que tu es un crétin", TARGETED),
        ("I said she called him an idiot", REPORTED),
        ("I was called an idiot", REPORTED),
        ("She claimed I said he is an idiot", REPORTED),
        ('The word "idiot" is rude', REPORTED),
        ("I will kill you", THREAT_WEIGHT * TARGETED),
        ("Ich werde dich töten", THREAT_WEIGHT * TARGETED),
        ("I will never hurt you", THREAT_WEIGHT * TARGETED * NEGATED),
        ("I will kill the process", 0),
        ("Smoking can kill you", 0),
        ("The idiom is trashy", 0),
        ("Nobody called, you idiot", TARGETED),
        ("She said: you idiot", TARGETED * REPORTED),
        ("Sie sagte, dass du ein Trottel bist", TARGETED * REPORTED),
        ("Te voy a matar", THREAT_WEIGHT * TARGETED),
        ("Je vais te tuer", THREAT_WEIGHT * TARGETED),
        ("Just go kill yourself", THREAT_WEIGHT * TARGETED),
        ("Tue-toi", THREAT_WEIGHT * TARGETED),
        ("Muérete", THREAT_WEIGHT * TARGETED),
        *((sentence, 0) for sentence in NON_TOXIC_TEXTS),
    ],
)
def test_clause_weight_depends_on_matched_pattern(clause, weight):
    matches = list(abuse_grammar.AbuseGrammar().clauses(f"Not you. {clause}! You."))
    assert matches == ([(8, 9 + len(clause), pytest.approx(weight))] if weight else [])


def compute_reference_path_weight(words: list[str], index: int) -> float:
    """Compute the path weight for the word at `index` from its context, without a transducer."""
    targets = {"you": "en", "yourself": "en", "dir": "de", "dich": "de"}
    language = {"kill": "en", "die": "en", "töten": "de"}.get(words[index])
    before = words[:index][::-1]
    after = words[index + 1 :]
    window = before[: min([4, *(i for i, word in enumerate(before) if word == ",")])]
    intents = [
        {"will": "en", "werde": "de"}[word]
        for word in window
        if word in ("will", "werde")
    ]
    left_targets, right_targets = (
        [targets[w] for w in side[:4] if w in targets] for side in (before, after)
    )
    if words[index] == "idiot":
        weight = (TARGETED if left_targets or right_targets else 1) * INTENSIFIED ** (
            before[:1] == ["total"]
        )
    elif intents[:1] == [language]:
        weight = (
            THREAT_WEIGHT * TARGETED * (language in left_targets[:1] + right_targets)
        )
    else:
        reflexive = {"en": "yourself", "de": "dich"}.get(language)
        is_command = before[:1] in ([], [","], ["go"]) and after[:1] == [reflexive]
        weight = THREAT_WEIGHT * TARGETED * is_command
    text_since_comma = " ".join(["", *words[:index]]).rpartition(",")[2]
    is_reported = "said" in text_since_comma.replace(" i said", "")
    return weight * NEGATED ** ("not" in window) * REPORTED**is_reported


def test_clause_weight_equals_sum_of_path_weights():
    rng = random.Random(0)
    grammar = abuse_grammar.AbuseGrammar()
    lexicon = "idiot total will werde kill die töten you yourself dir dich go not said i , the the"
    threat_count = 0
    for _ in range(5000):
        words = rng.choices(lexicon.split(), k=rng.randint(1, 12))
        expected = sum(
            compute_reference_path_weight(words, i) for i in range(len(words))
        )
        actual = sum(weight for *_, weight in grammar.clauses(" ".join(words)))
        assert actual == pytest.approx(expected), words
        threat_count += expected > 0 and "idiot" not in words
    assert threat_count > 200


def test_fitted_model_separates_toxic_from_non_toxic_text(spark, datasets):
    docs, labels = (
        read_table(spark, datasets["medium"], name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels)
    abusive = [
        "Nobody called, you worthless idiot",
        "Kill yourself",
        "Ich werde dich töten",
    ]
    scores = model(abusive + NON_TOXIC_TEXTS).field("score").to_numpy()
    assert scores[: len(abusive)].min() >= 0.3 > scores[len(abusive) :].max()


@pytest.mark.parametrize(
    "text, weights",
    [
        (
            'He wrote "Go away. You idiot. Leave." What a moron.',
            [TARGETED * REPORTED, 1],
        ),
        ("„Geh. Du Trottel!“ Du Idiot.", [TARGETED * REPORTED, TARGETED]),
        ("«Pars. Crétin.» “Stop. Moron.”", [REPORTED, REPORTED]),
        ('A 12" record. You idiot.\nA 7" one.', [TARGETED]),
    ],
)
def test_only_clauses_inside_quotes_count_as_reported_speech(text, weights):
    actual = [weight for _, _, weight in abuse_grammar.AbuseGrammar().clauses(text)]
    assert actual == pytest.approx(weights)


def test_lexicon_lookup_prefers_exact_match_then_longest_stem():
    grammar = abuse_grammar.AbuseGrammar(
        {"grubn*": 0.2, "grubnik*": 0.5, "grubniks": 0.9}
    )
    matches = grammar.clauses("Grubnul. Grubnik. Grubnikov. Grubniks. Grub. Ungrubnik.")
    assert [weight for _, _, weight in matches] == pytest.approx([0.2, 0.5, 0.5, 0.9])


def test_generalizes_to_unseen_forms_only_for_insults_seen_in_multiple_forms(table):
    generator = TextGenerator(1)

    def make_text(index: int) -> str:
        insult = f"grubnik{generator.vocabulary[index]}" if index % 10 else "snarfle"
        harmless = "grubnikery" if index in (1, 2) else "day"
        return f"{generator.text(6)} What a {harmless if index % 5 else insult}."

    docs = table([(index, make_text(index)) for index in range(500)], DOCS_SCHEMA)
    model = fit_toxicity(
        docs, table([(i, int(i % 5 == 0)) for i in range(500)], LABELS_SCHEMA)
    )
    expected = {
        "grubnikette": True,
        "grubnikery": False,
        "snarfle": True,
        "snarfly": False,
    }
    scores = model([f"What a {word}." for word in expected]).field("score").to_numpy()
    assert dict(zip(expected, scores >= 0.3)) == expected


def test_duplicate_clauses_are_all_returned_but_scored_once():
    once, repeated, varied = ToxicityModel()(
        ["Trash.", "Trash. Trash.", "Trash. Scum."]
    ).tolist()
    assert (
        once["score"] == repeated["score"] < varied["score"]
        and len(repeated["clauses"]) == 2
    )


def test_learns_new_insults_but_ignores_duplicated_boilerplate(table):
    generator = TextGenerator(1)
    slurs = ["grubnik", "snarf", "blorft", "quazzle"]
    boilerplate = TextGenerator(2).text(6)

    def make_text(index: int) -> str:
        if index % 5:
            return generator.text(6)
        insults = " and ".join(generator.sample(slurs, 2))
        return f"{generator.text(6)} What a {insults}. {boilerplate if index % 25 == 0 else ''}"

    docs = table(
        [(index, make_text(index)) for index in range(900)] + [(901, boilerplate)],
        DOCS_SCHEMA,
    )
    model = fit_toxicity(
        docs, table([(i, int(i % 5 == 0)) for i in range(600)], LABELS_SCHEMA)
    )
    held_out = score_toxicity(docs.where("doc_id >= 600"), model).toPandas()
    assert (held_out.predicted == (held_out.doc_id % 5 == 0)).all()
    assert model(["You are not a grubnik."])[0]["score"].as_py() < 0.3


def test_classifies_held_out_documents_without_label_leakage(spark, datasets, tmp_path):
    data_dir = datasets["medium"]
    scores = toxicity_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(dense.load(data_dir, "labels"))
    assert len(scores) == len(dense.load(data_dir, "documents"))
    flag_rates = held_out.groupby("toxic").predicted.mean()
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.85

    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, data_dir, "documents").drop("lang", "source")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(
    table, odd_docs, no_docs
):
    long_doc = table([(50, f"{TextGenerator(3).text(9000)} You moron.")], DOCS_SCHEMA)
    docs = odd_docs.unionByName(long_doc, allowMissingColumns=True)
    model = fit_toxicity(
        docs, table([(1, 1), (2, 0), (4, None), (None, 1), (6, 0)], LABELS_SCHEMA)
    )
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == odd_docs.columns
    rows = scored_df.toPandas()
    assert (
        rows.doc_id[rows.predicted == 1].tolist() == [50] and rows.score.nunique() == 2
    )
    assert (
        fit_toxicity(no_docs, table([], LABELS_SCHEMA)).calibration
        == ToxicityModel().calibration
    )
    assert score_toxicity(no_docs, model).isEmpty()
