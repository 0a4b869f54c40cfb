"""Check signals against reference counts and the label model against votes of known accuracy."""

import re
from collections import Counter
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from farelens.llm.equivalent_sql import BASE_COUNTS_SQL
from farelens.llm.label_model import fit_label_model
from farelens.llm.quality_rules import (
    RULES,
    Rule,
    RuleFilter,
    apply_quality_rules,
    with_signals,
)
from farelens.llm.queries import rule_verdicts
from farelens.llm.tables import read_table
from farelens.llm.text_signals import SIGNALS
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator, make_edge_case_rows
from tests.support import dense
from tests.support.compare import assert_matches_sql, assert_same_rows

ON_GOOD = np.array([0.97, 0.9, 0.8, 0.99, 0.6])
ON_BAD = np.array([0.9, 0.6, 0.85, 0.4, 0.55])


def compute_reference_signals(text: str) -> tuple:
    def split_words(part: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    char_classes = ["[#*$%&|<>]", r"[A-Za-z]|[^\x00-\x7f]", "[A-Z]", "[0-9]"]
    num_symbols, *char_counts = (
        len(re.findall(pattern, text)) for pattern in char_classes
    )
    base_counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    top_word_count = max(Counter(words).values(), default=0)
    sentence_ends = sum(word[-1] in ".!?" for word in words)
    return (
        *base_counts,
        len(lines),
        len(set(words)),
        top_word_count,
        sentence_ends,
        *char_counts,
    )


@pytest.fixture(scope="module")
def votes() -> np.ndarray:
    rng = np.random.default_rng(0)
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good, ON_GOOD, ON_BAD)
    return np.where(is_correct == is_good, 1, -1) * (rng.random(is_correct.shape) < 0.8)


def test_signals_match_reference_on_edge_cases_and_random_text(
    table, odd_docs, no_docs
):
    text_gen, fragments = TextGenerator(1), [
        *"aab  \n\n\t\r\x0b\x0c\x1c\x85\xa0é😀#<.!Z7",
        "a b a\n",
        "a ",
    ]
    rows = [
        (100 + i, "".join(text_gen.choices(fragments, k=i % 40))) for i in range(600)
    ]
    result_df = apply_quality_rules(
        odd_docs.unionByName(table(rows, DOCS_SCHEMA), allowMissingColumns=True)
    )
    expected = [
        (doc_id, *compute_reference_signals(text or ""))
        for doc_id, text in make_edge_case_rows() + rows
    ]
    assert_same_rows(result_df.select("doc_id", *SIGNALS), expected)
    no_words_df = (
        result_df.where("n_words = 0")
        .select("base_failed", "kept", "objections")
        .distinct()
    )
    assert_same_rows(no_words_df, [(True, False, [])])
    assert apply_quality_rules(no_docs).isEmpty()
    assert (
        apply_quality_rules(odd_docs.where("text IS NULL")).where("quality > 0").count()
        == 2
    )


def test_label_model_recovers_accuracies_and_posterior_matches_bayes_rule(table, votes):
    df = table(zip(votes.tolist()), "votes ARRAY<TINYINT>")
    model = fit_label_model(df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        [*ON_GOOD, *ON_BAD], abs=0.02
    )

    posteriors_df = df.distinct().select("votes", model.posterior(col("votes")))
    for pattern, posterior in posteriors_df.collect():
        passed = np.array(pattern) == 1
        failed = np.array(pattern) == -1
        joint_good = np.prod(
            [model.good_share, *model.on_good[passed], *(1 - model.on_good[failed])]
        )
        joint_bad = np.prod(
            [1 - model.good_share, *model.on_bad[failed], *(1 - model.on_bad[passed])]
        )
        assert posterior == pytest.approx(joint_good / (joint_good + joint_bad))


def test_distributed_fit_matches_driver_fit(table, votes, request):
    df = table(zip(votes[:500].tolist()), "votes ARRAY<TINYINT>")
    driver_model = fit_label_model(df, 5, max_steps=3)
    request.getfixturevalue("many_tasks")
    distributed_model = fit_label_model(df, 5, max_steps=3)
    assert np.hstack(astuple(distributed_model)) == pytest.approx(
        np.hstack(astuple(driver_model))
    )


def test_tolerates_single_rule_violation_but_rejects_junk(table):
    text_gen = TextGenerator(2)

    def make_text(index: int) -> str:
        """Return junk for every tenth index, otherwise good text, some with a repeated line."""
        if index % 10 == 0:
            return [" | ", "### ", "!! "][index % 3].join(text_gen.words(90)).upper()
        if index % 25 == 1:
            return "\nSing it again.\n".join(
                text_gen.text(3).replace("\n", " ") for _ in range(6)
            )
        return text_gen.text(12)

    signals_df = with_signals(
        table([(index, make_text(index)) for index in range(500)], DOCS_SCHEMA)
    )
    rule_filter = RuleFilter.fit(signals_df)
    results = rule_filter.judge(signals_df).toPandas()
    assert (results.kept == (results.doc_id % 10 > 0)).all()
    assert all(
        "repeated_lines" in rule_names
        for rule_names in results.objections[results.doc_id % 25 == 1]
    )
    report = rule_filter.report(signals_df).toPandas().set_index("rule")
    assert (
        len(report) == len(RULES)
        and report.on_bad["capitals"] > report.on_bad["digits"]
    )

    clean_df = signals_df.where("doc_id % 10 > 0")
    assert RuleFilter.fit(clean_df).judge(clean_df).where("NOT kept").isEmpty()


def test_sample_results_match_sql_and_unseen_labels(spark, datasets):
    data_dir = datasets["medium"]
    result_df = rule_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.drop("kept", "quality", "objections"), BASE_COUNTS_SQL, data_dir
    )
    labelled = (
        result_df.drop("quality").toPandas().merge(dense.load(data_dir, "labels"))
    )
    assert not labelled.kept[labelled.base_failed].any()
    keep_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert keep_rate[0] < 0.05 and keep_rate[1] > 0.99


def test_persisted_filter_reproduces_corpus_results_on_later_batch(
    spark, datasets, tmp_path
):
    docs_df = read_table(spark, datasets["small"], "documents")
    rules = [*RULES, Rule("length", "n_words", (100, np.inf), (20, np.inf))]
    RuleFilter.fit(with_signals(docs_df), rules).to_table(spark).write.parquet(
        str(tmp_path / "rules")
    )
    rules_df = spark.read.parquet(str(tmp_path / "rules"))

    columns = ["doc_id", "kept", "quality", "objections"]
    flagged_df = (
        apply_quality_rules(docs_df, rules)
        .where("size(objections) > 0")
        .select(columns)
    )
    batch_df = with_signals(docs_df.join(flagged_df, "doc_id", "left_semi"))
    result_df = RuleFilter.from_table(rules_df.orderBy("rule")).judge(batch_df)
    assert not flagged_df.isEmpty()
    assert_same_rows(result_df.select(columns), flagged_df)
    with pytest.raises(ValueError, match="at least one rule"):
        RuleFilter.from_table(rules_df.limit(0))
