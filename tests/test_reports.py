"""Text outputs: fact lines state their figures, answers follow the reply rule,
prompts carry the facts and the drivers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from riskframe.plans import assistant_jobs, scoring_jobs
from riskframe.plans.inputs import load_model, load_scored
from riskframe.sources.tables import read_table


def _numbers(text: str) -> list[float]:
    return [float(x.replace(",", "")) for x in re.findall(r"-?\d[\d,]*\.?\d*", text)]


def test_fact_lines_state_their_figures(spark, sf001):
    lines = assistant_jobs.grounded_fact_lines(spark, sf001).toPandas()
    assert len(lines) > 0
    for r in lines.itertuples():
        found = _numbers(r.text)
        for fig in (r.customers, r.value, r.value2):
            if fig is not None and fig == fig:
                assert any(abs(x - fig) <= 0.05 + 1e-9 for x in found), (r.topic, r.text, fig)


def test_template_answers_carry_each_questions_facts(spark, sf001):
    answers = assistant_jobs.answer_assistant_questions(spark, sf001).toPandas().set_index("question_id")
    facts = assistant_jobs.grounded_facts(spark, sf001).toPandas().set_index("question_id")
    responses = read_table(spark, sf001, "assistant_responses").toPandas().drop_duplicates("question_id")
    usable = responses[responses.response.notna() & (responses.response != "")
                       & ~responses.response.fillna("").str.startswith("__ERROR__")].set_index("question_id")
    for qid, r in answers.iterrows():
        if qid in usable.index:
            assert r["source"] == "llm" and r["answer"] == usable.loc[qid, "response"]
        else:
            assert r["source"] == "template" and r["answer"].endswith("\n\n" + facts.loc[qid, "facts"])


def test_prompts(spark, sf001):
    prompts = scoring_jobs.decision_prompts(spark, sf001).limit(50).collect()
    for p in prompts:
        assert p["user_prompt"].count("\n- ") == 4 and f"{round(p['score'] * 100)}%" in p["user_prompt"]
        assert p["temperature"] == 0.3 and p["max_tokens"] == 350
    qp = assistant_jobs.question_prompts(spark, sf001).toPandas().set_index("question_id")
    facts = assistant_jobs.grounded_facts(spark, sf001).toPandas().set_index("question_id")
    assert all(facts.loc[q, "facts"] in qp.loc[q, "user_prompt"] for q in qp.index)


@pytest.mark.parametrize("k", [2, 6])
def test_top_drivers_are_a_prefix_of_contributions(spark, sf001, k):
    from riskframe.operators import linear
    from riskframe.plans.inputs import load_portfolio

    model = load_model(spark, sf001)
    df = load_portfolio(spark, sf001)
    top = linear.top_drivers(df, model, k).select("customer_id", "rank", "term")
    full = linear.contributions(df, model).where(F.col("rank") <= k).select("customer_id", "rank", "term")
    assert top.exceptAll(full).count() == 0 and full.exceptAll(top).count() == 0
    assert load_scored(spark, sf001, model).count() == df.count()
