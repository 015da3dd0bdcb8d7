"""The stages of the corpus pipeline on a whole small corpus, and on odd rows made up for the tests."""

import corpus_pipeline
import pytest

from panelcast.llm.near_dedup import near_duplicates
from panelcast.llm.tables import corpus_table, written

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def steps(spark, sf_small):
    """What goes into each stage and what comes out of it."""
    docs, out = corpus_table(spark, sf_small, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = written(stage(spark, docs, sf_small), f"test-{name}")
        out[name], docs = (docs, result), result
    return out


def test_stages_hand_on_documents(steps):
    assert list(steps) == ["quality", "lines", "near-duplicates", "benchmark", "mixing"]
    for name, (before, after) in steps.items():
        assert after.columns == before.columns + (["repeats"] if name == "mixing" else [])
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in before.select("doc_id").collect()}


def test_filters_keep_clean_documents(spark, sf_small, steps):
    labels = {r.doc_id: r.quality for r in corpus_table(spark, sf_small, "labels").collect()}
    before, after = ({r.doc_id for r in part.collect()} for part in steps["quality"])
    good = {i for i in before if labels.get(i) == 1}
    assert len(good & after) > 0.95 * len(good) and steps["lines"][0].count() == steps["lines"][1].count()


def test_one_of_each_class_stays(steps):
    before, after = steps["near-duplicates"]
    classes = {r.id: r.class_id for r in near_duplicates(before).collect()}
    every, stay = ({r.doc_id for r in part.collect()} for part in (before, after))
    assert len(stay) == len({classes.get(i, i) for i in every}) == len({classes.get(i, i) for i in stay}) < len(every)


def test_mix_holds_its_texts(steps):
    before, after = steps["mixing"]
    rows, texts = after.collect(), {r.doc_id: r.text for r in before.collect()}
    assert rows and all(r.text == texts[r.doc_id] and 1 <= r.repeats <= 3 for r in rows)


@pytest.mark.parametrize("name", STAGES)
def test_odd_rows(spark, sf_small, name):
    story = " ".join(f"word{i}" for i in range(40))
    rows = [(None, None, None, None, None, 1), (1, "", "en", "s", 0, 1), (2, story, None, None, 9, 1), (3, story, "en", "s", 9, 1), (3, story, "en", "s", 9, 1),
            (4, " \n\t", "en", "s", 3, 1), (5, "line one of this text here\n" * 3, "en", "s", 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, repeats int")
    found = STAGES[name](spark, docs, sf_small)
    assert found.columns[:6] == docs.columns and found.count() <= len(rows)
    assert STAGES[name](spark, docs.filter("false"), sf_small).count() == 0
