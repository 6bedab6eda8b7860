from __future__ import annotations

import random

import numpy as np
import pytest

from skyledger.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    toxicity,
    train_toxicity,
)
from tests.llm import corpus
from tests.llm.corpus import documents, make_df

LABELS_SCHEMA = "doc_id long, toxic int"
VOCABULARY = corpus.generate_words(random.Random(8), 400)


def example(rng: random.Random, is_toxic: bool) -> str:
    """Generate a synthetic text. Toxic texts contain 'zork', or 'blit' shortly after 'you' (each harmless alone)."""
    filler = [
        " ".join(rng.choices(VOCABULARY, k=count))
        for count in (10, rng.randint(0, 2), 10)
    ]
    if not is_toxic:
        return f"{filler[0]} blit {filler[1]} you {filler[2]}"
    return f"{filler[0]} {rng.choice(['zork', f'you {filler[1]} blit'])} {filler[2]}"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    docs_df = documents(spark, [example(rng, doc_id % 4 == 0) for doc_id in range(900)])
    return docs_df, make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(900)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, TrainingConfig(examples_per_shard=300))


def test_sparse_model_learns_unigrams_and_skip_grams(spark, model):
    rng = random.Random(10)
    unseen_df = documents(
        spark, [example(rng, doc_id % 2 == 0) for doc_id in range(400)]
    )
    retained_ids = {row.doc_id for row in drop_toxic(unseen_df, model).collect()}
    assert len(retained_ids ^ set(range(1, 400, 2))) <= 4
    assert len(model.features) < 100


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, labelled, model, tmp_path
):
    docs_df, labels_df = labelled
    retrained_model = train_toxicity(
        docs_df.union(docs_df).repartition(7),
        labels_df.repartition(3),
        TrainingConfig(examples_per_shard=300),
    )
    save_toxicity_model(spark, retrained_model, str(tmp_path / "model"))
    assert all(
        map(np.array_equal, load_toxicity_model(spark, str(tmp_path / "model")), model)
    )


def test_learns_insults_despite_noise_in_long_texts(spark):
    rng = random.Random(11)
    vocabulary = corpus.generate_words(rng, 5000)
    insults = corpus.generate_words(rng, 6)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.choice([20, 200, 2000])))
        for _ in range(700)
    ]
    docs_df = documents(
        spark,
        [
            text if doc_id % 7 else f"{text} {rng.choice(insults)}"
            for doc_id, text in enumerate(texts)
        ],
    )
    trained_model = train_toxicity(
        docs_df,
        make_df(
            spark,
            [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(350)],
            LABELS_SCHEMA,
        ),
    )
    retained_ids = {
        row.doc_id
        for row in drop_toxic(docs_df.filter("doc_id >= 350"), trained_model).collect()
    }
    assert len(retained_ids ^ {doc_id for doc_id in range(350, 700) if doc_id % 7}) <= 3


def test_handles_edge_case_rows(spark, model):
    texts = [*corpus.EDGE_CASE_TEXTS, "you", "blit", "you", "hm " * 100_000 + "ZORK!"]
    docs_df = corpus.with_clashing_columns(documents(spark, texts).coalesce(1))
    scores = [row[0] for row in docs_df.select(toxicity("text", model)).collect()]
    assert scores[0] == scores[1] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert scores[-4] == scores[-2]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[-1] > 0.9
    corpus.assert_clashing_columns_preserved(drop_toxic(docs_df, model, threshold=0.9))


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (1, 0)]]
)
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, ["zork", None])
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )
