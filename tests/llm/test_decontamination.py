from __future__ import annotations

import random
from collections import Counter

from skyledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    with_leaks,
)
from skyledger.llm.templates import NAME, NUMBER, UNIT, WORD, Canonicaliser
from skyledger.llm.texts import to_code_points
from tests.llm import corpus
from tests.llm.corpus import documents, make_df, generate_text

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to the market and gives {} {} apples. How many apples has {} left after {} {} with {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", 3, "km", "Tom", 12, "Maria", 2, "km", "Tom"
)
SHORT_QUESTION = "why do cats purr loudly"
STOCK_PHRASE = "which of the following statements best describes the role of"


def benchmark(spark, *texts):
    return make_df(spark, enumerate(texts), "item_id long, text string")


def test_assigns_slot_types_and_merges_adjacent_slots_of_same_type():
    _, template = Canonicaliser().read(
        to_code_points(
            ["The car of Mary Ann goes 1,250.5 miles in twenty-one days", "km"]
        )
    )
    assert template.kinds.tolist() == [
        WORD,
        WORD,
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
    ]
    assert template.symbols.offsets.tolist() == [0, 10, 11]


def test_detects_copies_and_consistent_variants_but_not_inconsistent_variants(spark):
    texts = [
        f"Some words before. {ORIGINAL_QUESTION} And after.",
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower().replace(" ", " \n"),
        QUESTION_TEMPLATE.format(
            "Ólafur Jón",
            "1,500.5",
            "miles",
            "Aiko",
            "seven",
            "Ólafur Jón",
            9,
            "miles",
            "Aiko",
        ),
        QUESTION_TEMPLATE.format(
            "Ann", 4, "miles", "Bob", 5, "Carl", 6, "miles", "Dora"
        ),
        QUESTION_TEMPLATE.format("Ann", 4, "miles", "Ann", 5, "Ann", 6, "miles", "Ann"),
        QUESTION_TEMPLATE.format("Ann", 4, "miles", "Bob", 5, "Ann", 6, "hours", "Bob"),
        "Maria walks 3 km to the station, where Tom sells 12 apples.",
    ]
    leaks = sorted(
        find_leaks(
            documents(spark, texts), benchmark(spark, ORIGINAL_QUESTION)
        ).collect()
    )
    assert [(row.doc_id, row.coverage, row.reparameterised) for row in leaks] == [
        (0, 1, False),
        (1, 1, False),
        (2, 1, False),
        (3, 1, True),
    ]
    assert texts[0][leaks[0].start : leaks[0].end] == ORIGINAL_QUESTION.removesuffix(
        "?"
    )


def test_detects_variants_with_headings_or_different_pronouns(spark):
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", 4, "miles", "Jean-Luc", 5, "Mary Ann", 6, "miles", "Jean-Luc"
    )
    template = "{0} has {1} pears. {2} gives 2 to {3} brother and {4} eats one of them. How many does {4} have left?"
    texts = [
        f"Question: {variant} Answer: 3",
        f"Exercises\n{variant}",
        template.format("Tom", 9, "He", "his", "he"),
    ]
    benchmark_df = benchmark(
        spark, ORIGINAL_QUESTION, template.format("Ida", 5, "She", "her", "she")
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark_df)
    assert sorted(row[:4] for row in leaks_df.collect()) == [
        (0, 0, 1, True),
        (1, 0, 1, True),
        (2, 1, 1, True),
    ]


def test_normalizes_unit_spellings_to_same_slot_value(spark):
    template = "A train covers {} in {} and then goes on for {} at the same speed. How many {} per {} does it make?"
    texts = [
        template.format("50 miles", "1 hour", "4 hours", "miles", "hour"),
        template.format("9 feet", "2 min", "one minute", "ft", "minute"),
        template.format("50 miles", "1 hour", "4 days", "yards", "second"),
    ]
    item = template.format("90 km", "2 hours", "3 hours", "kilometres", "hour")
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, item))
    assert sorted(row[:4] for row in leaks_df.collect()) == [
        (0, 0, 1, True),
        (1, 0, 1, True),
    ]


def test_detects_injected_fragments_only_when_length_threshold_is_met(spark):
    rng = random.Random(6)
    items = [corpus.generate_words(rng, rng.randint(8, 50)) for _ in range(30)]
    texts, expected = [], set()
    for doc_id in range(300):
        item_id = rng.randrange(len(items))
        num_words = rng.randint(0, min(len(items[item_id]), 20))
        start = rng.randint(0, len(items[item_id]) - num_words)
        texts.append(
            " ".join(
                [
                    generate_text(rng, 20),
                    *items[item_id][start : start + num_words],
                    generate_text(rng, 20),
                ]
            )
        )
        if num_words >= 13 or (num_words >= 8 and 2 * num_words >= len(items[item_id])):
            expected.add((doc_id, item_id))
    leaks_df = find_leaks(
        documents(spark, texts).repartition(3), benchmark(spark, *map(" ".join, items))
    )
    assert {(row.doc_id, row.item_id) for row in leaks_df.collect()} == expected


def test_deferring_common_phrases_does_not_change_results(spark):
    rng = random.Random(19)
    items = [
        f"{STOCK_PHRASE} {generate_text(rng, rng.choice([3, 12, 30]))}"
        for _ in range(40)
    ] + [ORIGINAL_QUESTION] * 20
    texts = [
        " ".join(rng.choice(items).split()[: rng.randint(6, 24)]) for _ in range(80)
    ]
    docs_df = make_df(
        spark,
        [*enumerate(texts), (None, max(items, key=len))],
        "doc_id long, text string",
    )
    deferred_leaks, direct_leaks = (
        sorted(
            find_leaks(
                docs_df, benchmark(spark, *items), MatchConfig(stock_uses=threshold)
            ).collect(),
            key=str,
        )
        for threshold in (2, 1000)
    )
    assert deferred_leaks == direct_leaks != []


def test_common_phrase_does_not_cause_cartesian_product(spark):
    rng = random.Random(20)
    items = [
        f"{STOCK_PHRASE} {word} {generate_text(rng, 14)}"
        for word in sorted(set(corpus.generate_words(rng, 5000)))
    ]
    texts = [
        " ".join(items[7].split()[:13]),
        *(f"{STOCK_PHRASE} x {generate_text(rng, 5)}" for _ in range(20_000)),
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, *items))
    assert [(row.doc_id, row.item_id, row.coverage) for row in leaks_df.collect()] == [
        (0, 7, 13 / 25)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(random.Random(7), 60_000)
    clean_rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, "why do cats", "purr loudly", long_text]),
        (None, "yes"),
        (30, "fine"),
    ]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (30, SHORT_QUESTION),
        (32, f"{long_text} {SHORT_QUESTION}"),
        (33, ORIGINAL_QUESTION),
        (33, ORIGINAL_QUESTION),
    ]
    docs_df = corpus.with_clashing_columns(
        make_df(
            spark, clean_rows + contaminated_rows, "doc_id long, text string"
        ).coalesce(1)
    )
    benchmark_df = corpus.with_clashing_columns(
        benchmark(
            spark, ORIGINAL_QUESTION, ORIGINAL_QUESTION, SHORT_QUESTION, None, "", "yes"
        )
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(
        ((row.doc_id, row.text) for row in decontaminated_df.collect()), key=str
    ) == sorted(clean_rows, key=str)
    corpus.assert_clashing_columns_preserved(decontaminated_df)
    annotated_df = with_leaks(docs_df.selectExpr("*", "0 AS leaks"), benchmark_df)
    assert Counter(
        (row.doc_id, row.text) for row in annotated_df.collect() if row.leaks
    ) == Counter(contaminated_rows)
    corpus.assert_clashing_columns_preserved(annotated_df)


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(documents(spark, [ORIGINAL_QUESTION]), benchmark(spark)).isEmpty()
