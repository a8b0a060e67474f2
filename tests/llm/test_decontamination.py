"""Test benchmark leak detection against substring search, brute-force matching and handwritten cases.

All questions in this module are synthetic.
"""

import random
import re
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_words,
    with_conflicting_columns,
)
from touchline.llm import templates
from touchline.llm.decontamination import (
    _find_candidate_excerpts,
    _find_seed_hits,
    drop_contaminated,
    find_leaks,
)
from touchline.llm.leak_index import LeakIndex
from touchline.llm.leak_rules import LeakRules
from touchline.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. Then {} walks home with {} for another {} {}."
    " How far did they walk in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ana", 3, "km", "Bo", "Ana", "Bo", 5, "km")
STEM = "which of the following statements best describes the main idea"
LONG_STEM = f"read the passage below and then say {STEM}"
SLOT_VALUES = {
    "name": ["Ana", "Bob", "Cy", "Mary Ann", "O'Neil", "Zoë"],
    "number": ["3", "12", "1,250.5", "ten", "2 million"],
    "unit": ["kg", "miles", "dollars", "hours"],
}
CONTEXT_TEXTS = [
    "",
    "Question: ",
    "We live in Paris. ",
    "Yesterday ",
    "Task 7\n",
    "so 4 ",
    "x y ",
]


def reference_tokenizations(text):
    """Return the literal and template tokenizations of a text as lists of ``(kind, words)``."""
    literal_tokens, template_tokens, end = [], [], 0
    for match in re.finditer(r"[^\W_]+", text):
        word = match[0].lower()
        prev_kind = template_tokens[-1][0] if template_tokens else None
        kind = (
            "number" if word[0].isdigit() or word in templates.NUMBER_WORDS else "word"
        )
        if (
            word in templates.UNIT_WORDS
            or word.removesuffix("s") in templates.UNIT_WORDS
        ):
            kind = "unit"
        elif (
            kind == "word"
            and match[0][0].isupper()
            and word not in templates.COMMON_WORDS
        ):
            kind = "name"
        joiner_match = re.fullmatch(
            r".[ '-]+.|\d.\d", text[end - 1 : match.start() + 1]
        )
        prev_words = (
            template_tokens.pop()[1]
            if kind == prev_kind != "word" and joiner_match
            else ()
        )
        template_tokens.append((kind, (*prev_words, word)))
        literal_tokens.append(("word", (word,)))
        end = match.end()
    return literal_tokens, template_tokens


def reference_is_leak(pairs, item_length):
    words = [item_words[0] for (kind, item_words), _ in pairs if kind == "word"]
    multiword_edges = [i for i in (0, len(pairs) - 1) if len(pairs[i][1][1]) > 1]
    slots = [
        pair
        for i, pair in enumerate(pairs)
        if pair[0][0] != "word" and i not in multiword_edges
    ]
    mapping = {}
    for (item_token, doc_token), _ in Counter(slots).most_common():
        if item_token[0] != "name" or doc_token not in mapping.values():
            mapping.setdefault(item_token, doc_token)
    return (
        len(pairs) >= min(13, 0.7 * item_length)
        and sum(mapping.get(item_token) == doc_token for item_token, doc_token in slots)
        >= 0.85 * len(slots)
        and (len(pairs) >= 5 and len(words) >= 3 or len("".join(words).encode()) >= 20)
    )


def reference_alignments(item_tokens, doc_tokens):
    """Yield the token pairs of each alignment, trying the item at every document offset."""
    padded = [(None, None)] * len(item_tokens) + doc_tokens
    for offset in range(len(padded)):
        alignments, gap = [[]], 0
        pairs = zip(item_tokens, padded[offset:])
        for is_match, run in groupby(
            pairs, lambda p: p[0] == p[1] or p[0][0] == p[1][0] != "word"
        ):
            run = list(run)
            if is_match and len(run) >= min(8, len(item_tokens)):
                alignments += [run] if gap > 8 else [alignments.pop() + run]
                gap = 0
            else:
                gap += len(run)
        yield from filter(None, alignments)


def reference_leaks(rows, items):
    tokenized_items = [
        (item_id, reference_tokenizations(text)) for item_id, text in items
    ]
    return {
        doc_id: {
            item_id
            for item_id, item_tokenizations in tokenized_items
            for item_tokens, doc_tokens in zip(item_tokenizations, doc_tokenizations)
            if any(
                reference_is_leak(pairs, len(item_tokens))
                for pairs in reference_alignments(item_tokens, doc_tokens)
            )
        }
        for doc_id, doc_tokenizations in (
            (doc_id, reference_tokenizations(text)) for doc_id, text in rows
        )
    }


def generate_questions(seed, stems, items_per_template):
    """Generate documents and items from random templates, some with slot swaps, edits or a truncated start."""
    rng, rows, items = random.Random(seed), [], []

    def fill_template(template, swap_rate):
        values = {kind: rng.sample(choices, 2) for kind, choices in SLOT_VALUES.items()}
        words = [
            word or values[kind][n ^ (rng.random() < swap_rate)]
            for word, kind, n in template
        ]
        return [word + (", " if i % 7 == 3 else " ") for i, word in enumerate(words)]

    for _ in range(24):
        slot_fraction, length = rng.choice([0.2, 0.4, 0.7]), rng.choice(
            [3, 6, 9, 14, 22, 40]
        )
        words = [
            rng.random() > slot_fraction and word + "q"
            for word in generate_words(rng, length)
        ]
        words = rng.choice(stems).split() + words
        template = [
            (word, rng.choice(list(SLOT_VALUES)), rng.randrange(2)) for word in words
        ]
        items += (
            "".join(fill_template(template, 0.1)) for _ in range(items_per_template)
        )
        for _ in range(8):
            words = fill_template(template, rng.choice([0, 0, 0.3]))
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = "other "
            prefix, suffix = rng.choices(CONTEXT_TEXTS, k=2)
            rows.append(
                prefix + "".join(words[rng.choice([0, 0, 0, 5, 12]) :]) + suffix
            )
    return list(enumerate(rows + items[::5])), list(enumerate(items))


def test_sample_leaks_match_substring_search(spark, sample_dir, sample_texts):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    items = [normalize(item).split() for item in items]
    ngrams = {tuple(item[i : i + 13]) for item in items for i in range(len(item) - 12)}
    expected = set()
    for doc_id, text in sample_texts:
        words = tuple(normalize(text).split())
        if any(words[i : i + 13] in ngrams for i in range(len(words))):
            expected.add(doc_id)
    actual = benchmark_leaks(spark, sample_dir).collect()
    assert len(actual) == len(sample_texts)
    assert {row.doc_id for row in actual if row.contaminated} == expected != set()


def test_detects_changed_parameters_only_with_consistent_slot_mapping(spark, documents):
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "1,250.5", "m", "Zoë", "Mary Ann", "Zoë", "ten", "m"
    )
    other_variant = QUESTION_TEMPLATE.format(
        "Cy", 7, "miles", "Di", "Cy", "Di", 9, "miles"
    )
    texts = {
        0: f"Homework: {ORIGINAL_QUESTION} Good luck!",
        1: ORIGINAL_QUESTION.upper().replace(" ", " |\n"),
        2: f"Try this one. {variant}",
        3: f"{variant} {other_variant}",
        4: QUESTION_TEMPLATE.format("Cy", 7, "miles", "Di", "Ed", "Flo", 9, "hours"),
        5: QUESTION_TEMPLATE.format("Cy", 7, "miles", "Cy", "Cy", "Cy", 9, "miles"),
        6: "Ana walks 3 km to the market and meets nobody, so she buys apples and goes home.",
        7: "Quiz: what is the capital of Chile? Nobody knew.",
        8: "What is the capital made of? Name it.",
    }
    items = [
        (1, ORIGINAL_QUESTION),
        (2, "What is the capital of Peru?"),
        (3, "Name it."),
    ]
    leaks_df = find_leaks(
        documents(texts.items()), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    actual = {
        row.doc_id: [(leak.item_id, leak.n_changed_slots) for leak in row.leaks]
        for row in leaks_df.where("contaminated").collect()
    }
    assert actual == {0: [(1, 0)], 1: [(1, 0)], 2: [(1, 8)], 3: [(1, 8)], 7: [(2, 1)]}


@pytest.mark.parametrize(
    "stems, items_per_template", [([""], 1), (["", STEM, LONG_STEM], 3)]
)
def test_generated_question_leaks_match_brute_force(
    spark, documents, stems, items_per_template
):
    rows, items = generate_questions(1, stems, items_per_template)
    leaks_df = find_leaks(
        documents(rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    expected = reference_leaks(rows, items)
    assert 0.2 < sum(map(bool, expected.values())) / len(rows) < 0.8
    for row in leaks_df.collect():
        expected_ids, reported_ids = expected[row.doc_id], {
            leak.item_id for leak in row.leaks
        }
        assert row.contaminated == bool(expected_ids)
        assert items_per_template > 1 or reported_ids == expected_ids
        # A passage shared by several items is reported only under the lowest item id.
        assert not expected_ids or min(expected_ids) in reported_ids
        assert all(
            leak.item_id in expected_ids or leak.shared_by > 1 for leak in row.leaks
        )


def test_handles_short_items_many_slots_and_preceding_names(spark, documents):
    payment_template = (
        "{} pays {} {} for {} {} and {} pays {} {} for {} {}. Who pays less?"
    )
    purchase_template = "{0} buys {1} red apples at the market and eats {2} of them. How many does {0} have?"
    items = [
        "Define Kolmogorov-Smirnov statistic.",
        payment_template.format(
            "Tom", 5, "dollars", 3, "kg", "Ann", 9, "dollars", 4, "kg"
        ),
        purchase_template.format("Ana", 12, 5),
        "why not?",
        "12 + 7 = ?",
    ]
    texts = [
        "First, define Kolmogorov-Smirnov statistic and go on.",
        payment_template.format("Lee", 8, "euros", 2, "lb", "Mo", 11, "euros", 6, "lb"),
        *(prefix + purchase_template.format("Bob", 30, 7) for prefix in CONTEXT_TEXTS),
        "so why not add 12 + 7, or 3 + 4?",
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(documents(enumerate(texts)), benchmark_df).orderBy("doc_id")
    actual = leaks_df.select(
        "contaminated", "leaks.item_id", "weak_matches.item_id"
    ).collect()
    expected_leaks = [
        (True, [item_id], []) for item_id in (0, 1, *[2] * len(CONTEXT_TEXTS))
    ]
    assert [tuple(row) for row in actual] == [*expected_leaks, (False, [], [3, 4])]


@pytest.mark.parametrize(
    "stem, hits_each", [(STEM, 0), (LONG_STEM, 2 * 10)], ids=["short", "long"]
)
def test_shared_stem_does_not_cause_join_fanout(spark, documents, stem, hits_each):
    items = [(i, stem + f" item{i}" * 9) for i in range(300)]
    index = LeakIndex(spark.createDataFrame(items, BENCHMARK_SCHEMA), LeakRules())
    excerpts = _find_candidate_excerpts(
        documents((i, f"{stem} text{i}") for i in range(200)), index, 8
    )
    assert _find_seed_hits(excerpts, index).count() == 200 * hits_each


@pytest.mark.parametrize("n_rows, n_items", [(99, 99), (99, 0), (0, 99)])
def test_handles_edge_cases_and_empty_input(spark, documents, n_rows, n_items):
    clean = edge_case_rows()[:n_rows]
    contaminated = [
        (doc_id, f"{text or ''} {ORIGINAL_QUESTION}") for doc_id, text in clean
    ]
    items = [
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (1, None),
        (2, ""),
        (3, "?!"),
    ][:n_items]
    input_df = with_conflicting_columns(documents(clean + contaminated))
    result_df = drop_contaminated(
        input_df,
        with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA)),
    )
    assert result_df.columns == input_df.columns
    assert to_multiset(row[:2] for row in result_df.collect()) == to_multiset(
        clean if items else clean + contaminated
    )
