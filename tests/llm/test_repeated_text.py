from __future__ import annotations

import random

import pytest

from gainboard.llm.line_templates import remove_template_lines
from gainboard.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)

LINE = generate_text(900, 15)
PASSAGE = generate_text(901, 160)
SHORTEST = generate_text(902, 50)


@pytest.fixture(scope="module")
def passages(spark):
    texts = [
        f"{generate_text(0, 40)}\n{LINE}\n{generate_text(1, 9)} {PASSAGE} {SHORTEST}",
        f"😀 é\n  {LINE.upper().replace(' ', '  ')}\nthe end",
        f"{generate_text(2, 70)} {PASSAGE} {generate_text(3, 70)}",
        f"{generate_text(4, 20)}\nshort line\n{generate_text(5, 20)}\nshort line\n{generate_text(4, 20)}",
        *(
            f"{generate_text(n, n)} <{n} {SHORTEST} {n}> {generate_text(n + 100, 30)}"
            for n in range(10, 40)
        ),
        *(generate_text(n, 200, per_line=25) for n in range(200, 210)),
        *EDGE_CASE_TEXTS,
    ]
    return texts, collect_by_id(remove_repeated_passages(documents(spark, texts)))


def test_preserves_first_occurrence_and_unique_texts(passages):
    texts, results = passages
    for n in [0, *range(34, len(texts) - 1)]:
        assert tuple(results[n])[1:] == (texts[n], [], 0, 0)


def test_removes_duplicate_lines_ignoring_case_and_whitespace(passages):
    texts, results = passages
    assert results[1].text == "😀 é\n  \nthe end"
    assert results[1].removed == [(6, len(texts[1]) - 8)]
    assert (
        results[3].text
        == f"{generate_text(4, 20)}\nshort line\n{generate_text(5, 20)}\nshort line\n"
    )


def test_removes_entire_duplicate_passage_within_a_line(passages):
    texts, results = passages
    for n, passage in [(2, PASSAGE), *((n, SHORTEST) for n in range(4, 34))]:
        ((start, end),) = results[n].removed
        assert texts[n][start:end] == passage


def test_deduplicates_short_documents_and_paragraphs_but_not_single_short_lines(spark):
    paragraph = generate_text(700, 28, per_line=7)
    short_paragraph = generate_text(701, 6, per_line=3)
    cases = [
        (paragraph, paragraph),
        (paragraph, ""),
        (f"before\n \n{paragraph.upper()}\n\nafter", "before\n \n\n\nafter"),
        ("thank you", "thank you"),
        ("Thank  you", ""),
        ("well\n\nthank you\n\nafter", "well\n\nthank you\n\nafter"),
        (
            f"{short_paragraph}\n\nagain\n\n{short_paragraph}",
            f"{short_paragraph}\n\nagain\n\n",
        ),
    ]
    results = collect_by_id(
        remove_repeated_passages(documents(spark, [text for text, _ in cases]))
    )
    assert [results[n].text for n in range(len(cases))] == [
        expected for _, expected in cases
    ]


def find_repeated_word_indices(texts: list[str], width: int) -> list[set[int]]:
    """Return each text's word indices covered by a `width`-gram already seen in that text or an earlier one."""
    seen, repeated_indices = set(), []
    for words in map(words_of, texts):
        repeated_indices.append(set())
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen:
                repeated_indices[-1].update(range(start, start + width))
            seen.add(ngram)
    return repeated_indices


def test_removes_all_long_repeats_and_no_unique_content_from_spliced_texts(
    either_session,
):
    rng = random.Random(3)
    texts = [generate_text(0, 300)]
    for n in range(1, 120):
        words = words_of(generate_text(n, 20 * rng.randrange(3)))
        for segment in range(4):
            source = (
                words
                if len(words) > 60 and rng.random() < 0.3
                else words_of(rng.choice(texts))
            )
            start = rng.randrange(len(source) - 20)
            words += source[start : start + rng.randint(20, 120)]
            words += words_of(generate_text(1000 * n + segment, rng.choice([0, 1, 25])))
        texts.append(" ".join(words))

    results = collect_by_id(remove_repeated_passages(documents(either_session, texts)))
    must_remove = find_repeated_word_indices(texts, 50)
    may_remove = find_repeated_word_indices(texts, 30)
    assert sum(map(bool, must_remove)) > 90
    for n, text in enumerate(texts):
        spans = [
            (len(words_of(text[:start])), len(words_of(text[:end])))
            for start, end in results[n].removed
        ]
        assert (
            must_remove[n]
            <= {word_index for span in spans for word_index in range(*span)}
            <= may_remove[n]
        )


def test_removed_offsets_reproduce_output_from_original_text(passages):
    texts, results = passages
    for n, text in enumerate(texts):
        removed_offsets = {i for span in results[n].removed for i in range(*span)}
        assert "".join(
            c for i, c in enumerate(text or "") if i not in removed_offsets
        ) == (results[n].text or "")
        assert results[n].removed_chars == len(removed_offsets)


def test_tied_ranks_keep_text_and_null_ranks_sort_last(at_scale):
    result_df = remove_repeated_passages(
        documents(at_scale, [LINE] * 12, [None, 5, 5, *range(6, 15)])
    )
    assert [row.doc_id for row in result_df.collect() if row.text] == [5, 5]


@pytest.fixture(scope="module")
def templated(spark):
    def make_page(n: int) -> str:
        byline = f"Posted by {generate_text(n + 500, 3).replace(' ', '')} in the general forum"
        return f"Accept all cookies\n{generate_text(n, 90, per_line=30)}\n\n{byline}\nPage {n} of {n + 7}"

    texts = [make_page(n) for n in range(12)]
    texts += [
        f"Only four have this line\n{generate_text(n, 60)}" for n in range(20, 24)
    ]
    texts += ["A short text that is copied whole"] * 9
    texts += [
        f"Accept all cookies\n{apply_random_edits(generate_text(30, 200, per_line=20), n, 1)}"
        for n in range(7)
    ]
    texts += [f"{generate_text(n, 40)}\nAccept all cookies" for n in range(40, 60)] + [
        "Accept all cookies",
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{n} {n * n} 0.{n}\n{generate_text(n, 20)}" for n in range(70, 80)]
    return texts, collect_by_id(remove_template_lines(documents(spark, texts)))


def test_removes_recurring_templates_including_variable_fields(templated):
    _, results = templated
    for n in range(12):
        assert results[n].text == f"{generate_text(n, 90, per_line=30)}\n"
        assert results[n].dropped == [
            (0, "Accept all cookies"),
            (5, "Posted by <*> in the general forum"),
            (6, "Page <*> of <*>"),
        ]
    assert tuple(results[52])[1:3] == ("", 1)


def test_preserves_rare_lines_exact_duplicates_numeric_lines_and_edge_cases(templated):
    texts, results = templated
    for n in [*range(12, 25), *range(53, len(texts))]:
        assert tuple(results[n])[1:] == (texts[n], 0, [])


def test_removes_only_boilerplate_from_near_duplicates(templated):
    texts, results = templated
    for n in range(25, 32):
        assert results[n].text == texts[n].removeprefix("Accept all cookies\n")


def test_removes_all_boilerplate_from_boilerplate_heavy_texts(spark):
    header = generate_text(800, 24, per_line=8)
    footer = generate_text(801, 24, per_line=12)
    bodies = [generate_text(n, 32) for n in range(12)] + [
        generate_text(n, 12) for n in range(12, 24)
    ]
    # Synthetic log lines that consist almost entirely of constant text.
    log_template = "The scheduler has finished the nightly maintenance of volume {} without any complaints"
    logs = [
        "\n".join(log_template.format(10 * n + line) for line in range(8))
        for n in range(12)
    ]
    results = collect_by_id(
        remove_template_lines(
            documents(spark, [f"{header}\n{body}\n{footer}" for body in bodies] + logs)
        )
    )
    assert [tuple(results[n])[1:3] for n in range(36)] == [
        (body, 5) for body in bodies
    ] + [("", 8)] * 12


def test_template_matching_ignores_ids_and_whitespace_when_hot_keys_are_split(at_scale):
    footers = ["All rights reserved"] * 9 + [
        " All rights reserved ",
        "All  rights\treserved",
        "All rights reserved\r",
    ]
    texts = [f"{generate_text(n, 12)}\n{footer}" for n, footer in enumerate(footers)]
    results = remove_template_lines(
        documents(at_scale, texts, [None, 1, 2] * 4)
    ).collect()
    assert sorted(row.text for row in results) == sorted(
        generate_text(n, 12) for n in range(12)
    )


def test_empty_tables(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert remove_template_lines(documents(spark, [])).collect() == []
