import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_docs_with_ids,
    split_words,
)
from tillbook.llm.repetition import evaluate_repetition


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
    }
    for n in range(5, 11):
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        duplicate_positions = {
            start + offset
            for starts in starts_by_ngram.values()
            for start in starts[1:]
            for offset in range(n)
        }
        metrics[f"dup_{n}gram_chars"] = sum(
            len(words[position]) for position in duplicate_positions
        )
        if n == 8:
            first_occurrence_positions = {
                starts[0] + offset
                for starts in starts_by_ngram.values()
                if starts[1:]
                for offset in range(n)
            }
            metrics["n_repeat_words"] = len(
                first_occurrence_positions | duplicate_positions
            )
    return metrics


def make_numbered_words(start, stop):
    return " ".join(f"w{number:03d}" for number in range(start, stop))


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    lines = [
        generate_text(rng, rng.randrange(14), language)
        for language in ("ka", "ле")
        for _ in range(6)
    ]
    lines += [
        " ",
        lines[0] + " ",
        "y" * 40 + "a",
        "y" * 40 + "b",
        "z" * 20 + "a",
        "z" * 20 + "b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)),
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(40)] + [
        "la " * 9,
        "la " * 8,
        "la " * 8,
    ]
    for row in evaluate_repetition(documents(spark, texts)).collect():
        expected = brute_force_metrics(row.text)
        assert {name: row[name] for name in expected} == expected


def test_rules_pass_at_threshold_and_fail_beyond_it(spark):
    expected_by_text = {
        make_numbered_words(0, 19): (True, ["n_words"]),
        make_numbered_words(0, 20): (False, []),
        f"{make_numbered_words(0, 90)} {make_numbered_words(0, 10)}": (False, []),
        f"{make_numbered_words(0, 89)} {make_numbered_words(0, 10)}": (
            False,
            ["dup_10gram_chars"],
        ),
        f"{make_numbered_words(0, 50)}\nhome\nhome": (False, ["n_dup_lines"]),
    }
    rows = evaluate_repetition(documents(spark, expected_by_text)).collect()
    assert {
        row.text: (row.base_failed, row.failed_rules) for row in rows
    } == expected_by_text
    assert all(row.kept == (not row.failed_rules) for row in rows)
    boundary_texts = [
        f"{make_numbered_words(0, size)} {make_numbered_words(0, 15)}"
        for size in (85, 84)
    ]
    assert [
        row.base_failed
        for row in evaluate_repetition(documents(spark, boundary_texts)).collect()
    ] == [False, True]


def test_text_exceeding_slice_size_is_not_truncated(spark):
    text = " ".join(f"word{number}" for number in [*range(500_000), *range(8)])
    rows = (
        evaluate_repetition(documents(spark, ["short", text, "short"]).coalesce(1))
        .drop("text")
        .collect()
    )
    assert [(row.n_words, row.n_repeat_words) for row in rows] == [
        (1, 0),
        (500_008, 16),
        (1, 0),
    ]


def test_handles_duplicate_rows_column_collisions_invalid_utf8_and_empty_input(spark):
    docs = create_docs_with_ids(spark, [(None, "a b"), (None, "a b")]).selectExpr(
        "*", "'x' AS kept", "7 AS annotations"
    )
    result = evaluate_repetition(docs)
    assert (
        result.select("doc_id", "n_words", "kept", "annotations").collect()
        == [(None, 2, False, 7)] * 2
    )
    assert evaluate_repetition(docs.where("false")).collect() == []
    assert evaluate_repetition(spark.sql("SELECT string(X'61FF62') AS text")).select(
        "word_chars"
    ).first() == (3,)
