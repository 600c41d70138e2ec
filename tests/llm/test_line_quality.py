import re
from collections import Counter, defaultdict
from itertools import zip_longest

from spokehouse.llm.line_quality import evaluate_quality
from spokehouse.llm.queries import document_quality
from tests.llm.corpora import (
    assert_rows_equal,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words_of,
)

COLUMNS = ("doc_id", "text", "source")


def normalize_line(line):
    return re.sub("[0-9]+", "0", " ".join(words_of(line.lower())))


def compute_text_metrics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force(rows):
    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_host[host].add(text)
            texts_by_line[host, normalize_line(line)].add(text)
    for doc_id, text, host in rows:
        lines, metrics = (text or "").split("\n"), compute_text_metrics(text or "")
        clean_lines = [
            line
            for line in lines
            if len(texts_by_line[host, normalize_line(line)])
            <= max(5, len(texts_by_host[host]) / 100)
        ]
        n_words = metrics[0]
        n_words_left = len(words_of("\n".join(clean_lines)))
        base_failed = n_words < 50 or 2 * metrics[-1] > n_words
        result = (
            base_failed,
            not base_failed and n_words_left >= 50 and 2 * n_words_left >= n_words,
            len(lines) - len(clean_lines),
            n_words_left,
        )
        yield doc_id, text and "\n".join(clean_lines), *metrics, *result


def test_removes_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    notice = generate_text(1, 70)
    rows = [
        (n, f"Page  {n} of 9\n{generate_text(10 + n, 100)}\n\n{notice}", "a")
        for n in range(6)
    ]
    rows += [
        (6, f"{generate_text(20, 60)}\n{notice}", "a"),
        (7, f"PAGE 3 OF 9\n{notice}", "b"),
    ]
    rows += [(10 + n, generate_text(30, 80), "a") for n in range(8)]
    results = {
        row.doc_id: row
        for row in evaluate_quality(table(spark, rows, COLUMNS)).collect()
    }
    assert (results[0].text, results[0].n_frequent_lines, results[0].kept) == (
        f"{generate_text(10, 100)}\n",
        2,
        True,
    )
    assert (results[6].base_failed, results[6].kept, results[6].n_words_left) == (
        False,
        False,
        60,
    )
    assert all(
        results[doc_id].kept and not results[doc_id].n_frequent_lines
        for doc_id in (7, *range(10, 18))
    )


def test_removes_lines_from_large_host_only_above_one_percent_document_frequency(spark):
    footers = ["Seven have this"] * 7 + ["Eight have this"] * 8
    texts = [
        f"{generate_text(n, 60)}\n{footer}"
        for n, footer in zip_longest(range(700), footers, fillvalue="")
    ]
    rows = [(n, text, "large") for n, text in enumerate(texts)]
    rows += [(1000 + n, text, "small") for n, text in enumerate(texts[:20])]
    result_df = evaluate_quality(table(spark, rows, COLUMNS))
    assert {row.doc_id for row in result_df.collect() if row.n_frequent_lines} == {
        *range(7, 15),
        *range(1000, 1015),
    }
    assert_rows_equal(result_df, brute_force(rows))


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        (doc_id, text, None if i % 2 else "a")
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(100 + n, 45 + n)}\n# Share\tthis |\r\n \n \n# Share\tthis |\r",
            None,
        )
        for n in range(8)
    ]
    rows += [(200, "a b c a b c", "b"), (201, "a a a a", "b"), (202, "a a a", "b")]
    assert_rows_equal(evaluate_quality(table(spark, rows, COLUMNS)), brute_force(rows))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about nine pairs collide on the hash used for the initial sort.
    text = " ".join(f"w{i}" for i in (*range(400_000), 7, 8, 9))
    result_df = evaluate_quality(table(spark, [(1, text, "a")], COLUMNS))
    assert_rows_equal(result_df.select("n_words", "n_repeat_words"), [(400_003, 6)])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [], COLUMNS)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in brute_force(
            read_sample_rows(sample_dir, columns=COLUMNS)
        )
    ]
    assert_rows_equal(document_quality(spark, sample_dir), expected)
