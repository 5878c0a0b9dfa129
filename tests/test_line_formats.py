"""Test line parsing for dumps, rank files and the timing log. All input is synthetic."""

from __future__ import annotations

import math
import random
from contextlib import suppress

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from linkrank.functions.ranks import quote_node, unquote_node
from linkrank.functions.text import ASCII_WHITESPACE
from linkrank.operators import rank_lines, run_log, triples
from tests.support import assert_same_rows, create_lines_df

TRIPLE_LINES = {
    "<u:A>\t<p>   <u:B> .": ("<u:A>", "<p>", "<u:B>"),
    "<u:A> <p> <u:B>": ("<u:A>", "<p>", "<u:B>"),
    "\t<u:a>\v<p>\f<u:A>.\r": ("<u:a>", "<p>", "<u:A>."),
    '<u:A> <p> "two words" .': ("<u:A>", "<p>", '"two'),
    "<u:A\N{NO-BREAK SPACE}B> # <u:#>": ("<u:A\N{NO-BREAK SPACE}B>", "#", "<u:#>"),
}
SKIPPED_LINES = [None, "", " \t", "# dump started today", " #"]
MALFORMED_LINES = ["<u:A> <p>", " <u:A> "]

VALID_RANK_LINES = {
    "<u:A>\t2.5": ("tab", "u:A", 2.5),
    " 'u:A'\t -1E+2\r": ("tab", "u:A", -100.0),
    "(<u:Paris,_Texas>,3.5)": ("compact", "u:Paris,_Texas", 3.5),
    "(<u:Mercury_(planet)>,.5)": ("compact", "u:Mercury_(planet)", 0.5),
    "(<<u:A>>,12.)": ("compact", "<u:A>", 12.0),
    "(<u:A>,0,75)": ("compact", "<u:A>,0", 75.0),
    "('<u:A>\",1)": ("compact", "'<u:A>\"", 1.0),
    "(<u:N>,-NaN)": ("compact", "u:N", math.nan),
    "('<u:a\\\\b>', -INFINITY)": ("tuple", "u:a\\\\b", -math.inf),
    '("<u:O\'Hare>", +inf )': ("tuple", "u:O'Hare", math.inf),
}
REJECTED_RANK_LINES = {
    "<u:B>\toops": "bad_number",
    "(<u:B>,)": "bad_number",
    "(<u:B>,1d)": "bad_number",
    "(<u:B>,0x1p3)": "bad_number",
    "(<u:B>,\t1)": "bad_number",
    "<u:B>\t1\tretry": "bad_shape",
    "(<u:B>)": "bad_shape",
    " ('<u:B>', 1.": "bad_shape",
}

LOG_LINES = [
    "('8-plain-0', 120)",
    "('8-plain-2', 70.5)",
    " ('8-plain-2', 75.25) second try",
    "('4-plain-2', 110.)",
    "('48-keyed-12', .5)",
    "",
    None,
    "error for ('8-keyed-0', 33.3)",
    "('8-plain-2', 1.2.3)",
    "('8-plain-2', 1e3)",
    '("8-plain-2", 7)',
]


def test_dump_lines_are_classified_as_triples_malformed_or_skipped(spark):
    lines = create_lines_df(spark, [*TRIPLE_LINES, *SKIPPED_LINES, *MALFORMED_LINES])
    expected = [(line, *tokens) for line, tokens in TRIPLE_LINES.items()]
    assert_same_rows(triples.parse_triples(lines), expected)
    assert_same_rows(
        triples.get_malformed_lines(lines), [(line,) for line in MALFORMED_LINES]
    )


def test_strict_parsing_fails_only_on_malformed_lines(spark):
    valid_lines = create_lines_df(spark, [*TRIPLE_LINES, *SKIPPED_LINES])
    assert triples.parse_triples(valid_lines, strict=True).count() == len(TRIPLE_LINES)
    with pytest.raises(PySparkException, match="broken dump line: <u:A> <p>"):
        triples.parse_triples(
            create_lines_df(spark, MALFORMED_LINES[:1]), strict=True
        ).collect()


def test_long_tokens_are_not_truncated(spark):
    uri = f"<{'x,' * 50_000}>"
    links = triples.dump_links(create_lines_df(spark, [f"{uri} <p> {uri}"]))
    assert_same_rows(links, [(uri, uri)])
    ranks = rank_lines.parse_rank_lines(
        create_lines_df(spark, [f"({uri},{'0' * 50_000}1)"])
    )
    assert_same_rows(ranks.select("node", "rank"), [(uri[1:-1], 1.0)])


def test_rank_lines_are_parsed_or_rejected(spark):
    lines = create_lines_df(
        spark, [*VALID_RANK_LINES, *REJECTED_RANK_LINES, None, " \t"]
    )
    expected = [(line, *fields) for line, fields in VALID_RANK_LINES.items()]
    assert_same_rows(rank_lines.parse_rank_lines(lines), expected)
    assert_same_rows(rank_lines.get_rejected_lines(lines), REJECTED_RANK_LINES.items())


def random_texts(fragments, count=3000):
    rng = random.Random(6)
    return ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(count)]


def parse_rank_line(line):
    """Parse a rank line in pure Python, raising ValueError if it is malformed."""
    line = line.strip(ASCII_WHITESPACE)
    tuple_body = line[1:-1] if line[:1] + line[-1:] == "()" else ""
    node, rank = (
        line.split("\t") if line.count("\t") == 1 else tuple_body.rsplit(",", 1)
    )
    if rank.strip() != rank.strip(" "):
        raise ValueError(rank)
    for delimiter_pairs in (("''", '""'), ("<>",)):
        if len(node) > 1 and node[0] + node[-1] in delimiter_pairs:
            node = node[1:-1]
    return node, float(rank)


def test_parsing_random_rank_lines_matches_python_reference(spark):
    nodes = random_texts(
        [*"<>'\"(), \t", "<é>", "\N{GOTHIC LETTER AHSA}", "\N{LINE SEPARATOR}"]
    )
    ranks = random_texts([*"1123.eE+- \t", "nan", "Inf", "\N{NEXT LINE}"])
    templates = ["({},{})", " ({}, {})\r", "{}\t{}"]
    lines = {
        template.format(*pair)
        for pair in zip(nodes, ranks[::-1])
        for template in templates
    }
    expected = []
    for line in lines:
        with suppress(ValueError):
            expected.append((line, *parse_rank_line(line)))
    assert len(expected) > 500
    parsed = rank_lines.parse_rank_lines(create_lines_df(spark, lines))
    assert_same_rows(parsed.drop("dialect"), expected)


def test_node_quoting_matches_python_repr_and_round_trips(spark):
    nodes = set(random_texts([*"'\"\\$1,", "é"]))
    quoted = create_lines_df(spark, nodes).withColumn(
        "quoted", quote_node(col("value"))
    )
    round_tripped = quoted.withColumn("unquoted", unquote_node("quoted"))
    assert_same_rows(round_tripped, [(node, repr(node), node) for node in nodes])


def test_name_prefix_is_matched_literally(spark):
    lines = create_lines_df(
        spark, ["(<a.%/b_c/d>,1)", "(<ax%/e>,2)", "(<A.%/f>,3)", "(<a.%/>,4)"]
    )
    named_ranks = rank_lines.extract_named_ranks(
        rank_lines.parse_rank_lines(lines), "a.%/"
    )
    assert_same_rows(named_ranks.select("name", "rank"), [("b_c/d", 1.0), ("", 4.0)])


def test_timing_panels_are_sorted_and_labelled(spark):
    assert_same_rows(
        run_log.build_timing_panels(
            run_log.parse_timings(create_lines_df(spark, LOG_LINES))
        ),
        [
            ("class_8", 1, "8-plain-0", "plain-0", 120.0),
            ("class_8", 2, "8-plain-2", "plain-2", 75.25),
            ("class_8", 3, "8-plain-2", "plain-2", 70.5),
            ("class_8_workers_2", 1, "8-plain-2", "plain-2", 75.25),
            ("class_8_workers_2", 2, "8-plain-2", "plain-2", 70.5),
            ("class_4", 1, "4-plain-2", "plain-2", 110.0),
            ("class_4", 2, "48-keyed-12", "48-keyed-12", 0.5),
        ],
    )


def test_log_lines_round_trip(spark):
    lines = create_lines_df(
        spark,
        [
            run_log.format_log_line("compact", 1e-7),
            run_log.format_log_line("tuple", 1e17),
        ],
    )
    assert_same_rows(run_log.parse_timings(lines), [("compact", 0.0), ("tuple", 1e17)])
