"""Small edge-case tables for tests. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

from linkrank.sources.tables import SCHEMAS
from tests.brute_force import make_edge_case_graph
from tests.support import SEVEN_PAGE_DUMP, write_parquet

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)

EDGE_CASE_NODES = [
    "<http://Host.example/Paris,_Texas>",
    "<http://host.example/paris,_texas#top>",
    "<https://host.example:8080/O'Hare_(airport)>",
    '<http://lore.example/resource/"Quoted">',
    "<http://lore.example/resource/Both'\"\\kinds\\>",
    "<http:///no_host\N{NO-BREAK SPACE}Ä\N{LINE SEPARATOR}>",
    "<http://Ä.example?\N{GOTHIC LETTER AHSA}>",
    "<http://ä.example?\N{REPLACEMENT CHARACTER}>",
    "'quoted'",
    "_:b17",
    "<>",
]

EDGE_CASE_DUMP = [
    *SEVEN_PAGE_DUMP,
    *(
        f"{EDGE_CASE_NODES[i - 1]} <p> {node} ."
        for i, node in enumerate(EDGE_CASE_NODES)
    ),
    *(f"<u:index>\t<p>  {node}" for node in EDGE_CASE_NODES),
    *["<u:copy> <p> <u:index> ."] * 12,
    " \v<u:a>\f<p> <u:A>.\r",
    '<u:A> <p> "two words" .',
    "#<u:A> <p> <u:Z> .",
    "  # note",
    "<u:A> <p>",
    "<u:A>",
    " \t",
    "",
]

# Pages 700 and 701 have nearly the same links.
EDGE_CASE_CRAWL = [
    *make_edge_case_graph(),
    *((page, dst) for page in (700, 701) for dst in range(page - 688)),
]

_RANK_LINES = {
    "tsv/part-0": [
        "<u:A>\t2.5",
        "<u:B>\toops",
        "\t'<u:C>'\t 1e0 \r",
        "<u:D>\t1\t2",
        "u:E\t-0.0",
    ],
    "frames_keyed-4/part-0": [
        "(<u:A>,1.25)",
        "(<u:A>,4.)",
        "(<u:B>,.5)",
        "(<u:C>,+5E-1)",
        None,
    ],
    "frames_keyed-4/part-1": [
        "(<u:E>,0)",
        "(<u:N>,-NaN)",
        "(<u:F>,1e999)",
        "(,7)",
        "(<u:G>,)",
    ],
    "old run+1%/x": [
        "(<u:P,_T>,3.5)",
        "(<u:M_(p)>,3.5)",
        "(<u:A>,3.5)",
        "(<u:B>,3.5)",
        "(a,1d)",
    ],
    "tuple [2]/part": [
        "('<u:A>', 0.5)",
        '("<u:O\'H>", 4.0)',
        "('<u:B>', 0.7)",
        "junk",
        "(x)",
        "",
    ],
    "_hidden.é=1/_f": [
        "(<http://lore.example/resource/A/b_%41>,Infinity)",
        "(', 2)",
        "(<u:A>,2)",
    ],
    "tsv/.r.gz": [
        "<http://lore.example/resource/B>\t2",
        "('<http://lore.example/resource/B>', 1)",
    ],
    "_hidden.é=1/_SUCCESS": ["(<http://lore.example/resource/>,3)"],
    "twin/part-0": ["(', 2)", "(<u:A>,2.000000000001)"],
    "hopeless/part-0": ["(<u:A>,nan)", "(<u:B>,-inf)"],
    "tsv/deeper/part-0": ["(<u:Z>,99.0)"],
    "loose.txt": ["(<u:Z>,99.0)"],
}

_LOG_LINES = [
    *["('8-frames-2', 70.5)"] * 9,
    *(f"('8-frames-0', {100 + i})" for i in range(8)),
    "  ('8-frames_keyed-2', 12.) second try\t",
    "('8-frames_keyed_keyed-12', .5)",
    "('4-pairs-0002', 0)",
    "('4-pairs_keyed-0002', 3)",
    "('48-pairs-12345', 3)",
    "('-4', 3)",
    "('Frames-2', 3)",
    "error for ('8-frames-2', 33.3)",
    "error for ('16-never-2', 1)",
    "('8-frames-2', 1.2.3)",
    "('8-frames-2',5)",
    "('8-frames-2', -5)",
    "('', 5)",
    "",
    None,
]


def _make_change_rows() -> list[tuple]:
    changes = [
        ("remove", "<u:A>", "<u:B>", 0),
        ("add", "<u:A>", "<u:B>", 0),
        ("add", "<u:A>", "<u:C>", 60),
        ("remove", "<u:B>", "<u:C>", 360),
        ("add", "<u:B>", "<u:C>", -3000),
        ("remove", "<u:X>", "<u:Y>", 5),
        ("remove", "<u:G>", "<u:G>", 5),
        ("ADD", "<u:X>", "<u:Z>", 5),
        (None, "<u:X>", "<u:Z>", 5),
        ("add", None, "<u:Z>", 5),
        ("add", "<u:X>", "<u:Z>", None),
        *(
            ("add" if i % 5 < 3 else "remove", "<u:war>", "<u:A>", i // 2)
            for i in range(42)
        ),
        *(("add", "<u:new>", node, 59) for node in EDGE_CASE_NODES),
    ]
    published_at = NOON + timedelta(hours=1)
    rows = [
        (
            i,
            op,
            src,
            dst,
            None if minutes is None else NOON + timedelta(minutes=minutes),
            published_at,
        )
        for i, (op, src, dst, minutes) in enumerate(changes)
    ]
    return rows + rows[:9]


def _make_crawl_rows() -> list[tuple]:
    year_start = datetime(2025, 1, 1, tzinfo=UTC)
    timestamps = [
        year_start,
        year_start - timedelta(seconds=1),
        year_start + timedelta(days=300),
        None,
    ]
    links = [*EDGE_CASE_CRAWL, (7, None), (500, None)]
    return [(src, dst, timestamps[i % 7 % 4]) for i, (src, dst) in enumerate(links)]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, keyed by table name."""
    urls = ["u:A", "u:B", "u:A", "u:C", *(f"u:{i}" for i in range(46))]
    topics = ["art", None, "Art", "sport", None] * 5 + [
        f"rare {i % 20}" for i in range(25)
    ]
    rank_lines = [(path, line) for path, lines in _RANK_LINES.items() for line in lines]
    return {
        "link_lines": [
            (3 * i, f"f{i % 3}.nt", line)
            for i, line in enumerate([*EDGE_CASE_DUMP, None])
        ],
        "link_changes": _make_change_rows(),
        "page_links": _make_crawl_rows(),
        "page_catalog": [
            *((i, url, topics[i], None) for i, url in enumerate(urls)),
            (999, "u:B", "unlinked", NOON),
        ],
        "rank_lines": [(i, *line) for i, line in enumerate(rank_lines)],
        "run_folders": [
            ("tsv", True, NOON),
            ("frames_keyed-4", True, NOON),
            ("tuple [2]", True, NOON - timedelta(days=1)),
            ("old run+1%", True, None),
            ("twin", True, None),
            ("hopeless", False, NOON),
            ("empty", True, NOON - timedelta(days=2)),
        ],
        "run_log_lines": list(enumerate(_LOG_LINES)),
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``folder`` and return its path; tables not in ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)
