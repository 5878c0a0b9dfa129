"""URL filtering with rules that are indexed by their rarest literal token.

Each rule lists the complete tokens a matching URL must contain and is indexed by the one that is
rarest in the corpus. A URL's tokens are used to look up a few candidate rules, and only their
regular expressions are evaluated, so the cost per URL barely grows with the number of rules.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from linkrank.llm.rows import text_or_empty
from linkrank.llm.workers import prepare_workers

Verdict = Literal["allow", "block"]

# Rules are broadcast to every worker, so larger rule lists are rejected.
MAX_RULE_BYTES = 64 << 20

_TOKEN = "[a-z0-9]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_WILDCARDS = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VERDICT_TYPE = pa.struct(
    {"rule": pa.string(), "verdict": pa.string(), "pattern": pa.string()}
)


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule name shown in the output."""
        return self.host + self.path

    def tokens(self) -> list[str]:
        """Return the required tokens, excluding a trailing path token that may be only a prefix."""
        literal = f"{self.host}/{self.path}".translate(_LOWER_CASE)
        return re.findall(rf"{_TOKEN}(?=[^a-z0-9])", literal)

    def fits(self, url: str, host: str, path: str) -> bool:
        """Return whether the URL matches this rule."""
        return self._expression.match(f"{host}?{path}") is not None

    @cached_property
    def _expression(self) -> re.Pattern[str]:
        host = re.escape(self.host.translate(_LOWER_CASE))
        return re.compile(rf"(?:[^?]*\.)?{host}\?{re.escape(self.path)}")


@dataclass(frozen=True)
class PatternRule:
    """Matches the pattern ``name`` in the URL (or its host if ``host_only``), ignoring ASCII case.

    ``*`` matches any text, and ``^`` matches the start, the end or a non-alphanumeric character.
    """

    verdict: Verdict
    name: str
    host_only: bool = False

    def tokens(self) -> list[str]:
        """Return the required tokens, excluding those next to ``*`` or at either end of the pattern."""
        literal = self.name.translate(_LOWER_CASE)
        return re.findall(rf"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])", literal)

    def fits(self, url: str, host: str, path: str) -> bool:
        """Return whether the URL matches this rule."""
        return self._expression.search(host if self.host_only else url) is not None

    @cached_property
    def _expression(self) -> re.Pattern[str]:
        pattern = self.name.translate(_LOWER_CASE)
        return re.compile(
            "".join(_WILDCARDS.get(c, re.escape(c)) for c in pattern), re.DOTALL
        )


Rule = SiteRule | PatternRule

# Keywords in the host names of gambling, adult, pharmacy, advertising and spam sites.
_SPAM_WORDS = (
    "casino bets betting poker adult porn xxx pills viagra ads adserver spam".split()
)
SPAM_RULES = tuple(
    PatternRule("block", f"^{word}^", host_only=True) for word in _SPAM_WORDS
)


class RuleIndex:
    """An inverted index of rules by rarest token. Rules without tokens are always candidates."""

    def __init__(self, rules: Iterable[Rule], token_counts: Mapping[str, int]) -> None:
        self._rules: dict[str, list[Rule]] = defaultdict(list)
        for rule in rules:
            rarest_token = min(
                rule.tokens(),
                key=lambda token: (
                    token_counts.get(token, 0),
                    len(self._rules.get(token, ())),
                ),
                default="",
            )
            self._rules[rarest_token].append(rule)

    def candidates(self, url: str) -> list[Rule]:
        """Return the rules that may match a lower-case URL."""
        tokens = {"", *re.findall(_TOKEN, url)}
        return [rule for token in tokens for rule in self._rules.get(token, ())]

    def best(self, url: str, host: str, path: str) -> Rule | None:
        """Return the highest-priority match: prefer site rules, then longer names, then ``block``."""
        return max(
            (rule for rule in self.candidates(url) if rule.fits(url, host, path)),
            key=lambda rule: (
                isinstance(rule, SiteRule),
                len(rule.name),
                rule.verdict,
                rule.name,
            ),
            default=None,
        )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: Verdict = "allow"
) -> DataFrame:
    """Add or replace the ``host, path, rule, verdict, pattern`` columns based on ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is lower-cased; the
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    ``rule`` or ``pattern`` names the highest-priority site or pattern rule (see `RuleIndex.best`).
    If no rule matches, the verdict is ``default``. Rows, including duplicates, are evaluated
    independently.
    """
    if {default, *(rule.verdict for rule in rules)} - {"allow", "block"}:
        raise ValueError("a verdict is either allow or block")
    if sum(len(rule.name.encode()) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the rules take more than {MAX_RULE_BYTES} bytes")
    spark = pages.sparkSession
    prepare_workers(spark)
    index = spark.sparkContext.broadcast(RuleIndex(rules, _count_tokens(pages, rules)))

    @arrow_udf("rule STRING, verdict STRING, pattern STRING")
    def match_rules(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        columns = (
            column.to_pylist() for column in (pc.ascii_lower(urls), hosts, paths)
        )
        return pa.array(
            [_build_verdict(rule, default) for rule in map(index.value.best, *columns)],
            _VERDICT_TYPE,
        )

    url = make_valid_utf8(text_or_empty("url"))
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    result = match_rules(url, host, path)
    return pages.withColumns(
        {"host": host, "path": path, **{n: result[n] for n in _VERDICT_TYPE.names}}
    )


def _build_verdict(rule: Rule | None, default: Verdict) -> dict[str, str]:
    if rule is None:
        return {"verdict": default}
    return {
        "verdict": rule.verdict,
        "rule" if isinstance(rule, SiteRule) else "pattern": rule.name,
    }


def _count_tokens(pages: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count rule tokens across all URLs. The collected result is bounded by the size of the rules."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens()}), pa.string()
    )
    rule_tokens = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
    url_token = explode(regexp_extract_all(_lower_ascii(col("url")), lit(_TOKEN), 0))
    matched = pages.select(url_token.alias("token")).join(
        broadcast(rule_tokens), "token", "left_semi"
    )
    return dict(matched.groupBy("token").count().collect())


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
