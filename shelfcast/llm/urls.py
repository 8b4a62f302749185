"""URL allow/block filtering with site rules and glob patterns, both matched by the Shift-And automaton."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    try_url_decode,
    when,
)

from shelfcast.llm.arrays import to_struct_array
from shelfcast.llm.batches import apply_arrow_udf
from shelfcast.llm.globs import NO_MATCH, GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class GlobRule(NamedTuple):
    verdict: str
    pattern: str


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def as_glob(self) -> GlobRule:
        path_glob = f"{escape(self.path)}**" if self.path else "{,/**}"
        return GlobRule(self.verdict, f"{{,*.}}{escape(self.host.lower())}{path_glob}")


def _block_host_keywords(keywords: str) -> GlobRule:
    return GlobRule(BLOCK, f"{{,*[.-]}}{{{keywords}}}{{,[.-]*}}/**")


# Block gambling, adult, pharma, spam and tracking hosts by keyword, followed by downloads and account pages.
DEFAULT_BLOCK_RULES = (
    _block_host_keywords("bets,betting,casino,poker"),
    _block_host_keywords("adult,escort,porn,xxx"),
    _block_host_keywords("pills,viagra"),
    _block_host_keywords("linkfarm,spam"),
    _block_host_keywords("ads,adserver,tracker"),
    GlobRule(BLOCK, "*/**.{apk,dmg,exe,iso,torrent,zip}"),
    GlobRule(BLOCK, "*{,/**}/{cart,checkout,login,signup,wp-admin}{,/**}"),
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1),
        _CAPITALS,
        _CAPITALS.lower(),
    )


def path_of(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def canonical_url(host: Column, path: Column) -> Column:
    """Return the lowercased host and percent-decoded path, collapsing repeated slashes. An empty path becomes ``/``."""
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return lower(
        concat(
            normalize_host(host),
            regexp_replace(concat(lit("/"), decoded_path), "//+", "/"),
        )
    )


def _match_first_rule(
    url: Column, rules: Sequence[GlobRule], rule_names: Sequence[str]
) -> Column:
    """Return the ``name`` and ``verdict`` of the first rule that fully matches ``url``, or nulls if none does."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    automaton = GlobAutomaton.compile([rule.pattern for rule in rules])
    rule_names, verdicts = pa.array(rule_names, pa.string()), pa.array(
        [rule.verdict for rule in rules], pa.string()
    )

    def match_urls(urls: pa.Array) -> pa.StructArray:
        rule_indices = automaton.first_match(urls)
        rule_indices = pa.array(rule_indices, mask=rule_indices == NO_MATCH)
        return to_struct_array(
            name=rule_names.take(rule_indices), verdict=verdicts.take(rule_indices)
        )

    return apply_arrow_udf(match_urls, "name string, verdict string", url)


def evaluate_urls(
    pages_df: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = DEFAULT_BLOCK_RULES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the site ``rule``, ``verdict`` and glob ``pattern`` for each ``url``.

    The longest matching site rule takes precedence, with block rules winning ties. Otherwise the first glob that
    matches the canonical URL applies, and the default is to allow. A null or hostless URL is blocked and gets an
    empty host. Each input row produces one output row regardless of its ID; other columns are dropped.
    No shuffle is required.
    """
    site_rules = sorted(
        site_rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    host, path = col("host"), col("path")
    site_match = _match_first_rule(
        concat(host, path),
        [rule.as_glob() for rule in site_rules],
        [str(rule) for rule in site_rules],
    )
    glob_match = _match_first_rule(
        canonical_url(host, path), glob_rules, [rule.pattern for rule in glob_rules]
    )
    verdict = coalesce(
        "site.verdict", "glob.verdict", when(host == "", BLOCK).otherwise(ALLOW)
    )
    return (
        pages_df.select(
            "page_id",
            extract_host(col("url")).alias("host"),
            path_of(col("url")).alias("path"),
        )
        .withColumns({"site": site_match, "glob": glob_match})
        .withColumns(
            {"rule": col("site.name"), "verdict": verdict, "pattern": col("glob.name")}
        )
        .drop("site", "glob")
    )
