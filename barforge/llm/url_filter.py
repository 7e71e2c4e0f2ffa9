"""Allow or block pages by a list of hosts and path beginnings.

A rule is a canonical URL: a host and the beginning of a path. It fits a page
if the page's host is the rule's or below it, and the page's path starts with
the rule's. So a page has a few canonical URLs under which a rule for it would
be listed. A blocked Bloom filter passes those that may be on the list: each
listed URL sets a few bits of one 64-bit block. What it passes is joined with
the list itself, which removes false hits, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.bloom import keep_possible

#: Verdict for pages that no rule fits.
UNLISTED = "allow"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL column; empty for a null or without ``://``."""
    rest = F.expr(f"coalesce(if(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), ''), '')")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge each page's URL: page_id, host, path, rule, verdict.

    ``rules`` has a canonical URL ``rule`` (host in lower case, then a path from
    ``/`` on) and a ``verdict``. Pages that no rule fits have a null rule and the
    verdict UNLISTED, as do pages with a null or malformed URL. Of rules that are
    equally long, the first by text wins; of a rule that is listed twice, the first
    verdict by text. Repeated pages, or null ids, are judged row by row. Other
    columns are ignored; an empty table gives an empty one.
    """
    rules = rules.filter("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    # How many labels and path characters listed URLs have: a few combinations, whatever the list's length.
    shapes = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), "[.]")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("characters"),
    ).distinct().collect()
    host, path = host_and_path("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = pages.select("host", "path").distinct()
    keys = [
        F.concat(F.substring_index("host", ".", -s["labels"]), F.left("path", F.lit(s["characters"]))) for s in shapes
    ]
    listed = urls.select("host", "path", F.explode(F.array_distinct(F.array(*keys))).alias("rule"))
    possible = keep_possible(listed, rules, "rule")
    best = (
        possible.join(rules, "rule").groupBy("host", "path")
        .agg(F.min(F.struct(-F.length("rule"), "rule", "verdict")).alias("best"))
    )
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict")
    )
