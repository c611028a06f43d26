"""Judge page addresses with a bit-parallel wildcard automaton.

All glob patterns are packed side by side into 64-bit words, one bit per state.
One step per character moves every pattern of every address at once: shift, mask
by the character, and keep the states that a `*` lets wait. In a pattern, `*`
stands for any characters, but before the first `/` for those of the host only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bytetext


class SiteRule(NamedTuple):
    """Holds for a host and its subdomains where the path begins as given."""

    host: str
    path: str
    verdict: str

    def globs(self) -> tuple[str, str]:
        return f"{self.host}{self.path}*", f"*.{self.host}{self.path}*"


SITE_RULES = (
    SiteRule("org", "/", "allow"),
    SiteRule("example.org", "/es/", "block"),
    SiteRule("example.org", "/en/1", "block"),
    SiteRule("com", "/fr/", "allow"),
    SiteRule("com", "/de/", "block"),
)

#: Addresses that no site rule decides are blocked if one of these fits, and else allowed.
BLOCKED_GLOBS = (
    "*spam*/*", "*pills*/*", "*casino*/*", "*porn*/*", "*warez*/*", "ads-*/*", "*.ads-*/*", "ads.*/*", "*.ads.*/*",
    "*/ads/*", "*/login*", "*/wp-admin/*", "*.exe", "*.zip",
)


class GlobAutomaton:
    """Finds for each text the first of several patterns that fits all of it."""

    def __init__(self, globs: list[str]):
        letters, stars, ends, patterns = [], [], [], [g.encode() for g in globs]
        for glob in patterns:
            letters.append(None)
            slash = False
            for byte in glob:
                if byte == ord("*"):
                    stars.append((len(letters) - 1, slash))
                else:
                    letters.append(byte)
                    slash |= byte == ord("/")
            ends.append(len(letters) - 1)
        self.ends = np.array(ends, np.int64)
        self.starts = np.array([0, *(e + 1 for e in ends[:-1])], np.int64)
        words = len(letters) // 64 + 1
        self.enter, self.wait = np.zeros((2, 256, words), np.uint64)
        for state, byte in enumerate(letters):
            if byte is not None:
                self.enter[byte, state // 64] |= np.uint64(1 << state % 64)
        for state, anywhere in stars:
            self.wait[:, state // 64] |= np.uint64(1 << state % 64)
            if not anywhere:
                self.wait[ord("/"), state // 64] &= ~np.uint64(1 << state % 64)

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of the first pattern that fits each row of bytes, or -1."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        begin, size = offsets[:-1][order], size[order]
        active = np.searchsorted(-size, -np.arange(1, int(size.max(initial=0)) + 1), "right")
        state = np.zeros((len(order), self.enter.shape[1]), np.uint64)
        for start in self.starts:
            state[:, start // 64] |= np.uint64(1 << int(start) % 64)
        for place, rows in enumerate(active):
            now, byte = state[:rows], data[begin[:rows] + place]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:rows] = moved & self.enter[byte] | now & self.wait[byte]
        fits = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1) > 0
        found = np.empty(len(order), np.int64)
        found[order] = np.where(fits.any(1), fits.argmax(1), -1)
        return found


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Add host, path, rule (a site rule as `host/path`, or null), verdict and glob (the pattern that decided).

    The longest fitting site rule wins. A null url, or one without `://`, has an
    empty host and path, fits no rule and is allowed. Columns of these names are replaced.
    """
    rules = sorted(rules, key=lambda r: -len(r.host + r.path))
    decided = [(g, r.host + r.path, r.verdict) for r in rules for g in r.globs()] + [(g, None, "block") for g in blocked]
    automaton = GlobAutomaton([g for g, _, _ in decided])

    @F.pandas_udf("int")
    def first_match(addresses: pd.Series) -> pd.Series:
        found = [automaton.first_match(data, offsets) for _, data, offsets in bytetext.runs(pa.array(addresses, pa.string()))]
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *found]))

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), capitals, capitals.lower())
    named = pages.withColumns({"host": host, "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)})
    place = F.col("glob") + 1

    def listed(column: int) -> F.Column:
        return F.get(F.array(*(F.lit(x[column]).cast("string") for x in decided)), F.col("glob"))

    matched = named.withColumn("glob", first_match(F.concat("host", "path")))
    return matched.withColumns(
        {"rule": F.when(place > 0, listed(1)), "verdict": F.coalesce(F.when(place > 0, listed(2)), F.lit("allow")), "glob": F.when(place > 0, listed(0))}
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "glob")
