"""URL filtering by host rules and a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass; a hit
counts only where the term stands alone between other characters than letters
and digits.  One strict term anywhere in a URL blocks it, and so do several
distinct soft terms before its query, which often holds words of mere tracking.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.url_terms import soft_terms, strict_terms
from kestrel.sources.files import read_table

#: So many distinct soft terms block a URL.
SOFT_HITS = 2
#: Verdicts by host and path; a rule holds for subdomains, and the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path) of a URL; both are empty without a scheme separator."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    end = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    path = rest[end:].partition("#")[0].partition("?")[0]
    return rest[:end].translate(_LOWER), path


class UrlJudge:
    """Judges hosts and paths by rules first and by the vocabulary else."""

    def __init__(self, rules: Mapping[str, str], strict: Sequence[str], soft: Sequence[str], soft_hits: int) -> None:
        self.soft_hits, self.by_host = soft_hits, {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))
        self.terms = ahocorasick.Automaton()
        for entries, is_strict in ((soft, False), (strict, True)):
            for forms in entries:
                for form in forms.split():
                    self.terms.add_word(form, (len(form), forms, is_strict))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, with its verdict."""
        labels = host.split(".")
        hosts = (".".join(labels[i:]) for i in range(len(labels)))
        fitting = [(rule, verdict) for h in hosts for start, rule, verdict in self.by_host.get(h, ()) if path.startswith(start)]
        return max(fitting, key=lambda x: len(x[0]), default=(None, None))

    def hits(self, text: str) -> tuple[int, int]:
        """How many distinct strict and soft terms stand alone in the text."""
        found = set()
        for end, (length, forms, strict) in self.terms.iter(text):
            start = end - length
            if not (start >= 0 and text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
                found.add((forms, strict))
        strict_hits = sum(strict for _, strict in found)
        return strict_hits, len(found) - strict_hits

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, int, int]:
        host, path = split_url(url)
        rule, verdict = self.rule(host, path)
        strict, _ = self.hits(unquote(url or "").lower())
        page = host + path or re.split("[?#]", url or "", maxsplit=1)[0]
        _, soft = self.hits(unquote(page).lower())
        return host, path, rule, verdict or ("block" if strict or soft >= self.soft_hits else "allow"), strict, soft


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Sequence[str] | None = None,
               soft: Sequence[str] | None = None, soft_hits: int = SOFT_HITS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, strict_hits, soft_hits.

    ``strict`` and ``soft`` replace the package's vocabulary; an entry may hold
    several forms of a term, separated by spaces, which count once.

    A null URL is allowed.  One without ``://`` has an empty host and path, so
    that only the vocabulary judges it.  Terms may be percent-encoded.
    ``rule`` is null where the vocabulary decided.  Other columns are ignored.
    """
    strict = strict_terms() if strict is None else strict
    soft = soft_terms() if soft is None else soft

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, strict, soft, soft_hits)
        names = ["page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
        for batch in batches:
            if len(batch):
                rows = zip(*map(judge.judge, batch.column(1).to_pylist()), strict=True)
                kinds = [pa.string()] * 4 + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows, kinds)], names=names)

    return pages.select("page_id", "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, strict_hits int, soft_hits int")


def run_judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every URL of the pages table."""
    return judge_urls(read_table(spark, base_dir, "pages"))
