"""Secrets in documents: a trigram index finds candidates, patterns verify them."""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import documents, saved


#: A pattern's required words are listed up to so many.
MOST_WORDS = 64


def _strings(kind: object, value: object) -> set[str] | None:
    """All strings, in lower case, that a part of a parsed pattern can match; None if they are too many to list."""
    match str(kind):
        case "LITERAL":
            return {chr(value).lower()}
        case "IN":
            return {chr(c).lower() for _, c in value} if all(str(k) == "LITERAL" for k, _ in value) else None
        case "SUBPATTERN":
            found = {""}
            for part in value[-1]:
                more = _strings(*part)
                if more is None or len(found) * len(more) > MOST_WORDS:
                    return None
                found = {a + b for a in found for b in more}
            return found
        case "BRANCH":
            found = [_strings("SUBPATTERN", (branch,)) for branch in value[1]]
            return None if None in found else set().union(*found)
        case "MAX_REPEAT" if tuple(value[:2]) == (0, 1):
            found = _strings("SUBPATTERN", (value[2],))
            return None if found is None else found | {""}
    return None


def required_words(pattern: str) -> tuple[str, ...]:
    """Lower-case strings of which every match of a pattern holds one; none if it has no such strings of three characters."""
    try:
        with warnings.catch_warnings():
            # Sets within sets mean something else to Spark's regular expressions.
            warnings.simplefilter("error")
            parts = re._parser.parse(pattern)
    except (re.error, Warning):
        return ()
    runs = [{""}]
    for part in parts:
        more = _strings(*part)
        if more is None or "" in more:
            runs.append({""})
        elif len(runs[-1]) * len(more) > MOST_WORDS:
            runs.append(more)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in more}
    best = max(runs, key=lambda run: (min(map(len, run)), -len(run)))
    return tuple(sorted(best)) if min(map(len, best)) >= 3 else ()


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and what a match must hold to count.

    ``value``: the group that must have ``least`` characters, 0 for the whole
    match.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1

    @cached_property
    def words(self) -> tuple[str, ...]:
        """Lower-case strings of which every match holds one; without them all texts are candidates."""
        return required_words(self.pattern)

    def trigrams(self) -> list[list[str]]:
        """Alternatives of trigrams that all stand in a text with a match."""
        return [sorted({w[i : i + 3] for i in range(len(w) - 2)}) for w in self.words]


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Only whole runs match, and shorter ones would be dropped, so the pattern itself asks for 32.
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def trigram_postings(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The inverted index: ``trigram`` and ``doc_id`` for each trigram that a rule asks for."""
    wanted = sorted({t for r in rules for words in r.trigrams() for t in words})
    found = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in wanted]
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    return lowered.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of the rules whose trigrams all have it in their postings."""
    grams = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("grams"))
    has = lambda words: reduce(Column.__and__, [F.array_contains("grams", t) for t in words])
    kinds = [F.when(reduce(Column.__or__, [has(w) for w in r.trigrams()]), F.lit(r.kind)) for r in rules if r.words]
    return grams.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, end and kind of the leftmost non-overlapping matches, in code points."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<start:int,order:int,end:int,value:int>>)").alias("spans"))

    def add(seen: Column, pair: Column) -> Column:
        begin = seen["end"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["match"])
        value = F.char_length(F.regexp_extract(pair["match"], rule.pattern, rule.value))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("end"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    found = F.aggregate(pairs, start, add, lambda seen: seen["spans"])
    return F.filter(found, lambda s: s["value"] >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Adds ``secrets`` to whole documents: an array of kind, start and end (exclusive), in code points.

    Rules with words are only tried on documents that the trigram index names;
    the others scan every text. Spans are ordered by start, then as the rules
    are. Null and empty texts have none. Rows that share a doc_id are tried for
    the candidates of each, rows without one for all rules. A column named
    ``secrets`` is replaced.
    """
    found = saved(candidates(trigram_postings(docs, rules), rules), "secret-candidates")
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,value:int>>)")
    text = F.coalesce("doc.text", F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        tried = (F.array_contains("kinds", rule.kind) | F.col("doc.doc_id").isNull()) if rule.words else F.lit(True)
        spans.append(F.when(tried & F.rlike(text, F.lit(rule.pattern)), _spans(text, rule, order)).otherwise(none))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(kinds[s["order"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "secrets"]).alias("doc"))
    return rows.join(found, F.col("doc.doc_id") == F.col("doc_id"), "left").select("doc.*", named.alias("secrets"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document of a folder."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.sha2(_listed(of(*[r.kind for r in BASE_RULES])), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
