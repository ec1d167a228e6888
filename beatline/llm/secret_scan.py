"""Secrets in texts, found through a trigram index and confirmed by regular expressions.

Every rule's pattern is turned into a Boolean query over the three-letter
sequences that any match must contain. An inverted index holds, for the trigrams
that the rules ask for, the documents in which they occur. Intersecting its
postings leaves few candidates, and only those are searched with the full
pattern. A rule whose matches share no trigram is run over every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import staged, whole_text

# Alternatives followed at once while reading a pattern.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` may hold one group around the value; shorter values do not count."""

    kind: str
    pattern: str
    value_group: int = 0
    least_value: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=1,
        least_value=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def required_trigrams(pattern: str) -> list[frozenset[frozenset[str]]]:
    """What a match must contain, in lower case: every item of the list holds by
    one of its sets, all trigrams of which occur. An empty list asks nothing."""
    clauses: list[frozenset[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        options = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
        if all(options):
            clauses.append(options)

    def read(items) -> set[str] | None:
        """All strings the items match, or None if they are too many to list."""
        found = {""}
        for kind, value in items:
            name, more = str(kind), None  # None: classes and long repeats
            if name == "LITERAL":
                more = {chr(value).lower()}
            elif name == "SUBPATTERN":
                more = read(value[3])
            elif name == "BRANCH":
                parts = [read(part) for part in value[1]]
                more = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                part = read(value[2])
                more = None if part is None else part | {""}
            if more is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    strings = {""}
    for item in re._parser.parse(pattern):
        more = read([item])
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            close(strings)
            strings = {""} if more is None else more
        else:
            strings = {a + b for a, b in product(strings, more)}
    close(strings)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """Postings ``trigram``, ``doc_id`` for the given lower-case trigrams."""
    low = F.lower(whole_text(text))
    found = F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams))
    rows = docs.select("doc_id", low.alias("low")).select("doc_id", F.explode(F.array_compact(found)).alias("trigram"))
    return rows.select("trigram", "doc_id")


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules whose trigram query each document meets."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def met(options: frozenset[frozenset[str]]) -> Column:
        sides = [F.size(F.array_except(F.array(*map(F.lit, sorted(o))), F.col("held"))) == 0 for o in sorted(options, key=sorted)]
        return _any(sides)

    def asked(rule: Rule) -> Column:
        every = F.lit(True)
        for clause in required_trigrams(rule.pattern):
            every = every & met(clause)
        return F.when(every, F.lit(rule.kind))

    kinds = F.array_compact(F.array(*map(asked, rules)))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _any(conditions: list[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found | condition
    return found


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches: array of (start, order, end, kind), end exclusive.

    The texts between matches and the matches themselves take turns, so running
    sums of their lengths give every position in code points.
    """
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value_group))
    sizes = F.transform(
        F.arrays_zip(between.alias("gap"), whole.alias("whole"), value.alias("value")),
        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("whole"), F.length(x["value"]).alias("value")),
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.coalesce(x["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = x["value"] >= F.lit(rule.least_value)
        spans = F.when(long_enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, state, step, lambda done: done["spans"])).otherwise(empty)


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    ``spans`` is an array of (start, rank, end, kind) by start, then by the
    order of the rules; positions are code points, the end is exclusive. A null
    or blank text has no spans. Rows with a null or repeated id are searched like
    any other. An empty table gives no rows; other columns are ignored.
    """
    ranks = {rule.kind: i for i, rule in enumerate(rules)}
    indexed = [rule for rule in rules if required_trigrams(rule.pattern)]
    scanned = [rule for rule in rules if not required_trigrams(rule.pattern)]
    asked = sorted({t for r in indexed for clause in required_trigrams(r.pattern) for option in clause for t in option})
    found = staged(candidates(trigram_index(docs, asked, text), indexed), "secret-candidates")
    # never broadcast: the plan, and so the disk it needs, stay the same at every size
    found = found.hint("merge").alias("found")
    here = docs.select("doc_id", whole_text(text).alias("text")).alias("here")
    rows = here.join(found, F.col("here.doc_id").eqNullSafe(F.col("found.doc_id")), "left").select("here.doc_id", "text", "kinds")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    parts = [matches(F.col("text"), rule, ranks[rule.kind]) for rule in scanned]
    parts += [
        F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule, ranks[rule.kind])).otherwise(none)
        for rule in indexed
    ]
    return rows.select("doc_id", F.array_sort(F.concat(*parts)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
