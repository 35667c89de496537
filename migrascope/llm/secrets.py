"""Secret scan over a trigram inverted index, with DataFrame functions only.

From each rule's regular expression follows which trigrams a text must hold to match it.  A postings table
lists the documents of each such trigram; intersecting the postings leaves few candidates per rule, and only
these are scanned with the expression.  Rules without mandatory trigrams scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op, _parser

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from migrascope.sources.tables import load


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"(?<![a-z])[a-z]+://[^/\s:@]+:[^/\s:@]+@"),
)

#: A literal run may have this many spellings (from alternatives and optional letters) before it is given up.
SPELLINGS = 64


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams, in lower case, that every match of ``pattern`` holds.

    The query is true for a text if, in each of its clauses, all trigrams of at least one alternative occur.
    No clause means that nothing is mandatory.
    """
    clauses: list[list[set[str]]] = []

    def close(runs: set[str]) -> None:
        if min(map(len, runs)) >= 3:
            clauses.append([{run[i : i + 3] for i in range(len(run) - 2)} for run in sorted(runs)])

    def spell(items) -> set[str] | None:
        """All strings that ``items`` can match, if they are few."""
        found = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                nexts = {chr(value).lower()}
            elif kind is op.SUBPATTERN:
                nexts = spell(value[3])
            elif kind is op.BRANCH:
                parts = [spell(part) for part in value[1]]
                nexts = None if None in parts else set().union(*parts)
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                nexts = {chr(v).lower() for _, v in value}
            elif kind is op.MAX_REPEAT and value[1] == 1:
                inner = spell(value[2])
                nexts = inner and inner | ({""} if value[0] == 0 else set())
            else:
                return None
            found = nexts and {a + b for a in found for b in nexts}
            if not found or len(found) > SPELLINGS:
                return None
        return found

    runs = {""}
    for item in _parser.parse(pattern):
        more = spell([item])
        joined = more and {a + b for a in runs for b in more}
        if joined and len(joined) <= SPELLINGS:
            runs = joined
        else:
            close(runs)
            runs = more or {""}
    close(runs)
    return clauses


def build_index(docs: DataFrame, rules: tuple[Rule, ...], text: str, key: str) -> DataFrame:
    """Postings (trigram, key) of the trigrams that the rules ask for."""
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for option in clause for t in option})
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    held = F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in wanted)))
    return docs.select(F.explode(held).alias("trigram"), F.col(key).alias("posted key"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(posted key, suspected rules): the rules whose trigram query a document meets, from its postings."""
    held = index.groupBy("posted key").agg(F.collect_set("trigram").alias("held"))

    def meets(rule: Rule) -> Column:
        found = F.lit(True)
        for clause in trigram_query(rule.pattern):
            any_of = F.lit(False)
            for option in clause:
                any_of |= F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(option))))) == len(option)
            found &= any_of
        return found

    sifted = [r for r in rules if trigram_query(r.pattern)]
    suspected = F.array_compact(F.array(*(F.when(meets(r), F.lit(r.kind)) for r in sifted)))
    return held.select("posted key", suspected.alias("suspected rules")).where(F.size("suspected rules") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches: the text between matches and the matches themselves give the positions."""
    kind = "array<struct<start:int,rank:int,kind:string,end:int>>"
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        whole.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        good = F.length(part["value"]) >= rule.least
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(good, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"),
        )

    none = F.array().cast(kind)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(whole) > 0, F.aggregate(parts, start, add)["found"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with a last column ``secrets``: array of (start, rank, kind, end), ascending.

    Positions count code points, ``end`` is exclusive and ``rank`` is the rule's place in ``rules``.  Matches
    of one rule never overlap; those of different rules may.  Whole texts are searched; null and empty texts
    have no secrets; repeated rows and null keys are searched like any other.  A column already named
    ``secrets`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    found = candidates(build_index(docs, rules, text, key), rules)
    body, suspected = F.coalesce(F.col(text), F.lit("")), F.col("suspected rules")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = [
        F.when(F.array_contains(suspected, r.kind), _spans(body, r, i)).otherwise(none)
        if trigram_query(r.pattern)
        else _spans(body, r, i)
        for i, r in enumerate(rules)
    ]
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("posted key")), "left")
    return joined.select(*kept, F.array_sort(F.flatten(F.array(*spans))).alias("secrets"))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with every span of ``secrets`` replaced by its kind in angle brackets; overlaps become one."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, end)).otherwise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(load(spark, tables, "documents").select("doc_id", "text"))
    basic = [r.kind for r in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(basic))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
