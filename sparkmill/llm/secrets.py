"""Secret scanning with a trigram index, in DataFrame operations only.

Each rule's regular expression gives a Boolean query over trigrams of lower-case
text: alternatives, each a set of trigrams that every match must contain. The
index holds, for the trigrams in use, which texts contain them; intersecting
these postings leaves the candidates of a rule, and only they are searched with
its expression. A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds matches from left to right; one counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A run of hexadecimal digits or an access key is long enough as a whole or not at
# all, so its length is part of the pattern; an assignment's value is measured after the match.
BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of other credentials.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

RULES = BASE_RULES + MORE_RULES


def _fixed_runs(parsed) -> list[list[str]]:
    """The alternatives of a parsed expression, each as its runs of fixed characters ('' parts them)."""
    found = [[""]]
    for op, arg in parsed:
        name = str(op)
        if name == "LITERAL":
            found = [runs[:-1] + [runs[-1] + chr(arg).lower()] for runs in found]
            continue
        if name == "SUBPATTERN":
            inner = _fixed_runs(arg[-1])
        elif name == "BRANCH":
            inner = [runs for branch in arg[1] for runs in _fixed_runs(branch)]
        elif name == "IN" and len(arg) <= 8 and all(str(kind) == "LITERAL" for kind, _ in arg):
            inner = [[chr(code).lower()] for _, code in arg]
        elif name == "MAX_REPEAT" and arg[0] >= 1:
            inner = [["", *runs, ""] for runs in _fixed_runs(arg[2])]
        else:
            inner = [["", ""]]
        found = [a[:-1] + [a[-1] + b[0]] + b[1:] for a in found for b in inner]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which a text must contain one whole set to match; empty if any text may match."""
    query = {frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2))
             for runs in _fixed_runs(re._parser.parse(pattern))}
    return [] if frozenset() in query else sorted(query, key=sorted)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, key)`` for each of ``trigrams`` that the lower-case text of ``(key, text)`` contains."""
    lower = texts.select("key", F.lower("text").alias("lower"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lower"), t))
    return lower.select(F.explode(present).alias("trigram"), "key")


def candidate_rules(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(key, rules)``: by intersected postings, the indexed rules whose expression may match each text."""
    terms = [(rule.kind, i, gram, len(grams)) for rule in rules
             for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    query = texts.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int")
    postings = trigram_postings(texts, sorted({t[2] for t in terms}))
    return (postings.distinct().join(F.broadcast(query), "trigram")  # a few dozen rows, fixed by the rules
            .groupBy("key", "kind", "alternative").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
            .where("n = needed").groupBy("key").agg(F.collect_set("kind").alias("rules")))


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's matches: lengths of the text between matches and of the matches give their places."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
                     .alias("spans"))

    def add(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        value = F.regexp_extract(pair["hit"], rule.pattern, rule.group) if rule.group else pair["hit"]
        spans = F.when(F.length(value) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda h, g: F.struct(h.alias("hit"), g.alias("gap")))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def with_secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      into: str = "secret_spans", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add the places of secrets in every whole text: an array of ``(start, rank, end, kind)``.

    Positions count code points from 0, with the end excluded; spans are in
    order of start, then of the rule's place in ``rules`` (``rank``). Matches of
    one rule don't overlap; those of different rules may. A null text counts as
    empty. All rows and columns stay; an earlier column named ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"),
                        F.xxhash64(F.col(id_col), text).alias("key"))
    found = candidate_rules(keyed.select("key", "text"), rules)
    joined = keyed.join(found, "key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = []
    for order, rule in enumerate(rules):
        likely = (F.array_contains("rules", rule.kind) if trigram_query(rule.pattern)
                  else F.col("text").rlike(rule.pattern))
        spans.append(F.when(likely, _matches(F.col("text"), rule, order)).otherwise(none))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != into]
    return joined.select(*kept, F.array_sort(F.concat(*spans)).alias(into))


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; overlapping ones by a single mark.

    All rows and columns stay, and so do null texts and texts without secrets.
    """
    found = with_secret_spans(docs, id_col, text_col, "__spans")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state, span):
        before = F.substring(F.col(text_col), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) | (state["at"] == 0)
        out = F.when(fresh, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    text = F.aggregate("__spans", start, cut, lambda s: F.concat(
        s["out"], F.substring(F.col(text_col), s["at"] + 1, F.length(text_col))))
    return found.withColumn(text_col, F.when(F.size("__spans") > 0, text).otherwise(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
