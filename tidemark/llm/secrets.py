"""Find secrets by a trigram index that spares most texts the regular expressions.

Every string that a rule can match contains certain three-letter sequences.
They are derived from the rule's parse tree as a Boolean query: all parts of a
sequence must hold, one branch of an alternative is enough. The index lists,
for each document, which of the trigrams that any rule asks for it contains
(lower-cased, so a rule may ignore case). Postings are kept with their
document, hence intersecting them needs no shuffle; only documents that
satisfy a rule's query are searched with its expression. A rule without a
mandatory trigram is run on every text.

All of it is Spark's own column expressions. Python only reads the rules.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load


GROUP = 256
_NO_SPANS = "cast(array() as array<struct<start:int,order:int,kind:string,end:int>>)"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what to look for, and how long the match, or a group of it, has to be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Kinds in the order in which spans of one start are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of keys and tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Trigrams that a match must contain: every inner list must hold for at least one of its strings.

    A string of more than three letters stands for all of its trigrams. None
    if nothing is mandatory.
    """
    def literals(tree) -> list[list[str]]:
        found, run = [], ""
        for code, value in [*tree, (None, None)]:
            if code is op.LITERAL:
                run += chr(value).lower()
                continue
            if len(run) >= 3:
                found.append([run])
            run = ""
            if code is op.SUBPATTERN:
                found += literals(value[3])
            elif code is op.MAX_REPEAT and value[0] > 0:
                found += literals(value[2])
            elif code is op.BRANCH:
                ways = [literals(way) for way in value[1]]
                if all(ways):
                    found.append([text for way in ways for text in max(way, key=lambda texts: min(map(len, texts)))])
        return found

    return literals(parser.parse(pattern)) or None


def _trigrams(text: str) -> list[str]:
    return [text[i:i + 3] for i in range(len(text) - 2)]


def _satisfied(pattern: str, postings: Column) -> Column:
    holds = lambda text: reduce(lambda a, b: a & b, (F.array_contains(postings, t) for t in _trigrams(text)))
    query = trigram_query(pattern) or []
    return reduce(lambda a, b: a & b, (reduce(lambda a, b: a | b, map(holds, texts)) for texts in query), F.lit(True))


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """Spans of a rule's matches, leftmost first and not overlapping.

    The text is cut into gaps and matches, so that their lengths add up to
    the places. The last gap ends with the text.
    """
    cut = F.lit(f"(?s)(.*?)({rule.pattern}|\\z)")
    part = lambda group: F.regexp_extract_all(text, cut, F.lit(group))
    pieces = F.arrays_zip(part(1).alias("gap"), part(2).alias("match"),
                          (part(2 + rule.group) if rule.group else part(2)).alias("value"))
    length = lambda piece: F.char_length(piece["gap"]) + F.char_length(piece["match"])

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                        (state["at"] + length(piece)).alias("end"))
        return F.struct((state["at"] + length(piece)).alias("at"), F.when(
            F.char_length(piece["value"]) >= rule.least, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    # Appending copies an array, so matches are placed in groups; each group starts where the ones before end.
    def placed(groups: Column) -> Column:
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda at, group: F.concat(at, F.array(
            F.aggregate(group, F.element_at(at, -1), lambda n, piece: n + length(piece)))))
        return F.flatten(F.zip_with(groups, F.slice(starts, 1, F.size(groups)), lambda group, at: F.aggregate(
            group, F.struct(at.alias("at"), F.expr(_NO_SPANS).alias("spans")), add, lambda state: state["spans"])))

    grouped = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / GROUP).cast("int")),
                                       lambda i: F.slice(all_, i * GROUP + 1, GROUP))
    return F.transform(F.transform(F.array(pieces), grouped), placed)[0]


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 out_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of ``start, order, kind, end`` for the secrets in each text.

    Places are code points, the end is exclusive; spans are sorted by start,
    then by the order of the rules. Null and empty texts have none. An older
    column of the name ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    wanted = sorted({t for rule in rules for texts in trigram_query(rule.pattern) or []
                     for text_ in texts for t in _trigrams(text_)})
    lowered = F.lower(text)
    postings = F.array_compact(F.array(*(F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in wanted))) \
        if wanted else F.expr("cast(array() as array<string>)")
    nothing = F.expr(_NO_SPANS)
    indexed = docs.withColumn("_postings", postings)
    found = [F.when(_satisfied(rule.pattern, F.col("_postings")) & F.regexp_like(text, F.lit(rule.pattern)),
                    _spans(rule, i, text)).otherwise(nothing) for i, rule in enumerate(rules)]
    return indexed.withColumn(out_col, F.array_sort(F.flatten(F.array(*found)))).drop("_postings")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(load(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
