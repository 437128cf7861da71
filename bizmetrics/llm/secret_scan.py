"""Credentials in texts, found through an inverted index of trigrams.

Each rule is a regular expression. Most can only match a text that holds certain runs
of three characters: `token *= *[a-z]+` needs "tok", "oke" and "ken". The index lists the
documents of each such trigram; only documents in the intersection of a rule's lists are
searched with its expression. A rule without such trigrams, like a run of hexadecimal
digits, is searched for in every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from re import _constants as token
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let, running_totals, unused_name


class Rule(NamedTuple):
    """A kind of secret; its pattern has to mean the same in Java and Python."""
    kind: str
    pattern: str
    group: int = 0     # the part of the match whose length counts
    shortest: int = 1  # matches with a shorter part are dropped


GENERAL_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Published formats of keys and tokens that their values alone give away.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[A-Za-z0-9._-]{1,64}:[^ \x09-\x0D/@:]{3,64}@"),
)

RULES = GENERAL_RULES + FORMAT_RULES

_GAP = "\0"
_MOST_FORMS = 64


def _forms(parsed: Iterable) -> set[str]:
    """The forms a match can take, in lower case, with a gap wherever more than a few characters are possible."""
    forms = {""}
    for kind, detail in parsed:
        match kind:
            case token.LITERAL:
                nexts = {chr(detail).lower()}
            case token.IN if len(detail) <= 4 and all(k is token.LITERAL for k, _ in detail):
                nexts = {chr(code).lower() for _, code in detail}
            case token.SUBPATTERN:
                nexts = _forms(detail[-1])
            case token.BRANCH:
                nexts = set().union(*map(_forms, detail[1]))
            case token.MAX_REPEAT if detail[:2] == (0, 1):
                nexts = _forms(detail[2]) | {""}
            case token.MAX_REPEAT if detail[0] > 0:
                nexts = {form + _GAP for form in _forms(detail[2])}
            case _:
                nexts = {_GAP}
        if len(forms) * len(nexts) > _MOST_FORMS:
            nexts = {_GAP}
        forms = {form + following for form in forms for following in nexts}
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: each text that matches the pattern holds all of at least one set.

    Empty if the pattern can match without any certain trigram.
    """
    sets = {frozenset(form[i:i + 3] for i in range(len(form) - 2) if _GAP not in form[i:i + 3])
            for form in _forms(parser.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def postings(texts: DataFrame, key: str, text: str, trigrams: Sequence[str]) -> DataFrame:
    """(trigram, key): the texts that hold each of the given trigrams, in either case."""
    held = let(F.lower(text), lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda gram: F.contains(low, gram)))
    return texts.select(F.explode(held).alias("trigram"), key)


def candidates(texts: DataFrame, key: str, text: str, rules: Sequence[Rule]) -> DataFrame:
    """(key, kinds): the rules whose trigram queries a text answers; texts without any are left out."""
    wanted = [(rule.kind, i, gram, len(grams)) for rule in rules
              for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    names = ("kind", "part", "trigram", "n_needed")
    rows = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]) for row in wanted])
    queries = texts.sparkSession.range(1).select(F.inline(rows))
    index = postings(texts, key, text, sorted({gram for _, _, gram, _ in wanted}))
    return (index.join(F.broadcast(queries), "trigram")  # a few rows for each rule
            .groupBy(key, "kind", "part", "n_needed").agg(F.size(F.collect_set("trigram")).alias("n_held"))
            .where("n_held = n_needed")
            .groupBy(key).agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap, as an array of (start, order, end, kind)."""
    pattern = F.lit(rule.pattern)

    def placed(found: Column) -> Column:
        before = F.transform(F.split(text, rule.pattern), lambda part: F.length(part).cast("bigint"))
        steps = F.zip_with(before, F.transform(found, lambda m: F.length(m["whole"]).cast("bigint")), lambda gap, own: gap + F.coalesce(own, F.lit(0)))
        return F.zip_with(found, F.slice(running_totals(steps), F.lit(1), F.size(found)), lambda m, end: F.struct(
            (end - F.length(m["whole"])).alias("start"), F.lit(order).alias("order"), end.alias("end"),
            F.lit(rule.kind).alias("kind"), (F.length(m["part"]) >= rule.shortest).alias("kept")))

    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    return F.filter(let(found, placed), lambda span: span["kept"])


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """docs with `secrets`: an array of (kind, start, end), by start and then in the order of the rules.

    Positions count characters from 0, end exclusive. Matches of one rule do not
    overlap; those of different rules may. A null or empty text has none. Rows are
    judged one by one, so repeated rows and rows without an id stay as they are.
    An older column `secrets` is replaced.
    """
    key, kinds, words = (unused_name(docs, name) for name in ("row_key", "kinds", "whole_text"))
    keyed = docs.withColumn(words, F.coalesce(text, F.lit(""))).withColumn(key, F.xxhash64(*docs.columns[:1], words))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    found = candidates(keyed.select(key, words), key, words, indexed).withColumnRenamed("kinds", kinds)
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string,kept:boolean>>")
    spans = [F.when((F.array_contains(kinds, rule.kind) if rule in indexed else F.lit(True)) & F.col(words).rlike(rule.pattern),
                    _spans(F.col(words), rule, i)).otherwise(none) for i, rule in enumerate(rules)]
    ordered = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return keyed.join(found, key, "left").withColumn("secrets", ordered).drop(key, kinds, words)
