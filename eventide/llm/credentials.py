"""Secrets in texts, found with a trigram index and verified by their patterns.

Each rule's pattern tells which runs of three characters a match must hold.
An index of those trigrams names the few texts worth matching; a rule whose
matches share no trigram is matched against every text.  All of it is
DataFrame expressions; only the patterns themselves are taken apart in Python,
once per call.
"""

from __future__ import annotations

import itertools
import re._constants as kinds
import re._parser as parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import bind, broadcast_if_small, stored

#: Texts that a pattern part may stand for before it is taken as unknown.
MAX_TEXTS = 64
#: Trigrams looked up for each alternative of a rule.
TESTED = 3


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                r"([A-Za-z0-9+/_.=-]+)", 2, 8)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 16)
HEX_RUN = Rule("hex", r"[0-9a-f]{32,}")
RULES = (ASSIGNED, ACCESS_KEY, HEX_RUN,
         Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
         Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
         Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
         Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
         Rule("cloud_secret", r"""(?i)secret_access_key["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/]{40}"""),
         Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
         Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
         Rule("mail", r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
         Rule("database", r"(?i)(postgres|postgresql|mysql|mongodb|mongodb\+srv|redis|amqp)://"
                          r"[^\x00-\x20:/@]*:[^\x00-\x20:/@]+@"))


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match must hold, in lower case: all of the list; of each entry
    one alternative; of an alternative every trigram.  Empty if any text may match."""
    query: list[list[frozenset[str]]] = []

    def close(texts: set[str]) -> set[str]:
        grams = [frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in sorted(texts)]
        if all(grams) and grams not in query:
            query.append(grams)
        return {""}

    def texts_of(op, value) -> set[str] | None:
        """Every text that one part may match, or None if they are many."""
        if op is kinds.LITERAL:
            return {chr(value).lower()}
        if op is kinds.IN and all(o is kinds.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is kinds.SUBPATTERN:
            return joined(value[3])
        if op is kinds.BRANCH:
            found = [joined(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if op is kinds.MAX_REPEAT and value[1] <= 1:
            found = joined(value[2])
            return found if found is None or value[0] else found | {""}
        return None

    def joined(parts) -> set[str] | None:
        texts = {""}
        for op, value in parts:
            more = texts_of(op, value)
            if more is None or len(texts) * len(more) > MAX_TEXTS:
                return None
            texts = {a + b for a, b in itertools.product(texts, more)}
        return texts

    def walk(parts, texts: set[str]) -> set[str]:
        for op, value in parts:
            more = texts_of(op, value)
            if more is not None and len(texts) * len(more) <= MAX_TEXTS:
                texts = {a + b for a, b in itertools.product(texts, more)}
                continue
            texts = close(texts)
            if op is kinds.SUBPATTERN:
                texts = close(walk(value[3], texts))
            elif op is kinds.MAX_REPEAT and value[0]:
                texts = close(walk(value[2], texts))
        return texts

    close(walk(parser.parse(pattern), {""}))
    return query


def shortened(query: list[list[frozenset[str]]]) -> list[list[frozenset[str]]]:
    """``query`` with at most ``TESTED`` trigrams of each alternative.  It lets
    through every text that ``query`` does, and needs a smaller index."""
    return [[frozenset(sorted(grams)[::-(-len(grams) // TESTED)]) for grams in entry]
            for entry in query]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, id, digest): which of ``trigrams`` each text holds, in any case."""
    held = bind(F.lower("text"), lambda lower: F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(lower, t)))
    return docs.select("id", "digest", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """(id, digest, kinds): the rules whose trigram queries each text meets."""
    def meets(query: list[list[frozenset[str]]]) -> Column:
        holds = [[F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), "trigrams")) == 0
                  for grams in entry] for entry in query]
        return reduce(Column.__and__, [reduce(Column.__or__, entry) for entry in holds])

    met = F.array_compact(F.array(*[F.when(meets(q), F.lit(k)) for k, q in rules.items()]))
    return index.groupBy("id", "digest").agg(F.collect_set("trigram").alias("trigrams")) \
        .select("id", "digest", met.alias("kinds")).where(F.size("kinds") > 0)


def _matches(rule: Rule) -> Column:
    """Every match of a rule, with the characters before it since the last one."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.split("text", rule.pattern, -1)
    tested = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else found
    return F.when(F.col("text").rlike(rule.pattern), F.transform(
        F.arrays_zip(found.alias("found"), gaps.alias("gap"), tested.alias("tested")),
        lambda m: F.struct(F.lit(rule.kind).alias("kind"),
                           F.char_length(m["gap"]).alias("gap"),
                           F.char_length(m["found"]).alias("size"),
                           (F.char_length(m["tested"]) >= rule.least).alias("counts"))))


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
            text: str = "text") -> DataFrame:
    """(id, spans) for every row of ``docs``: the secrets of its whole text.

    A span has ``start`` and ``end`` in characters, ``order`` (the rule's
    place in ``rules``) and ``kind``, sorted in that order.  Matches of one
    rule don't overlap and are taken from the left; those too short for the
    rule are dropped.  Null and empty texts have no spans; repeated rows are
    all returned.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"),
                       F.coalesce(text, F.lit("")).alias("text"))
    queries = {r.kind: shortened(trigram_query(r.pattern)) for r in rules}
    indexed = {k: q for k, q in queries.items() if q}
    met = F.array().cast("array<string>")
    if indexed:
        trigrams = sorted({g for q in indexed.values() for e in q for a in e for g in a})
        found = stored(candidates(trigram_index(rows, trigrams), indexed), "candidates") \
            .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "kinds")
        rows = rows.join(broadcast_if_small(found, 200_000), F.col("id").eqNullSafe(F.col("_id"))
                         & (F.col("digest") == F.col("_digest")), "left")
        met = F.coalesce("kinds", met)
    nothing = F.array().cast("array<struct<kind:string,gap:int,size:int,counts:boolean>>")
    matches = [_matches(r) if r.kind not in indexed else F.when(F.array_contains(met, r.kind),
                                                                _matches(r)) for r in rules]
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).cast("int")
    found = rows.select("id", "digest", F.posexplode(F.flatten(F.array(
        *[F.coalesce(m, nothing) for m in matches]))).alias("at", "m")) \
        .select("id", "digest", "at", "m.*").distinct()
    # A match ends after all gaps and matches of its rule up to here.
    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("id", "digest", "kind").orderBy("at"))
    spans = stored(found.withColumn("end", end).where("counts").groupBy("id", "digest").agg(
        F.array_sort(F.collect_list(F.struct(
            (F.col("end") - F.col("size")).alias("start"), order.alias("order"), "end", "kind")))
        .alias("spans")).toDF("_id", "_digest", "spans"), "spans")
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest")) \
        .join(broadcast_if_small(spans, 200_000), F.col("id").eqNullSafe(F.col("_id"))
              & (F.col("digest") == F.col("_digest")), "left") \
        .select(F.col("id").alias(id_column),
                F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
