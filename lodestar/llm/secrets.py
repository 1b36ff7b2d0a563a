"""Credentials left in documents: passwords, access keys, tokens.

Most rules can only match where certain letters stand, so a trigram index says which
texts a rule has to read. :func:`required_trigrams` derives from each regular
expression a Boolean query over trigrams; the index holds, for every trigram that
some query names, the texts with it. Intersecting these postings leaves each rule a
few candidates, which the regular expression then verifies. A rule without mandatory
trigrams (any long hexadecimal run) reads every text.

Everything runs as Spark expressions. Postings are kept per distinct text, so copies
of a document are indexed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as regex_tree  # the standard library's parse tree of a pattern

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize

MASK = "[secret]"
_MOST_STRINGS = 64  # spelled-out alternatives of a pattern's part; beyond it, the part is left out of the query
_BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """``group`` is the secret itself; a match counts when it has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2,
         6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_GAP = r"""(?:[\x20\x09-\x0D"'>,;+]|\\+[nrt])"""  # between the lines of a key, also of a quoted or escaped one
_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
_LINES = (rf"(?:{_GAP}++[A-Za-z-]++:\x20?[^\x20\x09-\x0D\\\"']++)*+(?:{_GAP}++[A-Za-z0-9+/=]{{16,}}+)++"
          rf"(?:{_GAP}++[A-Za-z0-9+/=]++)?+")
RULES = (
    # First, as the others would mask a part of the line that marks the key. Without an end line, a key lasts
    # as long as its lines; the last one may be short.
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_END}|{_LINES})?+"),
    *BASE_RULES,
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
)


def _strings(tree) -> set[str] | None:
    """Every string a part of a pattern can match, or None if there are too many."""
    out = {""}
    for op, value in tree:
        if op is kinds.LITERAL:
            more = {chr(value)}
        elif op is kinds.IN and all(o is kinds.LITERAL for o, _ in value):
            more = {chr(v) for _, v in value}
        elif op is kinds.SUBPATTERN:
            more = _strings(value[3])
        elif op is kinds.BRANCH:
            parts = [_strings(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is kinds.MAX_REPEAT and value[:2] == (0, 1):
            part = _strings(value[2])
            more = None if part is None else part | {""}
        else:
            more = None
        if more is None or len(out) * len(more) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def required_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """A Boolean query that every text with a match satisfies, in lower case.

    An AND of clauses; a clause is an OR of trigram sets; a set asks for all of its trigrams.
    An empty list means that nothing is mandatory.
    """
    runs, run = [], {""}
    for item in regex_tree.parse(pattern):
        more = _strings([item])
        if more is None or len(run) * len(more) > _MOST_STRINGS:
            runs.append(run)
            run = more or {""}
        else:
            run = {a + b for a in run for b in more}
    query = []
    for run in [*runs, run]:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in map(str.lower, run)}
        if all(sets):
            query.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return query


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, text_key)`` for each of ``trigrams`` that a text holds, whatever its case."""
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return (texts.where(F.col("text").isNotNull()).select("text_key", F.lower("text").alias("lowered"))
            .select("text_key", F.explode(held).alias("trigram")))


def _candidates(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``(text_key, rules)``: the rules whose query the postings of a text satisfy."""
    holds = lambda wanted: F.size(F.array_except(F.array(*map(F.lit, sorted(wanted))), "held")) == 0

    def satisfied(query: list) -> Column:
        out = F.lit(True)
        for clause in query:
            either = F.lit(False)
            for wanted in clause:
                either = either | holds(wanted)
            out = out & either
        return out

    rules = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return (postings.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
            .select("text_key", rules.alias("rules")).where(F.size("rules") > 0))


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Adds ``rules``: the kinds that may match the row's text. Null if none of the indexed ones."""
    queries = {r.kind: q for r in rules if (q := required_trigrams(r.pattern))}
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    if not queries:
        return keyed.withColumn("rules", F.lit(None).cast("array<string>"))
    trigrams = sorted({t for q in queries.values() for clause in q for wanted in clause for t in wanted})
    found = materialize(_candidates(trigram_postings(keyed, trigrams), queries), "secret_candidates")
    return keyed.join(found, "text_key", "left")


def _sums(numbers: Column) -> Column:
    """Running sums of an array."""
    return F.aggregate(numbers, F.expr("cast(array() as array<bigint>)"),
                       lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)),
                           F.lit(0)) + x)))


def _running_sums(numbers: Column) -> Column:
    """Running sums of a long array, block by block, as appending copies what is there."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
                         lambda i: _sums(F.slice(numbers, i * _BLOCK + 1, _BLOCK)))
    before = _sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    return F.flatten(F.zip_with(blocks, F.concat(F.array(F.lit(0).cast("bigint")), before), lambda block,
                                start: F.transform(
        F.coalesce(block, F.expr("cast(array() as array<bigint>)")), lambda x: x + start)))


def _matches(rule: Rule) -> tuple[Column, Column, Column]:
    """Whole matches, their secrets, and the text around them (one piece more)."""
    read = F.lit(True) if not required_trigrams(rule.pattern) else F.coalesce(F.array_contains("rules", rule.kind),
        F.lit(False))
    every = lambda group: F.when(read, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)))
    whole = every(0)
    return whole, every(rule.group) if rule.group else whole, F.split("text", rule.pattern, -1)


def _spans(position: int, rule: Rule) -> Column:
    whole, secret, around = _matches(rule)
    before = F.slice(around, F.lit(1), F.size(whole))
    ends = _running_sums(F.zip_with(before, whole, lambda a, b: (F.length(a) + F.length(b)).cast("bigint")))
    found = F.filter(F.arrays_zip(ends.alias("end"), whole.alias("whole"), secret.alias("secret")),
                     lambda m: F.length(m["secret"]) >= rule.least)
    return F.when(F.size(whole) > 0, F.transform(found, lambda m: F.struct(
        (m["end"] - F.length(m["whole"])).alias("start"), F.lit(position).alias("position"),
        m["end"].alias("end"), F.lit(rule.kind).alias("kind"))))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` that do not clash, and ``secrets``.

    ``secrets`` is an array of ``(start, position, end, kind)`` sorted by start, then by the rule's position:
    code points of the whole match, end exclusive. Matches of one rule are the leftmost ones that do not
    overlap; those with too short a secret are dropped. A null text holds none. Repeated rows are kept.
    """
    docs = docs.drop("text_key", "rules", "secrets")
    spans = [_spans(position, rule) for position, rule in enumerate(rules)]
    none = F.expr("cast(array() as array<struct<start: bigint, position: int, end: bigint, kind: string>>)")
    return (with_candidates(docs, rules)
            .withColumn("secrets", F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans]))).drop("text_key",
                "rules"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; the word before an assigned one stays.

    Rules apply in order, each to the text that the ones before it left. Nulls stay null.
    """
    columns = docs.columns
    out = with_candidates(docs.select(F.struct(*columns).alias("row"), "text"), rules)
    for rule in rules:
        whole, secret, around = _matches(rule)
        masked = F.transform(F.arrays_zip(whole.alias("whole"), secret.alias("secret")), lambda m: F.when(
            F.length(m["secret"]) >= rule.least,
            F.concat(F.substring(m["whole"], F.lit(1), F.length(m["whole"]) - F.length(m["secret"])), F.lit(MASK)),
        ).otherwise(m["whole"]))
        rebuilt = F.array_join(F.zip_with(around, masked, lambda a, m: F.concat(a, F.coalesce(m, F.lit("")))), "")
        out = out.withColumn("text", F.when(F.size(whole) > 0, rebuilt).otherwise(F.col("text")))
    return out.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def span_list(secrets: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end``, comma-joined."""
    chosen = F.filter(secrets, lambda s: s["kind"].isin(*kinds)) if kinds else secrets
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
