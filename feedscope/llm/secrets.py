"""Secret scanning with trigram queries derived from the rules' regular expressions.

A regular expression that can only match text holding certain three-letter pieces
gives a Boolean query over trigrams.  The index holds, beside each document, which of
the rules' trigrams occur in it; only documents whose postings satisfy a rule's query
are searched with its expression.  A rule without mandatory trigrams searches every
document.  Everything runs as DataFrame expressions on the JVM, next to the scan:
texts are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as re_ops
from re import _parser as re_tree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.sources.tables import read_table

# Strings that one stretch of an expression may stand for while its trigrams are derived.
MAX_STRINGS = 64
# Matches of one text whose positions are summed up together.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``value`` has ``least`` characters or more.

    ``base`` kinds are the fixed part of a report; others add to it.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    base: bool = False


# A private key ends with its END line, the next line of dashes.  Without one it goes on over encryption headers and
# runs of base64, whose last line may be short; lines can be quoted, indented or joined by written-out breaks.
_GAP = r"(?:[\s>#*|\"',]|\\[nrt])"
_BASE64 = "[A-Za-z0-9+/=]"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_GAP}++{_BASE64}{{16,}}+)*+"
    rf"(?:{_GAP}++{_BASE64}++(?=[\x20\t]*(?:[\r\n\\\"']|$)))?+)")

# Masked in this order: private keys come first, as other rules fit parts of them.
RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         value=2, least=6, base=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("hub_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# A Boolean query: every clause must hold; a clause holds when all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]


def _strings(op, arg) -> set[str] | None:
    """All strings that a part of an expression matches, or None when they are too many."""
    if op is re_ops.LITERAL:
        return {chr(arg).lower()}
    if op is re_ops.IN:
        found = set()
        for kind, value in arg:
            if kind is re_ops.LITERAL:
                found.add(chr(value).lower())
            elif kind is re_ops.RANGE and value[1] - value[0] < 4:
                found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
            else:
                return None
        return found if len(found) <= 5 else None
    if op is re_ops.SUBPATTERN:
        return _joined(arg[3])
    if op is re_ops.BRANCH:
        parts = [_joined(p) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is re_ops.MAX_REPEAT and arg[1] == 1:
        inner = _joined(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for op, arg in items:
        part = _strings(op, arg)
        if part is None or len(out) * len(part) > MAX_STRINGS:
            return None
        out = {a + b for a in out for b in part}
    return out


def _clause(strings: set[str]) -> list[frozenset[str]] | None:
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_query(pattern: str) -> Query:
    """The trigrams (lower case) that any match of ``pattern`` must hold; empty when there are none."""
    clauses, run = [], {""}
    for op, arg in re_tree.parse(pattern):
        part = _strings(op, arg)
        if part is not None and len(run) * len(part) <= MAX_STRINGS:
            run = {a + b for a in run for b in part}
            continue
        clauses.append(_clause(run))
        run = part or {""}
    clauses.append(_clause(run))
    return [c for c in clauses if c]


def _satisfied(query: Query, postings: Column) -> Column:
    """Whether a document's postings satisfy a query."""
    clauses = F.array(*[F.array(*[F.array(*map(F.lit, sorted(s))) for s in clause]) for clause in query])
    return F.forall(clauses, lambda clause: F.exists(clause, lambda s: F.size(F.array_except(s, postings)) == 0))


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "postings") -> DataFrame:
    """Add column ``name``: the trigrams of the rules' queries that occur in the text, in any case."""
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    if not wanted:
        return docs.withColumn(name, F.array().cast("array<string>"))
    trigrams = F.array(*map(F.lit, wanted))
    # The outer transform binds the folded text, so that it is made once a row.
    found = F.transform(F.array(F.lower(F.coalesce("text", F.lit("")))),
                        lambda text: F.filter(trigrams, lambda t: F.contains(text, t)))
    return docs.withColumn(name, found[0])


def _positions(steps: Column, kind: str) -> Column:
    """Spans from the gap before and the length of each match, in order.

    Matches are added up in blocks, so that a text with very many stays cheap.
    """
    span = "struct<at:int,kind:string,end:int,ok:boolean>"

    def add(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        one = F.struct(start.alias("at"), F.lit(kind).alias("kind"), (start + m["len"]).alias("end"), m["ok"].alias("ok"))
        return F.struct((start + m["len"]).alias("at"), F.concat(acc["spans"], F.array(one.cast(span))).alias("spans"))

    def shift(acc: Column, b: Column) -> Column:
        moved = F.transform(b["spans"], lambda s: F.struct(
            (s["at"] + acc["at"]).alias("at"), s["kind"].alias("kind"), (s["end"] + acc["at"]).alias("end"),
            s["ok"].alias("ok")).cast(span))
        return F.struct((acc["at"] + b["at"]).alias("at"), F.concat(acc["spans"], F.array(moved)).alias("spans"))

    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(steps) - 1, F.lit(0)), F.lit(BLOCK)),
                         lambda i: F.slice(steps, i + 1, BLOCK))
    summed = F.transform(blocks, lambda b: F.aggregate(
        b, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")), add))
    whole = F.aggregate(summed, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("spans")), shift)
    return F.filter(F.flatten(whole["spans"]), lambda s: s["ok"])


def _spans(rule: Rule) -> Column:
    """Leftmost non-overlapping matches of a rule in ``text``, in characters."""
    # Each match is taken with the text since the last one; \G keeps the search from starting anew.
    stepping = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    gaps = F.regexp_extract_all("text", stepping, F.lit(1))
    hits = F.regexp_extract_all("text", stepping, F.lit(2))
    steps = F.zip_with(gaps, hits, lambda g, h: F.struct(
        F.length(g).alias("gap"), F.length(h).alias("len"), F.lit(True).alias("ok")))
    if rule.least:
        values = F.regexp_extract_all("text", stepping, F.lit(2 + rule.value))
        steps = F.zip_with(steps, values, lambda s, v: F.struct(
            s["gap"].alias("gap"), s["len"].alias("len"), (F.length(v) >= rule.least).alias("ok")))
    # The outer transform binds the list of matches, so that it is made once and not for every block.
    return F.transform(F.array(steps), lambda s: _positions(s, rule.kind))[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: the spans of all rules, as (``at``, ``kind``, ``end``) by rule, then position.

    Positions count characters (code points); ``end`` is exclusive.  A null or empty
    text has no secrets.  Rows are independent, so repeated rows and null ids are kept
    as they are.  A column of ``docs`` that is named ``secrets`` is replaced.
    """
    none = F.array().cast("array<struct<at:int,kind:string,end:int,ok:boolean>>")
    postings = "_postings_of_rules"
    indexed = trigram_index(docs, rules, postings)
    found = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        # Without a query the text is searched in full, once, before positions are worked out.
        candidate = _satisfied(query, F.col(postings)) if query else F.col("text").rlike(rule.pattern)
        found.append(F.when(candidate, _spans(rule)).otherwise(none))
    spans = F.transform(F.concat(*found), lambda s: F.struct(s["at"].alias("at"), s["kind"].alias("kind"), s["end"].alias("end")))
    return indexed.withColumn("secrets", spans).drop(postings)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; all rows and other columns stay.

    An assignment keeps its name and loses its value.
    """
    postings = "_postings_of_rules"
    masked = trigram_index(docs, rules, postings)
    for rule in rules:
        query = trigram_query(rule.pattern)
        pattern, put = rule.pattern, mask
        if rule.least:
            head, value = rule.pattern.rsplit("(", 1)
            pattern, put = f"({head})({value[:-2]}{{{rule.least},}})", f"$1{mask}"
        replaced = F.regexp_replace("text", F.lit(pattern), F.lit(put))
        candidate = _satisfied(query, F.col(postings)) if query else F.col("text").rlike(pattern)
        masked = masked.withColumn("text", F.when(candidate, replaced).otherwise(F.col("text")))
    return masked.drop(postings)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"].cast("string"), s["end"].cast("string"))))


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: number of spans of each base kind, a digest of the base spans, and all spans.

    Spans are written ``kind:start:end``, by start and then in the order of the rules.
    """
    base = [r.kind for r in rules if r.base]
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    found = find_secrets(docs.select("doc_id", "text"), rules)
    ordered = F.array_sort(F.transform("secrets", lambda s: F.struct(
        s["at"].alias("at"), order[s["kind"]].alias("nth"), s["kind"].alias("kind"), s["end"].alias("end"))))
    found = found.select("doc_id", ordered.alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return secret_report(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
