"""Find and redact secrets (passwords, access keys, tokens) in texts.

Each rule is a regular expression. From it follows a Boolean query over three-letter
strings (trigrams) that every match must contain. One pass over the texts builds an
inverted index of just those trigrams; intersecting its postings leaves the few
documents that can match, and only these are searched with the expressions. A rule
without mandatory trigrams (such as a run of hexadecimal digits) is tried on every text
in the same first pass.

Everything is built-in SQL functions. Positions are in characters, the end is exclusive.
Null and empty texts hold no secrets. Rows with the same ``doc_id`` are taken as versions
of one document: each of them gets the spans of all. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.joins import unused_names
from touchline.session import scratch_path


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters do
    not count. The pattern must mean the same in Java and Python."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    SecretRule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more is found whole by this pattern, so shorter runs need no look.
    SecretRule("hex", r"[0-9a-f]{32,}"),
]
# What may stand between the lines of a key: spaces, line ends, also escaped ones, and the
# marks of quotations, comments, strings and changed lines.
_GAP = r"(?:\\(?:[nrt]|u00[0-9a-f]{2})|-(?!-)|[\t\n\r !-,./:-@\[-`{-~])*+"
_FIELD = r"(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):(?:\x20(?![A-Za-z0-9+/=]{16})[^\t\n\r\x20\\]++){0,12}+"
_KEY_END = r"-{5,6}END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
# From the first line over the fields and base64 lines to the last line. A short piece of
# base64 belongs to the key if it fills a line or if only the last line follows.
PRIVATE_KEY = SecretRule(
    "private_key",
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:"
    rf"{_GAP}(?:{_FIELD}|[A-Za-z0-9+/=]{{16,}}+|[A-Za-z0-9+/=]++(?={_GAP}{_KEY_END}))"
    r"|(?:[\t\r ]*+\n[\t >]*+|(?:\\r)?\\n)[A-Za-z0-9+/=]++(?=[\t\r ]*+(?![^\n\\\"']))"
    rf")*+(?:{_GAP}{_KEY_END})?+",
)
MORE_RULES = [
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
# Private keys go first: other rules would match parts of them and hide the rest.
RULES = [PRIVATE_KEY, *BASE_RULES, *MORE_RULES]
REDACTED = "[SECRET]"
_MOST_STRINGS = 64


def _strings_of(op, value) -> set[str] | None:
    """All strings that a part of an expression can match, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "AT":
        return {""}
    if name == "IN":
        if all(str(kind) == "LITERAL" for kind, _ in value):
            return {chr(char).lower() for _, char in value}
        return None
    if name == "SUBPATTERN":
        return _sequence_strings(value[-1])
    if name == "BRANCH":
        options = [_sequence_strings(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if name == "MAX_REPEAT" and value[1] <= 2:
        once = _sequence_strings(value[2])
        if once is not None:
            return {"".join(parts) for times in range(value[0], value[1] + 1) for parts in product(once, repeat=times)}
    return None


def _sequence_strings(parts) -> set[str] | None:
    found = {""}
    for op, value in parts:
        options = _strings_of(op, value)
        if options is None or len(found) * len(options) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What the lower-case text of any match contains: for each clause of the result, all
    trigrams of at least one of its sets. An empty result rules nothing out."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))

    def walk(parts) -> None:
        run = {""}
        for op, value in parts:
            options = _strings_of(op, value)
            if options is not None and len(run) * len(options) <= _MOST_STRINGS:
                run = {a + b for a in run for b in options}
                continue
            close(run)
            run = options or {""}
            if options is None and str(op) == "SUBPATTERN":
                walk(value[-1])
            elif options is None and str(op) == "MAX_REPEAT" and value[0] > 0:
                walk(value[2])
        close(run)

    walk(regex_parser.parse(pattern.replace("(?i)", "")))
    return clauses


def _index(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Postings ``entry, doc_id``: the trigrams of the rules' queries that a text holds,
    and the kinds of rules without a query that match it."""
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for option in clause for t in option})
    held = [F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]
    matched = [F.when(F.col("text").rlike(rule.pattern), F.lit(f"rule {rule.kind}")) for rule, query in queries.items() if not query]
    lowered = docs.select("doc_id", "text", F.lower("text").alias("low"))
    return lowered.select(F.explode(F.array_compact(F.array(*held, *matched))).alias("entry"), "doc_id")


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table."""
    return spark.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names, strict=True))) for row in rows))))


def candidate_documents(docs: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """``doc_id, kinds``: the documents that can hold secrets, and of which kinds."""
    spark = docs.sparkSession
    index_path = scratch_path(spark, "secret-index")
    _index(docs, rules).write.parquet(index_path)
    options = []
    for rule in rules:
        query = trigram_query(rule.pattern) or [[frozenset([f"rule {rule.kind}"])]]
        for c, clause in enumerate(query):
            options += [(entry, rule.kind, len(query), c, o, len(option)) for o, option in enumerate(clause) for entry in sorted(option)]
    wanted = _table(spark, options, ["entry", "kind", "clauses", "clause", "option", "entries"])
    held = (
        spark.read.parquet(index_path)
        .join(F.broadcast(wanted), "entry")  # one row per trigram of the rules
        .groupBy("doc_id", "kind", "clauses", "clause", "option", "entries")
        .agg(F.size(F.collect_set("entry")).alias("found"))
        .where("found = entries")
    )
    met = held.groupBy("doc_id", "kind", "clauses").agg(F.size(F.collect_set("clause")).alias("met")).where("met = clauses")
    # Written down, so that Spark knows how few they are when it joins them to the texts.
    found_path = scratch_path(spark, "secret-candidates")
    met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")).write.parquet(found_path)
    return spark.read.parquet(found_path)


def _parts(text: Column, rule: SecretRule) -> Column:
    """The text cut at the matches: ``before`` and ``match`` in turn, whose ``value`` is
    the group that must be long enough. The last part has no match."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The counting matches of a rule in a text, in order."""
    span = "struct<start:bigint,rank:int,end:bigint,kind:string>"
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(counts, F.array_append(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(_parts(text, rule), first, step)["spans"]


def secret_spans(docs: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """``doc_id, spans`` of the documents that hold secrets. A span has ``start``, ``end``
    and ``kind``, and the ``rank`` of its rule; spans are in order of start, then rank."""
    found = candidate_documents(docs, rules)
    texts = docs.select("doc_id", "text").join(found.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
    each = [F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule, rank)) for rank, rule in enumerate(rules)]
    spans = texts.select("doc_id", F.explode(F.flatten(F.array_compact(F.array(*each)))).alias("span"))
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def _redacted(text: Column, rule: SecretRule) -> Column:
    def clean(part: Column) -> Column:
        counts = F.length(part["value"]) >= rule.least
        return F.concat(part["before"], F.when(counts, F.lit(REDACTED)).otherwise(F.coalesce(part["match"], F.lit(""))))

    return F.array_join(F.transform(_parts(text, rule), clean), "")


def redact_secrets(docs: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """The documents with every secret replaced by a marker, rule after rule; all rows and
    columns are kept."""
    key, kinds = unused_names(docs, "found_id", "kinds")
    found = candidate_documents(docs, rules).select(F.col("doc_id").alias(key), F.col("kinds").alias(kinds))
    out = docs.join(found, docs["doc_id"].eqNullSafe(found[key]), "left")
    for rule in rules:
        out = out.withColumn("text", F.when(F.array_contains(kinds, rule.kind), _redacted(F.col("text"), rule)).otherwise(F.col("text")))
    return out.select(*docs.columns)


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_at(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts per basic kind, a checksum of the basic
    spans, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = secret_spans(docs).withColumnRenamed("doc_id", "id")
    spans = F.coalesce(F.col("spans"), F.array().cast(found.schema["spans"].dataType))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = _of_kinds(spans, *kinds)
    return (
        docs.select("doc_id")
        .join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(spans).alias("spans"))
    )
