"""Secret scanning with an inverted index of the character trigrams that the rules demand.

Each rule's regular expression is reduced to a Boolean trigram query (an OR of trigram sets that any
match must contain). Postings of those trigrams are intersected per document, and only the rules
whose query a document satisfies are verified on its text. A rule without mandatory trigrams, such
as a run of hexadecimal digits, is verified on every text. Everything runs as SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts when its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key runs to its END line. Without one it ends with its base64 lines, which may be indented, quoted or
# joined by written-out line breaks; a last, shorter line counts if nothing else stands on it.
KEY_LINES = (r"""(?:(?:[ \t\r\n"'>#*,+]|\\+[nrt])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/]{24,}+={0,2}+))*+"""
             r"""(?:(?:\r?\n|\\+n)[ \t"'>#*]*+[A-Za-z0-9+/]++={0,2}+(?![^\r\n\\"']))?+""")
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        rf"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----|{KEY_LINES})"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + EXTRA_RULES

GAP = "\0"  # stands for any text between literal parts of a pattern
MOST_ALTERNATIVES = 64
SPAN_TYPE = "array<struct<start:bigint,kind:int,stop:bigint>>"


def _literals(parsed) -> set[str]:
    """Alternative texts of a pattern in lower case, with GAP wherever it may match something else."""
    texts = {""}
    for op, arg in parsed:
        if op is node.LITERAL:
            options = {chr(arg).lower()}
        elif op is node.SUBPATTERN:
            options = _literals(arg[-1])
        elif op is node.BRANCH:
            options = set().union(*map(_literals, arg[1]))
        elif op in (node.MAX_REPEAT, node.MIN_REPEAT):
            low, high, body = arg
            once = _literals(body)
            if high == 1:
                options = once | ({""} if low == 0 else set())
            else:
                options = {text + GAP for text in once} if low else {GAP}
        elif op is node.AT:
            options = {""}
        elif op is node.IN and len(arg) <= 8 and all(item[0] is node.LITERAL for item in arg):
            options = {chr(item[1]).lower() for item in arg}
        else:
            options = {GAP}
        if len(texts) * len(options) > MOST_ALTERNATIVES:
            options = {GAP}  # what was found so far still has to occur
        texts = {a + b for a in texts for b in options}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigram sets of which a lower-cased text must hold one in full to match; empty if any text may."""
    clauses = {frozenset(run[i:i + 3] for run in text.split(GAP) for i in range(len(run) - 2))
               for text in _literals(_parser.parse(pattern))}
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """One row (trigram, id) for each of `trigrams` that a text holds, ignoring case."""
    lowered = docs.select(id_col, F.lower(text_col).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), id_col)


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """Per document the numbers of the rules whose trigram query its postings satisfy."""
    wanted = [(trigram, number, clause_no, len(clause))
              for number, rule in enumerate(rules)
              for clause_no, clause in enumerate(trigram_query(rule.pattern)) for trigram in sorted(clause)]
    clauses = docs.sparkSession.createDataFrame(wanted, "trigram string, rule int, clause int, size int")
    postings = trigram_postings(docs, sorted({w[0] for w in wanted}), id_col, text_col).distinct()
    return (postings.join(clauses, "trigram")
            .groupBy(id_col, "rule", "clause", "size").count().where("count = size")
            .groupBy(id_col).agg(F.collect_set("rule").alias("candidate_rules")))


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's leftmost non-overlapping matches, in code points, end exclusive."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = lambda hit: F.length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.min_length
    parts = F.zip_with(F.split(text, rule.pattern, -1), hits, lambda gap, hit: F.struct(
        F.length(gap).cast("bigint").alias("gap"), F.length(hit).cast("bigint").alias("size"),
        F.coalesce(kept(hit), F.lit(False)).alias("kept")))
    walk = F.aggregate(
        parts,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN_TYPE).alias("spans")),
        lambda acc, part: F.struct(
            (acc["at"] + part["gap"] + F.coalesce(part["size"], F.lit(0))).alias("at"),
            F.when(part["kept"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + part["gap"]).alias("start"), F.lit(number).alias("kind"),
                (acc["at"] + part["gap"] + part["size"]).alias("stop"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), walk).otherwise(F.array().cast(SPAN_TYPE))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Return one row per input row: id, text, `keep` columns and `found` (spans by start, then rule).

    A null text counts as empty and has no spans. Rows that repeat an id are each scanned on their own
    text; rows with a null id skip the index and are verified for every rule. No rows give no rows. Other
    columns are ignored.
    """
    source = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias(text_col), *keep)
    indexed = candidates(source, rules, id_col, text_col)
    joined = source.join(indexed.hint("shuffle_hash"), id_col, "left")
    spans = []
    for number, rule in enumerate(rules):
        found = _matches(F.col(text_col), number, rule)
        if trigram_query(rule.pattern):
            wanted = F.array_contains("candidate_rules", F.lit(number)) | F.col(id_col).isNull()
            found = F.when(wanted, found).otherwise(F.array().cast(SPAN_TYPE))
        spans.append(found)
    return joined.select(id_col, text_col, *keep, F.array_sort(F.concat(*spans)).alias("found"))


def spans_text(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans written as `kind:start:end`, comma-joined in their order."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redacted(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by `mark`; overlapping spans share one mark."""
    walk = F.aggregate(
        found,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            s["stop"].alias("at"),
            F.concat(acc["out"], F.substr(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                     F.lit(mark)).alias("out")))
        .otherwise(F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), acc["out"].alias("out"))),
        lambda acc: F.concat(acc["out"], F.substr(text, (acc["at"] + 1).cast("int"))))
    return F.when(F.size(found) > 0, walk).otherwise(text)


def secret_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    count = lambda number: F.size(F.filter("found", lambda s: s["kind"] == number)).cast("bigint")
    base = F.filter("found", lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))
