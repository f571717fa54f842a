"""Finds secrets in every version of a text, scanning equal contents only once.

A ledger, a Parquet table, remembers which contents were scanned with which
versions of which rules, and what was found. A run hashes all texts, scans only
the pairs of content and rule version that the ledger lacks, adds them to it, and
joins the findings back to all rows that hold the content. Only Spark's own
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group has min_length characters; raise the version with any change."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A key from its first line through its last. Where the last line is missing, the lines of key text that follow
#: the first. No other block may begin in between.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s++[A-Za-z0-9+/=]{40,}+)++(?:\s++[A-Za-z0-9+/=]++(?=[\x20\r]*+(?:\n|\z)))?+)?+)")
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("hosting_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Sorted, findings are in order of their starts, then of the rules.
FINDINGS = "array<struct<start:int,rule_no:int,end:int,kind:string,version:int>>"
LEDGER = f"content string, scanned array<string>, findings {FINDINGS}"


def _found(text: Column, rule: Rule, number: int) -> Column:
    """Findings of one rule, in characters; the text between matches gives their places."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        secret = F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) if rule.group else end - start
        finding = F.struct(start.alias("start"), F.lit(number).alias("rule_no"), end.alias("end"),
                           F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        return F.struct(end.alias("end"), F.when(secret >= rule.min_length, F.concat(state["found"], F.array(finding)))
                        .otherwise(state["found"]).alias("found"))

    pairs = F.filter(F.arrays_zip(between.alias("before"), matches.alias("match")), lambda x: x["match"].isNotNull())
    start = F.struct(F.lit(0).alias("end"), F.array().cast(FINDINGS).alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, start, add)["found"]).otherwise(F.array().cast(FINDINGS))


def _read_ledger(like: DataFrame, path: str) -> DataFrame:
    spark = like.sparkSession
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_contents(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
    """Scans what `ledger` lacks of the contents of `texts` and adds it there."""
    wanted = F.array(*(F.lit(r.key) for r in rules))
    known = _read_ledger(texts, ledger).groupBy("content").agg(F.flatten(F.collect_list("scanned")).alias("scanned"))
    body = F.coalesce(F.col(text), F.lit(""))
    contents = texts.select(F.sha2(body, 256).alias("content"), body.alias("body")).groupBy("content") \
        .agg(F.any_value("body").alias("body"))
    due = contents.join(known, "content", "left") \
        .withColumn("due", F.array_except(wanted, F.coalesce("scanned", F.array().cast("array<string>")))) \
        .where(F.size("due") > 0)
    findings = [F.when(F.array_contains("due", r.key), _found(F.col("body"), r, i))
                .otherwise(F.array().cast(FINDINGS)) for i, r in enumerate(rules)]
    due.select("content", F.col("due").alias("scanned"), F.concat(*findings).alias("findings")) \
        .write.mode("append").parquet(ledger)


def find_secrets(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`texts` with content (its hash) and secrets: the findings of `rules`, by start.

    Every row is a version of some text and gets the findings of its content. A null
    text counts as empty. Columns of `texts` named content or secrets are replaced.
    """
    scan_new_contents(texts, ledger, rules, text)
    current = F.array(*(F.lit(r.key) for r in rules))
    findings = _read_ledger(texts, ledger).where(F.size("findings") > 0).groupBy("content") \
        .agg(F.flatten(F.collect_list("findings")).alias("secrets")) \
        .select("content", F.array_distinct(F.array_sort(F.filter("secrets", lambda x: F.array_contains(
            current, F.concat_ws("@", x["kind"], x["version"]))))).alias("secrets")).where(F.size("secrets") > 0)
    keyed = texts.drop("secrets").withColumn("content", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    # As a table of their own, the findings leave Spark free to split the rows of a content that many texts share.
    return keyed.join(stored(findings, "secret-findings"), "content", "left") \
        .withColumn("secrets", F.coalesce("secrets", F.array().cast(FINDINGS)))


def is_kind(*kinds: str) -> Callable[[Column], Column]:
    """A test for F.filter: whether a finding is of one of the kinds."""
    return lambda finding: finding["kind"].isin(*kinds)


def as_text(findings: Column) -> Column:
    """kind:start:end of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by `mark`; overlapping findings give one mark."""
    def add(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["end"]
        gap = F.substring(text, state["end"] + 1, F.greatest(F.lit(0), x["start"] - state["end"]))
        return F.struct(F.greatest(state["end"], x["end"]).alias("end"),
                        F.when(fresh, F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"]).alias("done"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("done"))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(
        findings, start, add, lambda s: F.concat(s["done"], F.substring(text, s["end"] + 1, F.length(text)))))


def redact_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """`docs` with every secret in their texts replaced by a mark; all rows and other columns stay."""
    others = [name for name in docs.columns if name != text]
    packed = docs.select(text, F.struct(F.lit(0).alias("_"), *(F.col(f"`{n}`") for n in others)).alias("_others"))
    return find_secrets(packed, ledger, text=text).select(
        *(redact(F.col(text), F.col("secrets")).alias(text) if name == text else F.col("_others")[name].alias(name)
          for name in docs.columns))
