"""Find personal data in texts with Spark's own functions.

Regular expressions propose spans. Validators confirm them: the Luhn check for
payment cards, the remainder modulo 97 for bank accounts, value ranges for the
rest. Telling words shortly before a span raise its score; kinds that say
little by themselves count only with such a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table

#: Kinds in the order in which spans with one start are listed. Each pattern starts where no
#: earlier start could match, and keeps what it has read, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: Score of a confirmed span of each kind, what a telling word adds, and the score that counts.
SCORES = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.7, "national_id": 0.3}
CONTEXT_SCORE, LEAST_SCORE, CONTEXT_CHARS = 0.2, 0.5, 40
CONTEXT = {
    "email": r"mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|visa|credit|payment",
    "phone": r"phone|tel|call|mobile|fax", "iban": r"iban|account|bank", "national_id": r"ssn|social|national id|tax",
}


def _ip_is_valid(value: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _card_is_valid(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _phone_is_valid(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)


def _iban_is_valid(value: Column) -> Column:
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(compact).between(15, 34) & (F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1)


VALID = {"email": lambda value: F.lit(True), "ip": _ip_is_valid, "card": _card_is_valid, "phone": _phone_is_valid,
         "iban": _iban_is_valid, "national_id": lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$")}


def _located(matches: Column, gaps: Column) -> Column:
    """Start, end, value and the text shortly before each match, from matches and the gaps before them."""
    span = "struct<start:bigint,end:bigint,value:string,before:string>"
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"),
                         F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).alias("before")).cast(span)
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(found)).alias("spans"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, nothing, step, lambda done: done["spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document's text: doc_id and findings.

    findings is an array of (start, rank, end, kind, score) in order of start,
    then kind; offsets are code points and ends are exclusive. Matches of one
    kind never overlap; those of different kinds may. A null or empty text has
    no findings. Rows are handled one by one, so repeated ids don't matter, and
    other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()))
    found = found.select("doc_id", *(
        F.when(F.size(k) > 0, _located(F.col(k), F.split("text", p, -1))).alias(k) for k, p in PATTERNS.items()))

    def judged(kind: str, rank: int) -> Column:
        def score(span: Column) -> Column:
            return F.lit(SCORES[kind]) + F.when(span["before"].rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)

        confirmed = F.filter(F.col(kind), lambda span: VALID[kind](span["value"]) & (score(span) >= LEAST_SCORE))
        rows = F.transform(confirmed, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), score(span).alias("score")))
        kinds = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"
        return F.coalesce(rows.cast(kinds), F.array().cast(kinds))

    return found.select("doc_id", F.array_sort(F.concat(*(judged(k, n) for n, k in enumerate(PATTERNS)))).alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [_count(kind) for kind in PATTERNS]
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts[:4], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("findings")).alias("spans"), *counts[4:])
