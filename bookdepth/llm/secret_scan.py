"""Secret scan over a trigram inverted index.

Every rule's regular expression is turned into a Boolean query over trigrams that any match must
contain. Postings of those trigrams are intersected per document, and a rule is verified only on its
candidates. Rules without mandatory trigrams are verified on every document.
"""

from __future__ import annotations


from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read, whole_text


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    least: int = 1  # characters that the group must have for a match to count
    group: int = 0


# A private key reaches to its END line or, where that is missing, to the end of its base64 lines, of
# which the last may be short. Line ends may be escaped. Possessive repeats keep long texts off the stack.
KEY_GAP = r"(?:\s|\\[rn])"
KEY_BODY = (r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
            rf"|(?:{KEY_GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{KEY_GAP}*+[A-Za-z0-9+/]{{16,}}+=*+)*+"
            rf"(?:{KEY_GAP}++[A-Za-z0-9+/]++(?:=++|(?=[\x20\t]*(?:[\r\n\\]|$))))?)")

BASE = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + KEY_BODY),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; any match of ``pattern`` contains at least one string of each set."""
    found: list[set[str]] = []

    def exact(items) -> set[str] | None:
        """All strings that ``items`` match, if they are few."""
        out = {""}
        for code, arg in items:
            if code is op.LITERAL:
                more = {chr(arg).lower()}
            elif code is op.IN and len(arg) <= 8 and all(a is op.LITERAL for a, _ in arg):
                more = {chr(b).lower() for _, b in arg}
            elif code is op.SUBPATTERN:
                more = exact(arg[3])
            elif code is op.BRANCH:
                parts = [exact(x) for x in arg[1]]
                more = None if None in parts else set().union(*parts)
            elif code is op.MAX_REPEAT and arg[:2] == (0, 1):
                more = exact(arg[2])
                more = more and more | {""}
            else:
                more = None
            if more is None or len(out) * len(more) > 64:
                return None
            out = {a + b for a, b in product(out, more)}
        return out

    def flush(run: list) -> None:
        strings = exact(run)
        if strings and min(map(len, strings)) >= 3:
            found.append(strings)

    run: list = []
    for item in regex.parse(pattern):
        if exact([*run, item]) is None:
            flush(run)
            run = [] if exact([item]) is None else [item]
        else:
            run.append(item)
    flush(run)
    return found


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id with the kinds whose trigram query the document satisfies."""
    clauses = [(rule.kind, factor, string, gram)
               for rule in rules for factor, strings in enumerate(required_strings(rule.pattern))
               for string in strings for gram in trigrams(string)]
    needs = {(k, f, s): len(trigrams(s)) for k, f, s, _ in clauses}
    factors = {rule.kind: len(required_strings(rule.pattern)) for rule in rules}
    spark = docs.sparkSession
    query = spark.createDataFrame([(*c, needs[c[:3]], factors[c[0]]) for c in clauses],
                                  "kind string, factor int, string string, gram string, n_grams int, n_factors int")
    grams = sorted({c[3] for c in clauses})
    held = lambda lower: F.array_compact(F.array(*[F.when(lower.contains(g), F.lit(g)) for g in grams]))
    # As the variable of a lambda, the lower-cased text is made once and not for every trigram.
    postings = docs.select("doc_id", F.explode(F.flatten(F.transform(F.array(F.lower(whole_text())), held))).alias("gram"))
    return (postings.repartition("doc_id").join(F.broadcast(query), "gram")  # as many rows as the rules have trigrams
            .groupBy("doc_id", "kind", "factor", "string", "n_grams", "n_factors").agg(F.count_distinct("gram").alias("n"))
            .where("n = n_grams")
            .groupBy("doc_id", "kind", "n_factors").agg(F.count_distinct("factor").alias("n")).where("n = n_factors")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap, as (start, order, end) in code points.

    The text between matches and the matches themselves, side by side, give every position.
    """
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.array(F.struct(begin.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(F.length(x["value"]) >= rule.least, F.concat(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    return F.aggregate(hits, start, step, lambda acc: acc["found"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *carried: Column) -> DataFrame:
    """Every row's doc_id and, per rule, an array of its spans (start, kind, end), named after the rule.

    A null or empty text has none. Repeated rows are scanned one by one; of other columns only those
    in ``carried`` are kept.
    """
    indexed = tuple(rule for rule in rules if required_strings(rule.pattern))
    base = docs.select("doc_id", whole_text().alias("text"), F.struct(*(carried or [F.lit(0)])).alias("carried"))
    kinds = candidates(docs, indexed).withColumnRenamed("doc_id", "candidate")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return (base.join(kinds, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
            .select("doc_id", *(["carried.*"] if carried else []), *[
                (F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, i)).otherwise(none)
                 if rule in indexed else
                 F.when(F.col("text").rlike(rule.pattern), spans(F.col("text"), rule, i)).otherwise(none)).alias(rule.kind)
                for i, rule in enumerate(rules)]))


def listed(found: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by start and then by the order of ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame, mark: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping secrets become one."""
    found = scan(docs.select("doc_id", "text", F.struct("*").alias("row")), rules, F.col("row"))
    text, start = F.col("row.text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.call_function("substring", text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], gap, F.lit(mark))).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.call_function("substring", text, acc["at"] + 1, F.length(text)))
    spans_of = F.array_sort(F.concat(*[rule.kind for rule in rules]))
    clean = found.select("row", spans_of.alias("spans")).select("row", F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest))
                                                                .otherwise(text).alias("clean"))
    return clean.select(*[F.col("clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and the spans of all rules."""
    kinds = tuple(rule.kind for rule in RULES)
    found = scan(read(spark, root, "documents"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(listed(F.concat(*BASE), kinds), 256).alias("base_sha256"),
                        listed(F.concat(*kinds), kinds).alias("spans"))
