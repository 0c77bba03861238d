"""Secret scanning over a ledger of contents: each distinct text is scanned once per rule version, however many paths hold it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.runtime import hot_keys, join_dealt, once, settled, whole_text

LENGTHS = "array<struct<gap:int,whole:int,part:int>>"
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has ``least`` characters or more.

    Raise ``version`` with any change, so that texts already in a ledger are scanned again by this rule alone.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def match_lengths(text: Column, rule: Rule) -> Column:
    """Of each match in turn: the characters since the match before (gap), its own (whole) and those of the deciding group (part)."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    lengths = F.transform(found, lambda x: F.struct(*(F.length(x[n]).alias(n) for n in ("gap", "whole", "part"))))
    return F.when(text.rlike(rule.pattern), lengths).otherwise(F.array().cast(LENGTHS))


def match_spans(found: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(blob, rule, spans) from (blob, rule, lengths), in code points with exclusive ends; entries without spans are left out.

    Each match is a row of its own and starts where the summed lengths before it end.
    """
    facts = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least")))))
    matches = found.where(F.size("lengths") > 0).select("blob", "rule", F.posexplode("lengths").alias("at", "own"))
    whole = F.coalesce("own.whole", F.lit(0))
    end = F.sum(F.col("own.gap") + whole).over(Window.partitionBy("blob", "rule").orderBy("at"))
    matches = matches.select("blob", "rule", facts[F.col("rule")].alias("fact"), end.alias("end"), whole.alias("whole"), "own.part")
    span = F.struct((F.col("end") - F.col("whole")).alias("start"), "fact.rank", "fact.kind", "end")
    spans = F.sort_array(F.collect_list(span)).cast(SPANS).alias("spans")
    return matches.where("part >= fact.least").groupBy("blob", "rule").agg(spans)


def scan_ledger(
    versions: DataFrame, text: str, key: str, rules: Sequence[Rule] = RULES, ledger: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Scan the texts that the ledger has not seen with each rule; returns (paths, ledger).

    ``paths`` has one row per input row: key, blob (SHA-256 of the text) and spans, sorted by start,
    then by the order of the rules. ``ledger`` has one row per blob and rule version, old and new:
    blob, rule, spans; save it and pass it to the next run. Null texts count as empty; repeated
    rows and repeated keys each keep their row.
    """
    body = whole_text(text)
    named = versions.select(F.col(key).alias("key"), body.alias("body"))
    paths = settled(named.select("key", F.unhex(F.sha2("body", 256)).alias("blob")))
    names = F.array(*(F.lit(r.name) for r in rules))
    blobs = paths.groupBy("blob").agg(F.min("key").alias("key"))
    if ledger is None:
        unseen = blobs.withColumn("todo", names)
    else:
        current = ledger.where(F.col("rule").isin([r.name for r in rules])).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        todo = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
        unseen = blobs.join(current, "blob", "left").select("blob", "key", todo.alias("todo")).where(F.size("todo") > 0)
    sources = named.withColumn("blob", F.unhex(F.sha2("body", 256)))
    same = sources["key"].eqNullSafe(unseen["key"]) & (sources["blob"] == unseen["blob"])
    texts = sources.join(unseen.hint("shuffle_hash"), same).select(unseen["blob"], "body", "todo")
    scans = F.array(
        *(
            F.when(
                F.array_contains("todo", r.name),
                F.struct(F.lit(r.name).alias("rule"), match_lengths(F.col("body"), r).alias("lengths")),
            )
            for r in rules
        )
    )
    found = settled(texts.select("blob", F.explode(F.array_compact(scans)).alias("s")).select("blob", "s.rule", "s.lengths"))
    new = match_spans(found, rules)
    none = F.array().cast(SPANS)
    full = found.select("blob", "rule").join(new, ["blob", "rule"], "left").withColumn("spans", F.coalesce("spans", none))
    if ledger is not None:
        full = ledger.select("blob", "rule", "spans").unionByName(full)
        new = new.unionByName(ledger.where(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0)).select("blob", "rule", "spans"))
    hits = new.dropDuplicates(["blob", "rule"]).groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    joined = join_dealt(paths, hits, "blob", hot_keys(paths, "blob"))
    return joined.select(F.col("key").alias(key), "blob", F.coalesce("spans", none).alias("spans")), full.dropDuplicates(["blob", "rule"])


def masked(text: Column, cuts: Column, mask: str = "[SECRET]") -> Column:
    """The text with the mask in place of each cut (start, end); cuts are in order and don't overlap."""

    def parts(wide: Column) -> Column:
        def between(k: Column) -> Column:
            start = F.when(k == 0, F.lit(0)).otherwise(F.get(cuts, k - 1)["end"]) * 4
            end = F.coalesce(F.get(cuts, k)["start"] * 4, F.octet_length(wide))
            return F.decode(F.substring(wide, (start + 1).cast("int"), (end - start).cast("int")), "UTF-32")

        return F.transform(F.sequence(F.lit(0), F.size(cuts)), between)

    return F.array_join(once(F.encode(text, "UTF-32"), parts), mask)  # four bytes a character: parts need no search


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same documents with every secret in ``text`` replaced; rows without secrets stay as they are.

    Overlapping secrets are replaced together.
    """
    paths, _ = scan_ledger(docs, text, key)
    paths = settled(paths)
    hits = paths.where(F.size("spans") > 0).dropDuplicates(["blob"]).select("blob", F.inline("spans"))
    order = Window.partitionBy("blob").orderBy("start", "end")
    reach = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = hits.withColumn("new", F.col("start") >= reach).withColumn("run", F.count_if("new").over(order))
    runs = runs.groupBy("blob", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    cuts = runs.groupBy(F.col("blob").alias("_blob")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    rows = docs.withColumn("_blob", F.unhex(F.sha2(whole_text(text), 256)))
    joined = join_dealt(rows, cuts, "_blob", hot_keys(paths, "blob").withColumnRenamed("blob", "_blob"))
    cut = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(masked(F.col(text), F.col("_cuts"), mask))
    return joined.withColumn(text, cut).select(*docs.columns)
