"""Finding and redacting personal data.

Generous patterns propose spans, overlapping ones included.  Some kinds prove
themselves: an address is well-formed, a card number passes its checksum.
These spans always count.  The others are judged by boosted trees on their
format and on what stands around them, learnt from the proposals that proved
themselves against those that did not; a kind's threshold is the lowest score
at which, on values kept out of the fit, 95 % of the proposals are proven.

Phone numbers without a country code prove nothing by themselves.  Some are
told by what stands before them: a country code or a word such as "call" speaks
for a phone, more digits or a word such as "invoice" against it.  The others
are judged like those of their format, but nothing is learnt from them.

Positions are code points from 0, ends exclusive.  Null texts count as empty;
repeated rows and ids each keep a row.  Without proposals nothing is learnt
and only proven spans count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.boosting import Cell, Tree, boosted_trees, probability, probability_column
from tributary.llm.components import stored
from tributary.llm.expressions import let, totals_before
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
#: Kind, pattern and a pattern that every text with a match has.  Matches begin
#: where a run of their characters does or where the last match ended, which
#: keeps the search linear on very long runs.
PATTERNS = (
    ("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
    # proposals that prove nothing by themselves
    ("email", r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+", "@"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])", "[0-9]{4}"),
    ("phone", r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", r"[0-9]{3}[ .-][0-9]{4}"),
)
PROVING = 4
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NAMED = r"(?i)(?:phone|tel|call|fax|mobil|mail|card|carte|karte|visa|konto|account|host|addr)[^\n]{0,8}$"
#: What speaks for and against a phone number without a country code, right before it.
CODE = r"\+[0-9]{1,3}[ .-]?$"
MORE_DIGITS = r"(?:[0-9]{2}|[2-9])[ .-]$"
PHONE_WORD = r"(?i)(?<!\p{L})(?:(?:tele|cell)?phone|tel|telefon|téléphone|call|fax|mobile?|mobil|cell|handy|sms|whatsapp)(?!\p{L})[^\n0-9]{0,12}$"
OTHER_WORD = (r"(?i)(?<!\p{L})(?:card|carte|karte|visa|konto|account|order|invoice|rechnung|facture|factura|item|serial|part|ref|reference"
              r"|isbn|code|id|sku|ticket|total|sum)(?!\p{L})[^\n0-9]{0,12}$")
FEATURES = ("pattern", "digits", "separators", "before", "after", "first", "named")


def matches(text: Column, pattern: str, needs: str) -> Column:
    """Start, end and value of all leftmost non-overlapping matches, and what is between them before and after."""
    def placed(both: Column) -> Column:
        between = lambda i: F.get(both["between"], i)
        lengths = F.transform(both["value"], lambda v, i: (F.char_length(between(i)) + F.char_length(v)).cast("long"))
        return let(totals_before(lengths), lambda earlier: F.transform(both["value"], lambda v, i: let(
            (F.get(earlier, i) + F.char_length(between(i))).cast("int"), lambda start: F.struct(
                start.alias("start"), (start + F.char_length(v)).alias("end"), v.alias("value"),
                F.right(between(i), F.lit(24)).alias("before"), F.left(between(i + 1), F.lit(1)).alias("after")))))

    found = let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("between")), placed)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.when(text.rlike(needs), found).otherwise(none)


def proven(number: int, m: Column) -> Column:
    """Whether a match of a pattern is what it looks like; null if nothing tells."""
    kind = PATTERNS[number][0]
    digits = F.regexp_replace(m["value"], "[^0-9]", "")
    n = F.char_length(digits)
    if kind == "email":
        return m["value"].rlike(rf"^[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++$")
    if kind == "ip":
        return m["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if number < PROVING:
        return n.between(10, 15)
    before = m["before"]
    return (F.when(before.rlike(CODE), True).when(before.rlike(MORE_DIGITS), False)
            .when(before.rlike(PHONE_WORD), True).when(before.rlike(OTHER_WORD), False))


def group_of(character: Column) -> Column:
    """0 for none or white space, 1 for a letter, 2 for a digit, 3 for others."""
    return F.when(character.rlike(r"^\s*$"), 0).when(character.rlike(r"\p{L}"), 1).when(character.rlike("[0-9]"), 2).otherwise(3)


def proposals(text: Column) -> Column:
    """Every proposed span of a text: place, kind, whether it is proven and so counts at once, and its features."""
    def described(number: int, m: Column) -> Column:
        kind = PATTERNS[number][0]
        digits = F.char_length(F.regexp_replace(m["value"], "[^0-9]", ""))
        others = F.char_length(F.regexp_replace(m["value"], r"[0-9\p{L}]", ""))
        # words that tell a phone number can't be a feature as well, or those without such a word would all be refused
        named = m["before"].rlike(MORE_DIGITS) & ~m["before"].rlike(CODE) if kind == "phone" and number >= PROVING else m["before"].rlike(NAMED)
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            proven(number, m).alias("positive"), (F.lit(number < PROVING) & proven(number, m)).alias("proven"),
            F.pmod(F.xxhash64(m["value"]), F.lit(2)).cast("int").alias("fold"), F.lit(number).alias("pattern"),
            F.least(digits, F.lit(20)).alias("digits"), F.least(others, F.lit(5)).alias("separators"),
            group_of(F.right(m["before"], F.lit(1))).alias("before"), group_of(m["after"]).alias("after"),
            F.coalesce(F.regexp_extract(m["value"], r"^\+?\(?([0-9])", 1).try_cast("int"), F.lit(-1)).alias("first"),
            named.cast("int").alias("named"))

    def all_of(number: int) -> Column:
        return F.transform(matches(text, *PATTERNS[number][1:]), lambda m: described(number, m))

    return F.concat(*map(all_of, range(len(PATTERNS))))


def touching(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


@dataclass(frozen=True)
class SpanModel:
    """Trees that score proposals, and each kind's least score to redact; a kind without one adds nothing."""

    trees: list[Tree] = field(default_factory=list)
    least: dict[str, float] = field(default_factory=dict)

    def accepted(self, proposed: Column) -> Column:
        """Proven spans, and others of sufficient score that touch no proven one of their kind; by start, then kind."""
        def chosen(p: Column) -> Column:
            sure = F.filter(p, lambda x: x["proven"])
            if not self.least:
                return sure
            return let(sure, lambda s: F.concat(s, F.filter(p, lambda x: self._scores_enough(x) & ~F.exists(
                s, lambda y: (x["kind"] == y["kind"]) & touching(x, y)))))

        spans = F.array_sort(F.transform(let(proposed, chosen), lambda x: F.struct(
            x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
        return let(spans, lambda s: F.filter(s, lambda x, i: ~x.eqNullSafe(F.get(s, i - 1))))

    def _scores_enough(self, x: Column) -> Column:
        least = F.lit(2.0)
        for kind, score in self.least.items():
            least = F.when(x["kind"] == kind, score).otherwise(least)
        return ~x["proven"] & (probability_column(self.trees, [x[f] for f in FEATURES]) >= least)


def fit(proposed: DataFrame, column: str = "proposed", precision: float = 0.95, least_seen: int = 20) -> SpanModel:
    """Learn from the proposals of all texts, which come down to a count per combination of features.

    Those of any pattern that are proven are the positive ones; those that nothing tells are left out.
    """
    marked = proposed.select(F.explode(column).alias("x")).where("x.positive IS NOT NULL")
    cells = (marked.groupBy("x.fold", "x.kind", *[f"x.{f}" for f in FEATURES])
             .agg(F.count("*").alias("count"), F.count_if("x.positive").alias("positive")).collect())  # bounded by the features' values
    cells = sorted(((r.fold, r.kind, Cell(tuple(r[f] for f in FEATURES), r["count"], r.positive)) for r in cells),
                   key=lambda c: (c[0], c[1], c[2].features))
    trees = boosted_trees([c for fold, _, c in cells if not fold])
    least = {}
    for kind in KINDS:
        seen = positive = 0
        held_out = sorted(((probability(trees, c.features), c) for fold, k, c in cells if fold and k == kind), key=lambda s: -s[0])
        for score, c in held_out:
            seen, positive = seen + c.count, positive + c.positive
            if score >= 0.5 and seen >= least_seen and positive >= precision * seen:
                least[kind] = score
    return SpanModel(trees, least)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; touching spans become one."""
    def parts(s: Column) -> Column:
        done = lambda i: F.coalesce(F.array_max(F.transform(F.slice(s, 1, i), lambda x: x["end"])), F.lit(0))
        pieces = F.transform(s, lambda x, i: let(done(i), lambda at: F.concat(
            F.substring(text, at + 1, F.greatest(x["start"] - at, F.lit(0))),
            F.when(x["start"] >= at, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(""))))
        return F.concat(F.array_join(pieces, ""), F.substring(text, done(F.size(s)) + 1, F.char_length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(let(spans, parts))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced in their texts; null texts stay null."""
    proposed = proposals(F.coalesce(text_col, F.lit("")))
    model = fit(docs.select(proposed.alias("proposed")))
    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(text.isNotNull(), let(model.accepted(proposed), lambda spans: redacted(text, spans))))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def found_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each proven kind in every document, their digest, and all spans to redact."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(docs.select("doc_id", proposals(F.col("text")).alias("proposed")), f"{scratch_dir(spark, 'personal-data')}/proposed")
    model = fit(found)
    base = found.select("doc_id", SpanModel().accepted(F.col("proposed")).alias("base"), model.accepted(F.col("proposed")).alias("spans"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return base.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
