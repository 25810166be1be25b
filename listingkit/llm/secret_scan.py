"""Secret scans with a trigram index in front of the regular expressions.

Each rule's pattern yields the trigrams that any match must hold.  The index
lists, for every such trigram, the documents that hold it; intersecting these
lists gives the candidates of a rule, and only they are searched with its
expression.  Rules without mandatory trigrams search every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored
from listingkit.llm.trigrams import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    A match counts if its ``group`` has at least ``least`` characters; a match
    that is too short is dropped together with the text it covers.  What
    matches ``goes_on`` behind the pattern belongs to the secret too.
    """

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 1
    goes_on: str = ""

    @property
    def expression(self) -> str:
        return ("(?i)" if self.any_case else "") + self.pattern + self.goes_on


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]+", least=20),
    # A run of hex digits is matched whole, so asking for 24 at once finds the same runs.
    SecretRule("hex", "[0-9a-f]{24,}"),
)

#: A private key up to its END line or, if that is missing, its lines of base64.
KEY_BODY = r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,}+)*+)"

#: Published key formats of common services.
SERVICE_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", goes_on=KEY_BODY),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

RULES = BASE_RULES + SERVICE_RULES
MASK = "[SECRET]"
#: Matches of a text that are gathered at a time.
BLOCK = 256


def postings(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The inverted index: ``gram, doc_id`` for each trigram that a rule needs.

    Letters are compared in lower case, which can only add candidates.
    """
    needed = sorted({gram for rule in rules for option in trigram_query(rule.pattern) or () for gram in option})
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(gram)), F.lit(gram)) for gram in needed]))
    return lowered.select(F.explode(held).alias("gram"), "doc_id")


def candidates(index: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id, rules``: the kinds whose trigram query a document satisfies."""
    held = index.groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))

    def satisfied(rule: SecretRule) -> Column:
        options = [F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(option))))) == len(option)
                   for option in trigram_query(rule.pattern)]
        met = options[0]
        for option in options[1:]:
            met = met | option
        return met

    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    kinds = F.array_compact(F.array(*[F.when(satisfied(rule), F.lit(rule.kind)) for rule in indexed]))
    return held.select("doc_id", kinds.alias("rules")).where(F.size("rules") > 0)


def gathered(items: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """The list ``found`` that ``step`` builds up over the items, and where it is then: a list of ``at, found``.

    Spark copies a list whenever it grows, so long ones are built in blocks.
    """
    def block(known: Column, done: Column, number: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        first = F.struct(at.alias("at"), F.array().cast(kind).alias("found"))
        return F.concat(done, F.array(F.aggregate(F.slice(known, number * BLOCK + 1, F.lit(BLOCK)), first, step)))

    numbers = lambda known: F.sequence(F.lit(0), F.floor((F.size(known) - 1) / BLOCK).cast("int"))
    none = F.array().cast(f"array<struct<at:int,found:{kind}>>")
    # The items are worked out once, as the element of a list.
    return F.transform(F.array(items), lambda known: F.aggregate(numbers(known), none, lambda done, number: block(known, done, number)))[0]


def _spans(rule: SecretRule, order: int, text: Column, matches: Column) -> Column:
    """Structs ``start, order, end, kind`` of a rule's matches, in code points.

    The text between the matches gives the distance from one to the next.
    """
    gaps = F.slice(F.split(text, rule.expression, -1), F.lit(1), F.size(matches))
    value = lambda match: F.regexp_extract(match, rule.expression, rule.group) if rule.group else match
    steps = F.zip_with(matches, gaps, lambda match, gap: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), (F.length(value(match)) >= rule.least).alias("counts")))

    def step(state: Column, this: Column) -> Column:
        start = state["at"] + this["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + this["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((start + this["size"]).alias("at"),
                        F.when(this["counts"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.when(F.size(matches) > 0, F.flatten(gathered(steps, SPANS, step)["found"])).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add ``into``: an array of ``start, order, end, kind``, sorted in that order.

    Offsets count code points, ends are exclusive.  Matches of one rule never
    overlap; those of different rules may.  ``docs`` needs ``doc_id`` and
    ``text``.  A NULL text has no secrets.  Documents sharing a doc_id (or
    having none) share their candidate rules but are searched one by one.  A
    column already named like ``into`` is replaced.
    """
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != into]
    chosen = stored(candidates(postings(docs, rules), rules), "secret-candidates")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # The candidates are broadcast if their stored size allows it.
    joined = rows.join(chosen, F.col("row.doc_id").eqNullSafe(chosen["doc_id"]), "left").select(
        "row", F.coalesce(F.col("row.text"), F.lit("")).alias("body"), "rules")
    empty = F.array().cast("array<string>")
    matched = joined.select("row", "body", *[
        (F.regexp_extract_all("body", F.lit(rule.expression), F.lit(0)) if trigram_query(rule.pattern) is None else
         F.when(F.array_contains("rules", rule.kind), F.regexp_extract_all("body", F.lit(rule.expression), F.lit(0))).otherwise(empty)
         ).alias(f"matches_{i}") for i, rule in enumerate(rules)])
    found = F.concat(*[_spans(rule, i, F.col("body"), F.col(f"matches_{i}")) for i, rule in enumerate(rules)])
    return matched.select(*kept, F.array_sort(found).alias(into))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by a mark; columns are those of ``docs``.

    Overlapping spans become one mark.  Texts without secrets stay as they
    are, NULL included.  ``n_chars``, if present, follows a changed text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")
    spotted = find_secrets(rows, rules)

    def join(state: Column, span: Column) -> Column:
        # Keep the text from the end of the last span to the start of this one.
        part = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when((span["start"] < state["at"]), state["found"]).otherwise(
                F.concat(state["found"], F.array(F.concat(part, F.lit(MASK))))).alias("found"))

    blocks = gathered(F.col("secrets"), "array<string>", join)
    state = F.transform(F.array(blocks), lambda done: F.struct(
        F.get(done, F.size(done) - 1)["at"].alias("at"), F.flatten(done["found"]).alias("parts")))[0]
    joined = spotted.withColumn("state", F.when(F.size("secrets") > 0, state))
    clean = F.when(F.col("state").isNull(), F.col("text")).otherwise(F.concat(
        F.array_join("state.parts", ""), F.substring(F.col("text"), F.col("state.at") + 1, F.length("text"))))
    done = joined.withColumn("clean", clean)
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("state").isNull(), F.col("row.n_chars")).otherwise(
        F.length("clean").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else None}
    return done.select(*[(changed[c] if changed.get(c) is not None else F.col("row").getField(c)).alias(c) for c in docs.columns])
