"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one failure bit per rule; policies are sets of rules applied
to those bits later, so a changed policy or an ablation never reads a text
again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import WORD_CHARACTER, words

SYMBOLS = r"[#*$%&|<>]"
#: Characters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


@dataclass(frozen=True)
class Rule:
    """A named check; ``fails`` gets a function that looks up a measurement."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: The position of a rule is its bit in the ledger: append, never reorder.
RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_phrases", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 100 * m("n_symbols") > 5 * m("word_chars")),
    Rule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 25 * m("n_words"))),
    # The next two also judge scripts without blanks between words: two of their characters count as a word.
    Rule("little_text", lambda m: 2 * m("n_words") + m("n_unspaced") < 100),
    Rule("spaced_word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") - m("n_unspaced") > 25 * m("n_words"))),
)

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length"),
    "v2": ("little_text", "repeated_phrases", "symbols", "repeated_lines", "spaced_word_length"),
}


def mask(names: tuple[str, ...]) -> int:
    """The ledger bits of the named rules."""
    known = [rule.name for rule in RULES]
    return sum(1 << known.index(name) for name in names)


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add the struct column ``ledger``: ``failed`` (bitmask) and measurements.

    ``n_words`` and ``word_chars`` count words and the characters in them,
    ``n_symbols`` markup-like characters, ``n_unspaced`` those of scripts
    without blanks between words, ``n_lines`` lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the
    words inside three-word windows that occur more than once in the text.

    A NULL text counts as empty and fails ``few_words``.  Rows are judged one
    by one, so repeated rows get equal ledgers.  A column already named like
    ``ledger`` is replaced; all others are kept as they are.
    """
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != ledger]
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
    ).select(
        "row",
        words(F.col("body")).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit(UNSPACED)).cast("long").alias("n_unspaced"),
    ).select("*", F.length(F.bin(F.size("words"))).alias("bits"))

    # A window is one long: the upper bits of its hash, then its position in
    # the lower ones.  After sorting, equal windows are neighbours.
    def window(word: Column, i: Column) -> Column:
        code = F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
        return F.call_function("shiftleft", F.call_function("shiftright", code, F.col("bits")), F.col("bits")).bitwiseOR(i.cast("long"))

    def code(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("bits"))

    sorted_windows = split.withColumn("windows", F.sort_array(F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), window)))
    repeats = sorted_windows.withColumn("repeats", F.filter("windows", lambda w, i: (
        (code(w) == code(F.get("windows", i + 1))) | (code(w) == code(F.get("windows", i - 1))))))
    starts = repeats.withColumn("starts", F.sort_array(F.transform("repeats", lambda w: w - F.call_function(
        "shiftleft", code(w), F.col("bits")))))
    covered = F.transform("starts", lambda at, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("starts", i + 1) - at, F.lit(3).cast("long"))))
    measured = starts.select(
        "row", "n_symbols", "n_unspaced",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )
    bits = [F.when(rule.fails(F.col), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    entry = F.struct(failed.cast("long").alias("failed"), "n_words", "word_chars", "n_symbols", "n_unspaced", "n_lines", "n_dup_lines", "n_repeat_words")
    # As the output of a generator, the ledger is computed once: a filter on it
    # would otherwise be pushed down together with copies of its expressions.
    return measured.select("row", F.explode_outer(F.array(entry)).alias("entry")).select(*kept, F.col("entry").alias(ledger))


def passes(policy: str, ledger: str = "ledger") -> Column:
    """True where no rule of the policy failed."""
    return F.col(f"{ledger}.failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledgers: DataFrame, policy: str, ledger: str = "ledger") -> DataFrame:
    """What each rule of a policy does: ``rule, failed, failed_alone, kept_without``.

    ``failed_alone`` counts documents that only this rule rejects, and
    ``kept_without`` those that the policy would keep if the rule were
    dropped.  Documents are first counted per combination of failure bits,
    of which there are few, so the result costs one small shuffle.  An empty
    ledger gives no rows.
    """
    bits = F.col(f"{ledger}.failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    combined = ledgers.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("long").alias("bit")) for name in POLICIES[policy]])
    each = combined.select("bits", "n", F.inline(rules))
    has = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(has, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
        F.sum(F.when(F.col("bits").bitwiseAND(F.bitwise_not(F.col("bit"))) == 0, F.col("n")).otherwise(0)).alias("kept_without"),
    )
