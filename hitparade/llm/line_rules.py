"""Line-first cleaning: judge every line, remove the failing ones, then judge what is left.

A line fails when it looks like navigation (menu items between bars), like
shouted or symbol-ridden noise (punctuation), or like page boilerplate. A
document is rejected when the failing lines hold too many of its words, or
when the whole text fails the base measures: too short, or mostly repeated
three-word windows. Everything runs as built-in column functions in one scan;
no row leaves its task, so neither a frequent source nor a frequent line
matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.text_columns import count_chars, let, pieces, words
from hitparade.llm.corpus import read_table

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; a short line holding one as whole words is boilerplate.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "accept cookies", "use cookies", "enable javascript", "subscribe to our newsletter", "read more",
               "sign in", "log in", "share this", "skip to content", "click here")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words unless stated otherwise."""

    bar_share: float = 0.2          # menu separators: "Home | About | Contact"
    symbol_share: float = 0.25      # other symbols, e.g. "word### word$$$"
    exclaim_share: float = 0.25     # exclamation marks
    boilerplate_words: int = 20     # longest line that a boilerplate phrase condemns
    lost_share: float = 0.5         # of the document's words, in failing lines
    min_words: int = 50             # of the whole text
    repeat_percent: int = 50        # of the words, inside repeated three-word windows


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more, all occurrences counted.

    Windows are compared by a 64-bit hash. Texts without a repeated window (found with a hash
    set) skip the sort that locates the repeats.
    """
    windows = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def located(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twins = let(ordered, lambda s: F.filter(
            s, lambda x, i: (i > 0) & (F.get(s, i - 1)["h"] == x["h"])
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twins, lambda x: x["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")),
            lambda a: a["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(located(h)))


def _line_fails(line: Column, n: Column, rules: LineRules) -> Column:
    """Whether a line of ``n`` words is navigation, noise or boilerplate."""
    navigation = (n >= 2) & (count_chars(line, "|") > rules.bar_share * n)
    symbols = (n >= 4) & (count_chars(line, "#*$%&<>") > rules.symbol_share * n)
    shouted = (n >= 4) & (count_chars(line, "!") > rules.exclaim_share * n)
    phrase = (n <= rules.boilerplate_words) & F.lower(line).rlike(rf"\b(?:{'|'.join(BOILERPLATE)})\b")
    return navigation | symbols | shouted | phrase


def clean_lines(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with the measures, the cleaned text and the verdict of every row.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    (long), ``clean_text``, ``lost_words`` (words of the removed lines), ``base_failed``, ``kept``;
    columns of these names already there are replaced.

    A null text has no words: its measures are 0, it fails the base measures and its cleaned text
    is null. Repeated rows are judged alike, each on its own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def count_words(line: Column) -> Column:
        return F.size(words(line))

    def measured(cut: Column) -> Column:
        return let(F.array_remove(cut, ""), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), (F.size(cut) - 1).cast("long").alias("n_spaces"),
            _repeated_words(w).cast("long").alias("n_repeat_words")))

    def judged(lines: Column) -> Column:
        worded = F.filter(lines, lambda x: x["n"] > 0)
        return F.struct(
            let(worded, lambda s: F.size(s) - F.size(F.array_distinct(F.transform(s, lambda x: x["line"])))
                ).cast("long").alias("n_dup_lines"),
            F.aggregate(lines, F.lit(0), lambda a, x: a + F.when(x["fails"], x["n"]).otherwise(0)
                        ).cast("long").alias("lost_words"),
            F.concat_ws("\n", F.transform(F.filter(lines, lambda x: ~x["fails"]), lambda x: x["line"])
                        ).alias("clean_text"))

    lines = F.transform(
        F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), count_words(x).alias("n"))),
        lambda x: F.struct(x["line"].alias("line"), x["n"].alias("n"),
                           _line_fails(x["line"], x["n"], rules).alias("fails")))
    parts = {"_words": let(pieces(text), measured), "_lines": let(lines, judged)}
    out = docs.withColumns(parts).withColumns({
        "n_words": F.col("_words.n_words"),
        "word_chars": F.length(text) - F.col("_words.n_spaces"),
        "n_symbols": count_chars(text, SYMBOLS).cast("long"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "clean_text": F.when(F.col(text_col).isNotNull(), F.col("_lines.clean_text")),
        "lost_words": F.col("_lines.lost_words"),
    }).drop("_words", "_lines")
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeat_percent * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_words") <= rules.lost_share * F.col("n_words")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every stored document."""
    judged = clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost_words")
