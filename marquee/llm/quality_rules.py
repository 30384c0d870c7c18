"""Quality rules for texts: a table of thresholds, compiled into Spark expressions.

Measures and rules run in the JVM in one pass over the texts; no user function
and no shuffle is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_columns import WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with on this are be as was by at from "
    "der die und in den von zu das mit sich auf ist im dem nicht ein eine für des "
    "de la le et les des en un du une que est pour qui dans par sur au pas avec "
    "el y los se del las por con no su para es al lo"
)

#: Words of a window that must not come back.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A text passes if the measure is from ``least`` to ``most``; None sets no bound."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Measures of normal prose; a text outside any of these is no prose.
RULES = (
    Rule("n_words", least=10),
    Rule("mean_word_length", least=2.0, most=15.0),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.03),
    Rule("dup_line_share", most=0.4),
    Rule("repeat_word_share", most=0.2),
)


def _measured(documents: DataFrame) -> DataFrame:
    """Each row as ``row``, with the measures beside it.

    The steps are separate projections, so that Spark makes each array once.
    """
    step = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    step = step.select("*", words("text").alias("words"), lines.alias("lines"))
    step = step.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    stop = [F.xxhash64(F.lit(form)) for w in dict.fromkeys(STOP_WORDS.split()) for form in dict.fromkeys((w, w.capitalize(), w.upper()))]
    window = F.transform(
        F.sequence(F.lit(0), F.size("codes") - WINDOW),
        lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW))),
    )
    step = step.select(
        "*",
        F.size(F.filter("codes", lambda c: c.isin(*stop))).alias("n_stop_words"),
        F.when(F.size("codes") >= WINDOW, window).otherwise(F.array().cast("array<long>")).alias("windows"),
    ).drop("codes")
    ordered = F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("windows", F.when(repeats, ordered))
    beside = lambda k, code: F.coalesce(F.get("windows", k)["code"] == code, F.lit(False))
    repeated = F.filter("windows", lambda w, i: beside(i - 1, w["code"]) | beside(i + 1, w["code"]))
    step = step.withColumn("windows", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.transform("windows", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("windows", i + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, more: n + more)
    return step.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("windows")


def compile_rules(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """The names of the measures that break their rule, as one array expression."""
    broken = []
    for rule in rules:
        value = measures[rule.measure]
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``quality``: the measures, the ``broken`` rules, and ``kept`` where none is.

    ``n_repeat_words`` counts the words in windows of five that occur twice or
    more in the text, first occurrences included; ``n_dup_lines`` the lines
    with a word that equal an earlier line.  Texts count whole.  NULL counts as
    empty; shares of nothing are 0.  A column named ``quality`` is replaced.
    """
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words"]
    measures = {name: F.col(name) for name in counts} | {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    }
    judged = _measured(documents).select("row", *(c.alias(name) for name, c in measures.items()), compile_rules(rules, measures).alias("broken"))
    quality = F.struct(*measures, "broken", (F.size("broken") == 0).alias("kept"))
    kept = [F.col("row")[name].alias(name) for name in documents.columns if name != "quality"]
    return judged.select(*kept, quality.alias("quality"))
