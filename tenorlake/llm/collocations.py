"""Collocations: frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.phrase_counts import PhraseCountConfig, count_phrases
from tenorlake.operators.numbering import with_row_number
from tenorlake.runtime import materialize

# Score of a phrase whose parts co-occur exactly as often as expected by chance.
BASELINE_SCORE = 1000


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    nested_percent: int = 100,
    counting: PhraseCountConfig = PhraseCountConfig(),
) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score`` for the ``top_k`` collocations per language.

    Phrases are ranked from 1 by their :func:`score_phrases` score, with ties broken by higher
    frequency and then byte order. Texts are neither truncated nor deduplicated. A null text is
    treated as empty and a null language as ``und``. Only ``text`` and ``lang`` are read, so other
    columns cannot cause name collisions. Empty input returns no rows.
    """
    scored = materialize(
        score_phrases(materialize(count_phrases(docs, counting)), nested_percent)
    )
    # Range-partitioned row numbering spreads a dominant language across tasks to avoid skew.
    numbered = with_row_number(
        scored, "place", "lang", F.desc("score"), F.desc("a"), "phrase"
    )
    lang_offsets = materialize(
        numbered.groupBy("lang").agg(F.min("place").alias("start"))
    )
    ranked = numbered.join(lang_offsets, "lang").withColumn(
        "rank", F.expr("place - start + 1")
    )
    top_phrases = ranked.filter(F.col("rank") <= top_k)
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score_phrases(counts: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Compute ``lang, phrase, a, l, r, n, score`` from materialized ``count_phrases`` output.

    A phrase occurs ``a`` times in ``n`` words. Each two-way split, whose parts occur ``l`` and
    ``r`` times, scores ``1000 * a * n / (l * r)``, rounded down and exact for products of up to 38
    digits. The lowest-scoring split is used, with ties going to the earliest.

    A phrase is dropped if it is nested in a longer frequent phrase that accounts for at least
    ``nested_percent`` of its occurrences. Counts never increase with phrase length, so checking
    one-word extensions is sufficient.
    """
    phrases = counts.filter("size(words) > 1")
    splits = phrases.selectExpr(
        "lang",
        "words",
        "count AS a",
        "lang_words AS n",
        "explode(sequence(1, size(words) - 1)) AS cut",
    )
    for side, words in (
        ("l", "slice(words, 1, cut)"),
        ("r", "slice(words, cut + 1, size(words))"),
    ):
        part_counts = counts.selectExpr(
            "lang", "array_join(words, ' ') AS part", f"count AS {side}"
        )
        part = F.array_join(F.expr(words), " ")
        splits = splits.withColumn("part", part).join(part_counts, ["lang", "part"])
    a, n, left, right = (f"CAST({name} AS DECIMAL(19))" for name in "anlr")
    score_sql = f"({a} * {n} * {BASELINE_SCORE}) DIV ({left} * {right})"
    scored = (
        splits.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a", "n")
        .agg(F.expr(f"min(struct({score_sql} AS score, cut, l, r)) AS lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
    subphrases_sql = "stack(2, slice(words, 1, size(words) - 1), slice(words, 2, size(words))) AS inside"
    extension_counts = (
        phrases.filter("size(words) > 2")
        .selectExpr("lang", "count", subphrases_sql)
        .groupBy("lang", F.array_join("inside", " ").alias("phrase"))
        .agg(F.max("count").cast("decimal(19)").alias("longer"))
    )
    not_nested = f"longer IS NULL OR 100 * longer < {nested_percent} * {a}"
    return (
        scored.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_nested)
        .drop("longer")
    )
