"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A suffix automaton greedily splits a text, in one pass, into the longest phrases found in a
language's training text. Encoding a phrase costs the log of the training text's length, so the
phrase count scaled by that cost estimates cross-entropy. The lowest-cost language is predicted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import flatten_to_bytes, make_group_udf, rebatch_by_size
from tenorlake.llm.automaton import (
    cross_parse,
    split_into_chunks,
    build_suffix_automaton,
)
from tenorlake.llm.rows import prepare_lookup_table, sanitize_text
from tenorlake.runtime import repartition_across_cores

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Cost of a byte unseen in training: higher than any phrase, and the same for every language.
_UNKNOWN_BYTE_BITS = 32
# A margin of this many bits (half a phrase) doubles the odds of one language over another.
_BITS_PER_DOUBLING = 8
# Only one language's parsing table is in memory at a time, so it is rebuilt per batch of this size.
_BYTES_PER_TABLE = 4 << 20
# Before the shuffle, each sampled text is cut to this multiple of its share of the model. The
# headroom compensates for short texts and non-letter characters.
_EXCERPT_SHARES = 4
_PREDICTION_SCHEMA = "lang string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Fitted ``languages`` in code point order, each with its training text length and automaton."""

    languages: list[str]
    automata: Broadcast

    def predict(self, text_column: str) -> Column:
        """Return a struct of ``lang``, a ``score`` from 0 to 1, and the entropy in ``bits_per_byte``.

        The score is the predicted language's normalised odds times the fraction of bytes it saw in
        training. Rows are scored independently and without truncation. The result is ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages. Tied
        languages split the score, and the first one is returned.
        """
        languages = self.languages
        automata = self.automata

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in rebatch_by_size(batches, _BYTES_PER_TABLE):
                yield _predict(texts, languages, automata.value)

        return identify_language(sanitize_text(text_column))


def fit_language_model(
    labelled: DataFrame,
    sample_texts: int = 1024,
    language_bytes: int = 1 << 17,
    model_bytes: int = 1 << 23,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text, lang`` rows that have a label and at least one letter.

    Each language is trained on a seeded sample of about ``sample_texts`` distinct texts, which
    share a budget of at most ``language_bytes`` equally; duplicate rows count once. The total for
    all languages is capped at ``model_bytes``, which limits the broadcast to 36 times that. Other
    columns are not read, so their names cannot collide. Empty input gives a model with no languages.
    """
    rows = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    valid_rows = rows.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed_rows = valid_rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    )
    text_counts = prepare_lookup_table(
        hashed_rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    budget = min(language_bytes, model_bytes // max(text_counts.count(), 1))
    if budget < 1:
        raise ValueError("model_bytes leaves no text for a language")
    in_sample = F.col("draw") / 2.0**63 * F.col("texts") <= sample_texts
    size_expr = f"int(ceil({_EXCERPT_SHARES * budget} / least(texts, {sample_texts})))"
    start_expr = f"int(draw % greatest(length(text) - {size_expr} + 1, 1)) + 1"
    sampled_rows = hashed_rows.join(text_counts, "lang").where(in_sample)
    excerpts = sampled_rows.selectExpr(
        "lang", "draw", f"substr(text, {start_expr}, {size_expr}) AS text"
    ).distinct()
    fitted = (
        repartition_across_cores(excerpts, "lang")
        .groupBy("lang")
        .applyInArrow(
            make_group_udf(_fit_automaton, budget),
            "lang string, length long, moves binary",
        )
    )
    models = sorted(fitted.collect())
    automata = [
        (row.length, np.frombuffer(row.moves, np.int32).reshape(-1, 3))
        for row in models
    ]
    broadcast_automata = labelled.sparkSession.sparkContext.broadcast(automata)
    return LanguageModel([row.lang for row in models], broadcast_automata)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows whose ``text`` is in one of ``languages`` with a score above ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null, have no letters or
    tie between two languages are dropped. Rows are filtered independently and returned unchanged,
    including duplicates and rows with a null id. A model with no languages keeps every text that
    contains a letter.
    """
    if not model.languages:
        return docs.where(sanitize_text("text").rlike(_LETTER_PATTERN))
    prediction = model.predict("text")
    is_target_language = prediction["lang"].isin(
        model.languages if languages is None else languages
    )
    return docs.where(is_target_language & (prediction["score"] > min_score))


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 bytes and offsets, collapsing each non-letter ASCII run to a space."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = ~(is_letter[1:] | is_letter[:-1])
    is_repeat[offsets] = False
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))[~is_repeat[:-1]]
    return normalized, offsets - np.searchsorted(np.flatnonzero(is_repeat), offsets)


def _fit_automaton(sample: pa.Table, budget: int) -> pa.Table:
    """Build one language's automaton from complete short texts and seeded excerpts of long ones."""
    sample = sample.sort_by("draw")
    texts = sample["text"].combine_chunks()
    normalized = [
        normalize_to_bytes(texts[row : row + 1])[0] for row in range(len(texts))
    ]
    shortest_first = sorted(
        zip(normalized, sample["draw"].to_pylist()), key=lambda pair: len(pair[0])
    )
    corpus = bytearray()
    for index, (text, text_hash) in enumerate(shortest_first):
        size = min(len(text), (budget - len(corpus)) // (len(normalized) - index))
        corpus += text[text_hash % (len(text) - size + 1) :][:size].tobytes()
    transitions = build_suffix_automaton(bytes(corpus)).tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "length": [len(corpus)], "moves": [transitions]}
    )


def _predict(texts: pa.Array, languages: list[str], automata: list) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    entropy = np.full(len(texts), np.nan)
    has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    if languages and has_letters.any():
        data, offsets = normalize_to_bytes(texts.filter(has_letters))
        lengths = np.diff(offsets)
        bits, unknown_counts = _compute_code_lengths(data, lengths, automata)
        best_indices = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        coverage = (
            1 - unknown_counts[best_indices, np.arange(len(best_indices))] / lengths
        )
        score[has_letters] = coverage / np.exp2(
            (min_bits - bits) / _BITS_PER_DOUBLING
        ).sum(axis=0)
        lang_indices[has_letters], entropy[has_letters] = (
            best_indices,
            min_bits / lengths,
        )
    labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
    columns = [labels, pa.array(score), pa.array(entropy, from_pandas=True)]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "bits_per_byte"])


def _compute_code_lengths(
    data: np.ndarray, lengths: np.ndarray, automata: list
) -> tuple[np.ndarray, ...]:
    """Return code lengths in bits and unknown byte counts, by language (row) and text (column)."""
    chunks = split_into_chunks(data, lengths)
    bits = []
    unknown_counts = []
    for model_length, automaton in automata:
        num_phrases, num_unknown = cross_parse(automaton, chunks)
        # A phrase is encoded as its position in the training text, and costs at least one byte.
        phrase_bits = math.log2(model_length + 256)
        bits.append(
            (num_phrases - num_unknown) * phrase_bits + num_unknown * _UNKNOWN_BYTE_BITS
        )
        unknown_counts.append(num_unknown)
    return np.array(bits), np.array(unknown_counts)
